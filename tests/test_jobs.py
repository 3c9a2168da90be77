"""Jobs that persist their results write every promised output."""

import os

from statlake.plans import churn, community, libsvm
from statlake.sources.delimited import infer_column_types


def test_outlier_and_training_jobs(spark, sf0001, scratch_dir):
    out = churn.churn_outlier_removal_job(spark, sf0001, scratch_dir)
    cleaned = spark.read.parquet(out["cleaned"])
    removed = spark.read.parquet(out["removed"])
    assert removed.count() == 2 and removed.columns == ["customer_id", "mahalanobis_sq"]
    assert cleaned.join(removed, "customer_id").count() == 0
    path = churn.churn_training_table_job(spark, sf0001, scratch_dir)
    assert spark.read.parquet(path).count() == churn.churn_training_table(spark, sf0001).count()


def test_ingest_jobs(spark, sf0001, scratch_dir):
    out = community.community_csv_ingest_job(spark, sf0001, scratch_dir)
    assert spark.read.parquet(out["communities"]).count() > 0
    assert set(spark.read.parquet(out["quarantine"]).columns) == {"file_name", "line_no",
                                                                  "reason", "line"}
    out = libsvm.libsvm_ingest_job(spark, sf0001, scratch_dir)
    assert spark.read.parquet(out["rows"]).count() > 0


def test_model_jobs(spark, sf001, scratch_dir):
    out = libsvm.libsvm_classifier_job(spark, sf001, scratch_dir, "tree")
    from pyspark.ml import PipelineModel
    assert len(PipelineModel.load(out["pipeline"]).stages) == 4
    text = os.path.join(scratch_dir, "libsvm_tree_classifier", "model_text")
    assert "If (feature" in "".join(r.value for r in spark.read.text(text).collect())
    out = libsvm.libsvm_regressor_job(spark, sf001, scratch_dir, "forest")
    assert spark.read.parquet(out["predictions"]).count() > 0


def test_type_inference(spark):
    # Made-up CSV deliveries: a whole-number column, a numeric one with a
    # text value, and missing markers.
    rows = [("a.csv", 1, "id,score,name"), ("a.csv", 2, "1,2.5,x"), ("a.csv", 3, "2,?,y"),
            ("b.csv", 1, "SCORE , ID,name"), ("b.csv", 2, "n/a,3,"), ("b.csv", 3, "1,2")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r.column_name: (r.inferred_type, r.present, r.missing)
           for r in infer_column_types(df).collect()}
    assert got == {"id": ("bigint", 3, 0), "score": ("string", 2, 1), "name": ("string", 2, 1)}
