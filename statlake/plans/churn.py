"""Jobs over ``churn_customers``: one row per customer with a churn label,
usage figures (sessions, revenue, recency) and a nationality code.

The table is dirty: nulls in every figure, NaN revenue, extreme revenue,
and nationality codes in lower case or padded.  NaN counts as missing
everywhere; nationality is trimmed and upper-cased wherever it is used as
a category.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions import random as rnd
from statlake.functions.text import normalize_code
from statlake.operators import evaluation as ev
from statlake.operators import features as fe
from statlake.operators import missing as mi
from statlake.operators import models as mo
from statlake.operators import outliers as ol
from statlake.operators import relational as rel
from statlake.operators import sampling as sa
from statlake.operators import stats as st
from statlake.operators.cumulative import global_rank
from statlake.session import materialize, new_work_dir
from statlake.sources import read_table, write_table

FIGURES = ["sessions", "revenue", "recency"]
SPLIT_SEED = 2016


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_customers")


def _complete(df: DataFrame, cols=FIGURES) -> DataFrame:
    return ol.complete_rows(df, cols)


# ---------------------------------------------------------------- profiling

def churn_global_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and min/mean/max of the usage figures over present values."""
    return st.global_min_mean_max(_customers(spark, data_dir), FIGURES)


def churn_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary (count, mean, sample stddev, min, max) per numeric column."""
    return st.describe(_customers(spark, data_dir), ["churn", *FIGURES])


def churn_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance and correlation of sessions and revenue."""
    return st.covariance_pair(_customers(spark, data_dir), "sessions", "revenue")


def churn_drop_duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer (the lowest id) per distinct usage-and-nationality profile."""
    df = _customers(spark, data_dir).select("customer_id", *FIGURES, "nationality")
    return rel.first_per_value(df, [*FIGURES, "nationality"], "customer_id")


# ---------------------------------------------------------- missing values

def churn_impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing revenue (null or NaN) filled with the mean present revenue."""
    df = _customers(spark, data_dir).select("customer_id", "revenue")
    return mi.impute_mean(df, ["revenue"])


def churn_impute_complete_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing figures filled with their means over fully present customers."""
    df = _customers(spark, data_dir).select("customer_id", *FIGURES)
    return mi.impute_complete_case(df, FIGURES)


def churn_nan_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """NaN revenue becomes 0; null revenue stays null."""
    df = _customers(spark, data_dir).select("customer_id", "revenue")
    return mi.replace_nan(df, "revenue", 0.0)


def churn_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers with figures filled by complete-case means."""
    df = _customers(spark, data_dir).where(F.col("churn").isNotNull()).select(
        "customer_id", F.col("churn").cast("double").alias("label"), *FIGURES)
    return mi.impute_complete_case(df, FIGURES)


def churn_training_table_job(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the churn training table as Parquet under ``out_dir``."""
    return write_table(churn_training_table(spark, data_dir),
                       os.path.join(out_dir, "churn_training"))


# ---------------------------------------------------------------- outliers

def churn_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _customers(spark, data_dir).select(
        "customer_id", *[F.col(c).cast("double").alias(c) for c in FIGURES])
    return ol.mahalanobis_sq(df, FIGURES)


def churn_outlier_removal(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Complete customers without the k most outlying by squared Mahalanobis
    distance on sessions, revenue and recency."""
    kept, _ = ol.remove_top(churn_outlier_scores(spark, data_dir), k, "customer_id")
    return kept


def churn_outlier_removal_job(spark: SparkSession, data_dir: str, out_dir: str,
                              k: int = 2) -> dict:
    """Write the cleaned customer table and the removed ids with scores.

    Scores are written once and both outputs read them back, so the
    correlation pass is not repeated and the lineage is cut.
    """
    scored_path = write_table(churn_outlier_scores(spark, data_dir),
                              os.path.join(out_dir, "churn_scored"))
    scored = spark.read.parquet(scored_path)
    kept, removed = ol.remove_top(scored, k, "customer_id")
    return {"cleaned": write_table(kept, os.path.join(out_dir, "churn_cleaned")),
            "removed": write_table(removed.select("customer_id", "mahalanobis_sq"),
                                   os.path.join(out_dir, "churn_removed"))}


# ---------------------------------------------------------------- features

def churn_feature_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled [sessions, revenue, recency] and its first two positions."""
    df = _customers(spark, data_dir).select(
        "customer_id", *[F.col(c).cast("double").alias(c) for c in FIGURES])
    vec = fe.assemble(df, FIGURES, "features_vec", handle_invalid="skip")
    sliced = fe.slice_vector(vec, "features_vec", [0, 1], "some_vec")
    return sliced.select("customer_id", fe.to_array("features_vec").alias("features"),
                         fe.to_array("some_vec").alias("some_features"))


def _nationality(df: DataFrame) -> DataFrame:
    return df.withColumn("nationality", normalize_code("nationality"))


def _nationality_category(df: DataFrame) -> DataFrame:
    """Nationality as a category to encode: one-hot slots are named after their
    category and need a name, so blank becomes a single space, which sorts
    the same."""
    code = normalize_code("nationality")
    return df.withColumn("nationality", F.when(code == "", F.lit(" ")).otherwise(code))


def churn_feature_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot nationality, assemble with the figures, scale by
    sample standard deviation -- fitted as one pipeline."""
    df = _nationality_category(_customers(spark, data_dir))
    used = ol.complete_rows(df.where(F.col("nationality").isNotNull()), FIGURES).select(
        "customer_id", "nationality", *[F.col(c).cast("double").alias(c) for c in FIGURES])
    model = Pipeline(stages=[
        StringIndexer(inputCol="nationality", outputCol="nationality_index",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["nationality_index"], outputCols=["nat_vec"],
                      dropLast=True),
        VectorAssembler(inputCols=["nat_vec", *FIGURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=False, withStd=True),
    ]).fit(used)
    return model.transform(used).select(
        "customer_id", "nationality_index", fe.to_array("scaled").alias("features"))


def nationality_string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nationality index by descending frequency; null gets the index k."""
    df = _nationality(_customers(spark, data_dir)).select("customer_id", "nationality")
    indexed, _ = fe.index_strings(df, "nationality", "nationality_index")
    return indexed


def nationality_index_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index nationalities, then map the indexes back with the learned labels."""
    df = _nationality(_customers(spark, data_dir)).where(
        F.col("nationality").isNotNull()).select("customer_id", "nationality")
    indexed, _ = fe.index_strings(df, "nationality", "nationality_index")
    back = fe.index_to_string(indexed, "nationality_index", "nationality_label")
    return back.select("customer_id", "nationality_index", "nationality_label")


def _one_hot(spark, data_dir, drop_last: bool) -> DataFrame:
    df = _nationality_category(_customers(spark, data_dir)).where(
        F.col("nationality").isNotNull()).select("customer_id", "nationality")
    indexed, _ = fe.index_strings(df, "nationality", "nationality_index",
                                  keep_invalid=False)
    enc = fe.one_hot(indexed, "nationality_index", "vec", drop_last=drop_last)
    return enc.select("customer_id", fe.to_array("vec").alias("nationality_vector"))


def nationality_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-1 one-hot slots; the last category is all zeros."""
    return _one_hot(spark, data_dir, drop_last=True)


def nationality_one_hot_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """k one-hot slots, exactly one 1 per customer."""
    return _one_hot(spark, data_dir, drop_last=False)


# -------------------------------------------------------------- categories

def churn_nationality_year_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (nationality, signup year), empty cells as 0."""
    df = _nationality(_customers(spark, data_dir))
    return st.crosstab_full(df, "nationality", "signup_year")


def nationality_uniformity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared goodness of fit of nationality counts against uniform."""
    return st.chisq_goodness_of_fit(_nationality(_customers(spark, data_dir)), "nationality")


def churn_nationality_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared independence test of churn and nationality."""
    df = _nationality(_customers(spark, data_dir)).where(
        F.col("churn").isNotNull() & F.col("nationality").isNotNull())
    return st.chisq_independence(df, "churn", "nationality")


# ------------------------------------------------------ random and splits

def customer_random_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded uniform (seed 10) and standard normal (seed 11) per customer."""
    df = _customers(spark, data_dir).select("customer_id")
    return df.select("customer_id", rnd.uniform(10, ["customer_id"]).alias("uniform"),
                     rnd.standard_normal(11, ["customer_id"]).alias("normal"))


def poisson_series(spark: SparkSession, data_dir: str, mean: float = 1.0,
                   seed: int = 7) -> DataFrame:
    """Seeded Poisson count with the given mean per customer."""
    df = _customers(spark, data_dir).select("customer_id")
    return df.select("customer_id", rnd.poisson(seed, ["customer_id"], mean).alias("value"))


def customer_stratified_exact_sample(spark: SparkSession, data_dir: str,
                                     fraction: float = 0.1, seed: int = 13) -> DataFrame:
    """Exactly ceil(fraction * n) random customers of every nationality."""
    df = _nationality(_customers(spark, data_dir)).where(
        F.col("nationality").isNotNull()).select("customer_id", "nationality")
    return sa.stratified_exact(df, "nationality", sa.rounded_up(F.col("n"), fraction), seed,
                               "customer_id")


def churn_balanced_sample(spark: SparkSession, data_dir: str, fractions: dict[int, float] | None = None,
                          seed: int = 29) -> DataFrame:
    """Random labelled customers with an exact number per churn label, so that a
    model does not just learn the larger class.

    ``fractions`` gives each label its share, rounded up; a label without one
    gives no rows.  By default all labels give as many rows as the rarest has.
    """
    df = _customers(spark, data_dir).where(F.col("churn").isNotNull()).select(
        "customer_id", "churn", *FIGURES, "nationality")
    if fractions is None:
        wanted = F.lit(df.groupBy("churn").count().agg(F.min("count")).first()[0])
    else:
        wanted = F.coalesce(*[F.when(F.col("churn") == label, sa.rounded_up(F.col("n"), f))
                              for label, f in fractions.items()], F.lit(0))
    return sa.stratified_exact(df, "churn", wanted, seed, "customer_id")


def churn_train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED,
                           train: float = 0.7, test: float = 0.3) -> DataFrame:
    """Seeded assignment of every customer to 'train' or 'test'."""
    df = _customers(spark, data_dir).select("customer_id")
    return sa.split_labels(df, {"train": train, "test": test}, seed, ["customer_id"])


# ------------------------------------------------------------------ models

def _labelled_complete(spark, data_dir) -> DataFrame:
    df = _customers(spark, data_dir).where(F.col("churn").isNotNull())
    return _complete(df).select(
        "customer_id", F.col("churn").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in FIGURES])


def _split(df: DataFrame, seed: int = SPLIT_SEED):
    lab = sa.split_labels(df, {"train": 0.7, "test": 0.3}, seed, ["customer_id"])
    return (lab.where(F.col("split") == "train").drop("split"),
            lab.where(F.col("split") == "test").drop("split"))


def fit_churn_logistic(spark: SparkSession, data_dir: str) -> mo.Fit:
    """Fit the L2 logistic churn model on the training part; report its
    coefficients, intercept and exact test AUC."""
    train, test = _split(fe.assemble(_labelled_complete(spark, data_dir), FIGURES, "features"))
    model = LogisticRegression(maxIter=10, regParam=0.01, elasticNetParam=0.0,
                               labelCol="label", featuresCol="features").fit(train)
    scored = materialize(model.transform(test).select(
        "customer_id", "label", mo.positive_probability().alias("probability")))
    auc = ev.area_under_roc(scored.withColumn("g", F.lit(1)), ["g"], "label", "probability").first()
    return mo.Fit(model, scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double")), mo.report(
        "churn_logistic_regression", coefficients=dict(zip(FIGURES, model.coefficients.toArray().tolist())),
        intercept=model.intercept, test_auc=auc and auc["auc"]))


def churn_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out churn probabilities from L2 logistic regression on the figures."""
    return fit_churn_logistic(spark, data_dir).predictions


def churn_logistic_param_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit once with the estimator's settings and once with a per-fit
    parameter map; the estimator itself is left unchanged."""
    rows = fe.assemble(_labelled_complete(spark, data_dir), FIGURES, "features").cache()
    lr = LogisticRegression(maxIter=10, regParam=0.01, labelCol="label",
                            featuresCol="features")
    base = lr.fit(rows)
    override = lr.fit(rows, {lr.maxIter: 20, lr.regParam: 0.01})
    out = None
    for name, model in (("base", base), ("override", override)):
        t = mo.coefficient_table(spark, model, FIGURES).select(
            F.lit(name).alias("fit"), "term", "weight")
        out = t if out is None else out.unionByName(t)
    rows.unpersist()
    return out


def _tree_rows(spark, data_dir) -> DataFrame:
    df = _nationality(_customers(spark, data_dir)).where(F.col("churn").isNotNull())
    return _complete(df).select(
        "customer_id", "nationality", F.col("churn").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in FIGURES])


def fit_churn_tree(rows: DataFrame, max_bins: int = 32) -> mo.Fit:
    """Fit the churn tree on the training part of ``rows``; report its test
    accuracy next to that of the most common training label, and its text.

    A tree tells at most ``max_bins`` categories apart.  With more nationalities
    than that, their place by frequency counts as a number instead.
    """
    train, test = _split(rows)
    index = StringIndexer(inputCol="nationality", outputCol="nat_idx",
                          stringOrderType="frequencyDesc", handleInvalid="keep").fit(train)
    as_number = SQLTransformer(statement="SELECT *, nat_idx + 0.0D AS nat_place FROM __THIS__")  # drops the category list
    nationality = "nat_idx" if len(index.labels) < max_bins else "nat_place"
    pipe = Pipeline(stages=[
        index, as_number, VectorAssembler(inputCols=[nationality, *FIGURES], outputCol="features"),
        DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=5,
                               maxBins=max_bins, impurity="gini", seed=SPLIT_SEED),
    ]).fit(train)
    predictions = materialize(pipe.transform(test).select(
        "customer_id", "label", F.col("prediction").alias("predicted_label")))
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    right = lambda guess: F.avg((F.col("label") == guess).cast("double"))
    accuracy, base = predictions.agg(right(F.col("predicted_label")), right(F.lit(majority))).first()
    return mo.Fit(pipe, predictions, mo.report("churn_tree_classifier", test_accuracy=accuracy, majority_accuracy=base,
                                               tree=pipe.stages[-1].toDebugString))


def churn_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out churn predictions of a depth-5 Gini tree on the figures and
    the indexed nationality (null and unseen codes as an extra category)."""
    return fit_churn_tree(_tree_rows(spark, data_dir)).predictions


def churn_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact held-out AUC of four learners on one seeded split of labelled
    complete customers: L2 logistic regression, a depth-5 tree, a 20-tree
    forest and ten boosting rounds, all on sessions, revenue and recency."""
    rows = materialize(fe.assemble(_labelled_complete(spark, data_dir), FIGURES, "features"))
    train, test = _split(rows)
    learners = {
        "logistic": LogisticRegression(maxIter=10, regParam=0.01),
        "tree": DecisionTreeClassifier(maxDepth=5, maxBins=32, seed=SPLIT_SEED),
        "forest": RandomForestClassifier(numTrees=20, maxDepth=5, seed=SPLIT_SEED),
        "boosted": GBTClassifier(maxIter=10, stepSize=0.1, maxDepth=5, seed=SPLIT_SEED),
    }
    scored = None
    for name, learner in learners.items():
        model = learner.setLabelCol("label").setFeaturesCol("features").fit(train)
        part = model.transform(test).select(F.lit(name).alias("model_name"), "label",
                                            mo.positive_probability().alias("score"))
        scored = part if scored is None else scored.unionByName(part)
    return ev.area_under_roc(scored, ["model_name"], "label", "score")


def churn_unlabelled_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn risk of every customer whose churn is not yet known, highest first.

    The L2 logistic model learns from all labelled customers; missing figures
    are filled with the labelled customers' complete-case means on both sides.
    """
    df = _customers(spark, data_dir).select("customer_id", F.col("churn").cast("double").alias("label"), *FIGURES)
    filled = mi.impute_complete_case(df, FIGURES, df.where(F.col("label").isNotNull()))
    rows = fe.assemble(filled, FIGURES, "features")
    model = LogisticRegression(maxIter=10, regParam=0.01).fit(rows.where(F.col("label").isNotNull()))
    scored = model.transform(rows.where(F.col("label").isNull())).select(
        "customer_id", mo.positive_probability().alias("probability"))
    return global_rank(scored, "probability", tie_cols=["customer_id"], rank_col="risk_rank")


def churn_penalty_selection(spark: SparkSession, data_dir: str, penalties: tuple[float, ...] = (0.01, 0.3),
                            mixes: tuple[float, ...] = (0.0, 0.8), seed: int = 31) -> DataFrame:
    """Validation AUC of the churn model per penalty and elastic-net mix, and
    the test AUC of the best pair only, so that the choice never sees test rows.

    Equal validation AUCs go to the lower penalty, then the lower mix.
    """
    rows = fe.assemble(_labelled_complete(spark, data_dir), FIGURES, "features")
    rows = materialize(sa.split_labels(rows, {"train": 0.6, "test": 0.2, "validation": 0.2}, seed, ["customer_id"]))
    scored = None
    for penalty in penalties:
        for mix in mixes:
            model = LogisticRegression(maxIter=10, regParam=penalty, elasticNetParam=mix).fit(
                rows.where(F.col("split") == "train"))
            part = model.transform(rows.where(F.col("split") != "train")).select(
                F.lit(penalty).alias("penalty"), F.lit(mix).alias("mix"), "split", "label",
                mo.positive_probability().alias("score"))
            scored = part if scored is None else scored.unionByName(part)
    # one row per pair and part
    auc = {(r["penalty"], r["mix"], r["split"]): r["auc"]
           for r in ev.area_under_roc(scored, ["penalty", "mix", "split"]).collect()}
    pairs = sorted((penalty, mix) for penalty in penalties for mix in mixes)
    best = max(pairs, key=lambda pair: auc.get((*pair, "validation")) or -1.0)
    return spark.createDataFrame(
        [(*pair, auc.get((*pair, "validation")), pair == best, auc.get((*pair, "test")) if pair == best else None)
         for pair in pairs],
        "penalty double, mix double, validation_auc double, chosen boolean, test_auc double")


def _staged_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="nationality", outputCol="nat_idx"),
        OneHotEncoder(inputCols=["nat_idx"], outputCols=["nat_vec"]),
        VectorAssembler(inputCols=["nat_vec", *FIGURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=10, regParam=0.01),
    ])


def _staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _nationality_category(_customers(spark, data_dir)).where(
        F.col("churn").isNotNull() & F.col("nationality").isNotNull())
    return _complete(df).select(
        "customer_id", "nationality", F.col("churn").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in FIGURES])


def churn_pipeline_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the staged churn pipeline, save it under the checkpoint root, load
    it back and score every labelled customer with both: the reloaded model
    must give the same probabilities."""
    rows = _staged_rows(spark, data_dir)
    model = _staged_pipeline().fit(rows)
    path = os.path.join(new_work_dir(spark, "churn-pipeline"), "model")
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    scored = model.transform(rows).select(*rows.columns, mo.positive_probability().alias("p1"))
    both = reloaded.transform(scored).withColumn("p2", mo.positive_probability())
    return both.select("customer_id", F.col("p1").alias("probability"),
                       F.col("p2").alias("reloaded_probability"),
                       (F.abs(F.col("p1") - F.col("p2")) <= 1e-12).alias("same"))


def churn_staged_fit_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit index, one-hot, assemble, scale and logistic stages as one
    pipeline, read fitted stages back by position and score every labelled
    customer: the output carries the nationality label recovered from the
    fitted indexer (stage 0) and the model's probability of churn."""
    rows = _staged_rows(spark, data_dir)
    model = _staged_pipeline().fit(rows)
    indexer, lr = model.stages[0], model.stages[-1]
    labels = list(indexer.labels)
    mo.report("churn_staged_fit_inspection", labels=labels,
              coefficients=lr.coefficients.toArray().tolist(), intercept=lr.intercept)
    scored = model.transform(rows)
    label_of = F.element_at(F.array(*[F.lit(v) for v in labels]),
                            F.col("nat_idx").cast("int") + 1)
    return scored.select("customer_id", "label", label_of.alias("nationality_label"),
                         mo.positive_probability().alias("probability"),
                         "prediction")


# ------------------------------------------------------------- SQL twins

CHURN_GLOBAL_AGGREGATES_SQL = """
WITH c AS (SELECT sessions::DOUBLE AS s,
                  CASE WHEN revenue::VARCHAR IN ('nan', '-nan') THEN NULL ELSE revenue END AS r,
                  recency::DOUBLE AS y FROM churn_customers)
SELECT count(*)::BIGINT AS rows, min(s) AS sessions_min, avg(s) AS sessions_mean, max(s) AS sessions_max,
       min(r) AS revenue_min, avg(r) AS revenue_mean, max(r) AS revenue_max,
       min(y) AS recency_min, avg(y) AS recency_mean, max(y) AS recency_max
FROM c
"""

CHURN_DESCRIBE_SQL = """
WITH c AS (SELECT churn::DOUBLE AS churn, sessions::DOUBLE AS sessions,
                  CASE WHEN revenue::VARCHAR IN ('nan', '-nan') THEN NULL ELSE revenue END AS revenue,
                  recency::DOUBLE AS recency FROM churn_customers),
u AS (UNPIVOT c ON churn, sessions, revenue, recency INTO NAME column_name VALUE v)
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM u GROUP BY column_name
"""

CHURN_COVARIANCE_SQL = """
WITH p AS (SELECT sessions::DOUBLE AS x, revenue AS y FROM churn_customers
           WHERE sessions IS NOT NULL AND revenue IS NOT NULL
             AND revenue::VARCHAR NOT IN ('nan', '-nan'))
SELECT count(*)::BIGINT AS n, covar_samp(x, y) AS covariance,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson
FROM p
"""

CHURN_IMPUTE_MEAN_SQL = """
WITH c AS (SELECT customer_id,
                  CASE WHEN revenue::VARCHAR IN ('nan', '-nan') THEN NULL ELSE revenue END AS r
           FROM churn_customers)
SELECT customer_id, coalesce(r, (SELECT avg(r) FROM c)) AS revenue FROM c
"""

_COMPLETE_MEANS = """
WITH c AS (SELECT customer_id, churn, sessions::DOUBLE AS s,
                  CASE WHEN revenue::VARCHAR IN ('nan', '-nan') THEN NULL ELSE revenue END AS r,
                  recency::DOUBLE AS y FROM churn_customers {where}),
m AS (SELECT avg(s) AS ms, avg(r) AS mr, avg(y) AS my FROM c
      WHERE s IS NOT NULL AND r IS NOT NULL AND y IS NOT NULL)
"""

CHURN_IMPUTE_COMPLETE_CASE_SQL = _COMPLETE_MEANS.format(where="") + """
SELECT customer_id, coalesce(s, ms) AS sessions, coalesce(r, mr) AS revenue,
       coalesce(y, my) AS recency FROM c, m
"""

CHURN_TRAINING_TABLE_SQL = _COMPLETE_MEANS.format(where="WHERE churn IS NOT NULL") + """
SELECT customer_id, churn::DOUBLE AS label, coalesce(s, ms) AS sessions,
       coalesce(r, mr) AS revenue, coalesce(y, my) AS recency FROM c, m
"""

CHURN_NAN_REPLACE_SQL = """
SELECT customer_id, CASE WHEN revenue::VARCHAR IN ('nan', '-nan') THEN 0.0 ELSE revenue END AS revenue
FROM churn_customers
"""

CHURN_DROP_DUPLICATE_PROFILES_SQL = """
SELECT min(customer_id) AS customer_id, sessions, revenue, recency, nationality
FROM churn_customers GROUP BY sessions, revenue, recency, nationality
"""

CHURN_FEATURE_SLICE_SQL = """
SELECT customer_id, [sessions::DOUBLE, revenue, recency::DOUBLE] AS features,
       [sessions::DOUBLE, revenue] AS some_features
FROM churn_customers
WHERE sessions IS NOT NULL AND revenue IS NOT NULL AND recency IS NOT NULL
  AND revenue::VARCHAR NOT IN ('nan', '-nan')
"""

_NAT = "upper(regexp_replace(nationality, '^\\s+|\\s+$', '', 'g'))"

NATIONALITY_STRING_INDEX_SQL = f"""
WITH c AS (SELECT customer_id, {_NAT} AS nationality FROM churn_customers),
k AS (SELECT nationality, (row_number() OVER (ORDER BY count(*) DESC, nationality) - 1)::DOUBLE AS idx
      FROM c WHERE nationality IS NOT NULL GROUP BY nationality)
SELECT customer_id, c.nationality,
       coalesce(k.idx, (SELECT count(*) FROM k)::DOUBLE) AS nationality_index
FROM c LEFT JOIN k USING (nationality)
"""

NATIONALITY_INDEX_ROUNDTRIP_SQL = f"""
WITH c AS (SELECT customer_id, {_NAT} AS nationality FROM churn_customers WHERE nationality IS NOT NULL),
k AS (SELECT nationality, (row_number() OVER (ORDER BY count(*) DESC, nationality) - 1)::DOUBLE AS idx
      FROM c GROUP BY nationality)
SELECT customer_id, k.idx AS nationality_index, k.nationality AS nationality_label
FROM c JOIN k USING (nationality)
"""

_ONE_HOT = f"""
WITH c AS (SELECT customer_id, {_NAT} AS nationality FROM churn_customers WHERE nationality IS NOT NULL),
k AS (SELECT nationality, row_number() OVER (ORDER BY count(*) DESC, nationality) - 1 AS idx
      FROM c GROUP BY nationality),
n AS (SELECT count(*) AS k FROM k)
SELECT customer_id,
       list_transform(range(n.k - {{drop}}), lambda i: CASE WHEN i = k.idx THEN 1.0 ELSE 0.0 END)
         AS nationality_vector
FROM c JOIN k USING (nationality), n
"""

NATIONALITY_ONE_HOT_SQL = _ONE_HOT.format(drop=1)
NATIONALITY_ONE_HOT_FULL_SQL = _ONE_HOT.format(drop=0)

CHURN_NATIONALITY_YEAR_CROSSTAB_SQL = f"""
WITH c AS (SELECT {_NAT} AS nationality, signup_year FROM churn_customers),
a AS (SELECT DISTINCT nationality FROM c), b AS (SELECT DISTINCT signup_year FROM c),
n AS (SELECT nationality, signup_year, count(*) AS cnt FROM c GROUP BY ALL)
SELECT a.nationality, b.signup_year, coalesce(n.cnt, 0)::BIGINT AS count
FROM a CROSS JOIN b
LEFT JOIN n ON n.nationality IS NOT DISTINCT FROM a.nationality
           AND n.signup_year IS NOT DISTINCT FROM b.signup_year
"""

NATIONALITY_UNIFORMITY_TEST_STATISTIC_SQL = f"""
WITH c AS (SELECT {_NAT} AS nat, count(*) AS o FROM churn_customers
           WHERE nationality IS NOT NULL GROUP BY 1),
e AS (SELECT sum(o) / count(*) AS e, count(*) AS k FROM c)
SELECT sum((o - e) * (o - e) / e) AS statistic, (max(k) - 1)::INT AS degrees_of_freedom
FROM c, e
"""

CHURN_NATIONALITY_INDEPENDENCE_STATISTIC_SQL = f"""
WITH c AS (SELECT churn, {_NAT} AS nat FROM churn_customers
           WHERE churn IS NOT NULL AND nationality IS NOT NULL),
a AS (SELECT churn, count(*) AS ra FROM c GROUP BY 1),
b AS (SELECT nat, count(*) AS cb FROM c GROUP BY 1),
o AS (SELECT churn, nat, count(*) AS o FROM c GROUP BY 1, 2),
n AS (SELECT count(*)::DOUBLE AS n FROM c),
g AS (SELECT a.churn, b.nat, ra * cb / n AS e, coalesce(o.o, 0) AS o
      FROM a CROSS JOIN b CROSS JOIN n LEFT JOIN o ON o.churn = a.churn AND o.nat = b.nat)
SELECT sum((o - e) * (o - e) / e) AS statistic,
       ((SELECT count(*) FROM a) - 1)::INT * ((SELECT count(*) FROM b) - 1)::INT AS degrees_of_freedom
FROM g
"""

CHURN_OUTLIER_SCORE_SUM_SQL = """
SELECT 3 * (count(*) - 1) AS expected_sum FROM churn_customers
WHERE sessions IS NOT NULL AND revenue IS NOT NULL AND recency IS NOT NULL
  AND revenue::VARCHAR NOT IN ('nan', '-nan')
"""

# Squared Mahalanobis distance with the 3 x 3 correlation matrix inverted by
# cofactors: z' R^-1 z with R = [[1, p, q], [p, 1, r], [q, r, 1]].
CHURN_OUTLIER_REMOVAL_SQL = """
WITH c AS (SELECT customer_id, sessions::DOUBLE AS x, revenue AS y, recency::DOUBLE AS w
           FROM churn_customers
           WHERE sessions IS NOT NULL AND revenue IS NOT NULL AND recency IS NOT NULL
             AND revenue::VARCHAR NOT IN ('nan', '-nan')),
s AS (SELECT avg(x) AS mx, stddev_samp(x) AS sx, avg(y) AS my, stddev_samp(y) AS sy,
             avg(w) AS mw, stddev_samp(w) AS sw, corr(x, y) AS p, corr(x, w) AS q,
             corr(y, w) AS r FROM c),
k AS (SELECT *, 1 + 2 * p * q * r - p * p - q * q - r * r AS det FROM s),
z AS (SELECT customer_id, x, y, w, (x - mx) / sx AS a, (y - my) / sy AS b, (w - mw) / sw AS d,
             (1 - r * r) / det AS i11, (1 - q * q) / det AS i22, (1 - p * p) / det AS i33,
             (q * r - p) / det AS i12, (p * r - q) / det AS i13, (p * q - r) / det AS i23
      FROM c, k),
m AS (SELECT customer_id, x, y, w,
             i11 * a * a + i22 * b * b + i33 * d * d
             + 2 * (i12 * a * b + i13 * a * d + i23 * b * d) AS score FROM z)
SELECT customer_id, x AS sessions, y AS revenue, w AS recency, score AS mahalanobis_sq
FROM m
QUALIFY row_number() OVER (ORDER BY score DESC, customer_id) > 2
"""

CHURN_FEATURE_STAGES_SQL = f"""
WITH u AS (SELECT customer_id, {_NAT} AS nat, sessions::DOUBLE AS s, revenue AS r,
                  recency::DOUBLE AS y
           FROM churn_customers
           WHERE nationality IS NOT NULL AND sessions IS NOT NULL AND recency IS NOT NULL
             AND revenue IS NOT NULL AND revenue::VARCHAR NOT IN ('nan', '-nan')),
k AS (SELECT nat, row_number() OVER (ORDER BY count(*) DESC, nat) - 1 AS idx
      FROM u GROUP BY nat),
n AS (SELECT count(*) AS k FROM k),
v AS (SELECT customer_id, idx,
             list_concat(list_transform(range(n.k - 1),
                                        lambda i: CASE WHEN i = idx THEN 1.0 ELSE 0.0 END),
                         [s, r, y]) AS raw
      FROM u JOIN k USING (nat), n),
e AS (SELECT customer_id, idx, unnest(raw) AS value, generate_subscripts(raw, 1) AS pos FROM v),
sd AS (SELECT pos, stddev_samp(value) AS sd FROM e GROUP BY pos)
SELECT customer_id, idx::DOUBLE AS nationality_index,
       list(CASE WHEN sd > 0 THEN value / sd ELSE 0.0 END ORDER BY pos) AS features
FROM e JOIN sd USING (pos)
GROUP BY customer_id, idx
"""
