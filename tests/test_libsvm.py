import math

import numpy as np
import pytest

from statlake.plans import libsvm as lb
from statlake.sources.libsvm import parse_libsvm_lines
from tests.parity import assert_same, duck


@pytest.mark.parametrize("job,sql,keys", [
    (lb.libsvm_ingest, lb.LIBSVM_INGEST_SQL, ["file_name", "line_no"]),
    (lb.libsvm_column_stats, lb.LIBSVM_COLUMN_STATS_SQL, ["feature"]),
    (lb.libsvm_vector_index, lb.LIBSVM_VECTOR_INDEX_SQL, ["file_name", "line_no"]),
], ids=["ingest", "column_stats", "vector_index"])
def test_libsvm_match_sql(spark, sf001, odd_dir, job, sql, keys):
    for data_dir in (sf001, odd_dir):
        assert assert_same(job(spark, data_dir), data_dir, sql, keys) > 0


def test_chisq_against_brute_force(spark, sf001):
    got = lb.libsvm_chisq_features(spark, sf001).toPandas().set_index("feature").sort_index()
    want = duck(sf001, lb.LIBSVM_CHISQ_STATISTIC_SQL).set_index("feature").sort_index()
    assert len(got) == 400
    assert np.allclose(got.statistic, want.statistic, rtol=1e-8, atol=1e-8)
    assert (got.degrees_of_freedom == want.degrees_of_freedom).all()
    assert ((got.p_value >= 0) & (got.p_value <= 1)).all()


def test_parser_edge_cases(spark):
    # Made-up lines: comment, blank, bad label, index 0, descending, nan, spaces.
    rows = [("f", 1, "# comment"), ("f", 2, "   "), ("f", 3, "x 1:2"), ("f", 4, "1 0:2"),
            ("f", 5, "1 3:1 2:1"), ("f", 6, "0 1:nan"), ("f", 7, "  1.0   1:0  400:7 "),
            ("f", 8, "1 401:1"), ("f", 9, "0"), ("f", 10, "1 2:3:4")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    good, bad = parse_libsvm_lines(df, 400)
    g = {r.line_no: r for r in good.collect()}
    assert set(g) == {7, 9}
    assert g[7].feature_indices == [0, 399] and g[7].feature_values == [0.0, 7.0]
    assert g[9].feature_indices == []
    assert {r.line_no for r in bad.collect()} == {3, 4, 5, 6, 8, 10}


def test_classifiers_beat_majority(spark, sf001):
    for kind in ("tree", "forest", "gbt"):
        fit = lb.fit_classifier(spark, sf001, kind)
        rep = fit.figures
        assert fit.predictions.where("label != predicted_label").count() == round(rep["test_error"] * fit.predictions.count())
        assert rep["test_error"] < rep["majority_error"], (kind, rep["test_error"])
    pred = lb.libsvm_tree_classifier(spark, sf001).toPandas()
    assert set(pred.predicted_label.unique()) <= {0.0, 1.0}


def test_regressors_beat_mean(spark, sf001):
    for kind in ("tree", "forest", "gbt"):
        rep = lb.fit_regressor(spark, sf001, kind).figures
        assert rep["test_rmse"] < rep["mean_rmse"], kind


def test_tree_nodes_and_importances(spark, sf001):
    nodes = lb.libsvm_tree_nodes(spark, sf001).toPandas()
    assert nodes.depth.max() <= 5 and nodes.node_id.iloc[0] == 0
    internal = nodes[~nodes.is_leaf]
    kids = nodes.parent_id.dropna().astype(int).value_counts()
    assert all(kids.get(i, 0) == 2 for i in internal.node_id)
    assert all(kids.get(i, 0) == 0 for i in nodes[nodes.is_leaf].node_id)
    assert set(nodes.prediction) <= {0.0, 1.0}
    rows = lb.libsvm_ingest(spark, sf001).toPandas()
    for node in nodes[nodes.left_categories.notna()].itertuples():
        seen = {0.0}
        for idx, val in zip(rows.feature_indices, rows.feature_values):
            seen.update(v for i, v in zip(idx, val) if i == node.feature)
        assert set(node.left_categories) <= seen
    imp = lb.libsvm_forest_importances(spark, sf001).toPandas()
    assert len(imp) == 400 and (imp.importance >= 0).all()
    assert math.isclose(imp.importance.sum(), 1.0, rel_tol=1e-9) or imp.importance.sum() == 0


def test_linear_models(spark, sf001):
    coef = lb.libsvm_linear_regression(spark, sf001).toPandas()
    assert len(coef) == 401 and (coef.weight == 0).sum() > 100
    hist = lb.logistic_training_history(spark, sf001).toPandas()
    assert 1 <= len(hist) <= 11
    obj = hist.objective.to_numpy()
    assert np.all(obj[1:] <= obj[:-1] * (1 + 1e-9) + 1e-12)
    probs = lb.libsvm_logistic_elastic_net(spark, sf001).toPandas()
    assert probs.probability.between(0, 1).all()
    rep = lb.fit_logistic(spark, sf001).figures
    assert isinstance(rep["coefficients"], dict)
    assert rep["test_auc"] is None or 0 <= rep["test_auc"] <= 1
    vi = lb.libsvm_vector_index(spark, sf001).limit(3).collect()
    assert all(len(r.indexed_features) == 400 for r in vi)


def test_lines_are_parsed_once_per_state_of_the_table(spark, sf0001, scratch_dir):
    table = f"{scratch_dir}/libsvm_lines.parquet"
    read = spark.read.parquet(f"{sf0001}/libsvm_lines.parquet")
    read.limit(20).write.parquet(table)
    first = lb.stored_rows(spark, scratch_dir)
    assert lb.stored_rows(spark, scratch_dir) == first
    read.limit(5).write.mode("append").parquet(table)
    assert lb.stored_rows(spark, scratch_dir) != first


def _table(spark, folder, lines):
    """A made-up table of sparse lines."""
    spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "file_name string, line_no int, line string") \
        .write.parquet(f"{folder}/libsvm_lines.parquet")


def test_variance_of_large_values_keeps_its_digits(spark, scratch_dir):
    values = [1e9 + k % 3 for k in range(30)]
    _table(spark, scratch_dir, [f"1 7:{v!r} 9:{k}" for k, v in enumerate(values)] + ["0 7:1000000001"])
    found = {r.feature: r for r in lb.libsvm_column_stats(spark, scratch_dir).where("feature in (6, 8, 20)").collect()}
    assert math.isclose(found[6].variance, np.var([*values, 1e9 + 1], ddof=1), rel_tol=1e-6)
    assert math.isclose(found[8].variance, np.var([*range(30), 0], ddof=1), rel_tol=1e-9)
    assert (found[20].variance, found[20].min, found[20].max) == (0, 0, 0)


def test_selected_features_are_renumbered(spark, scratch_dir):
    # Positions 3 and 10 follow the label, 5 does not, 7 is the same everywhere.
    lines = [f"{k % 2} 3:{1 + k % 2} 5:{k % 3} 7:1" + (" 10:4" if k % 2 else "") for k in range(120)]
    _table(spark, scratch_dir, [*lines, "0", "1 5:2", "1 10:0"])
    assert lb.selected_positions(spark, scratch_dir) == [2, 9]
    rows = {r.line_no: r for r in lb.libsvm_feature_selection(spark, scratch_dir).collect()}
    assert len(rows) == 123 and {r.feature_size for r in rows.values()} == {2}
    assert (rows[0].feature_indices, rows[0].feature_values) == ([0], [1.0])
    assert (rows[1].feature_indices, rows[1].feature_values) == ([0, 1], [2.0, 4.0])
    assert rows[120].feature_indices == rows[121].feature_values == []
    assert (rows[122].feature_indices, rows[122].feature_values) == ([1], [0.0])
    written = lb.libsvm_feature_selection_job(spark, scratch_dir, f"{scratch_dir}/out")
    assert sorted(map(tuple, spark.read.parquet(written["positions"]).collect())) == [(2, 0), (9, 1)]
    assert spark.read.parquet(written["rows"]).count() == 123


def test_renamed_labels_select_the_same_features(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/libsvm_lines.parquet")
    renamed = lines.selectExpr("file_name", "line_no", r"regexp_replace(regexp_replace(line, '^\\s*0(\\.0)?(?=\\s)', '7'), '^\\s*1(\\.0)?(?=\\s)', '0') as line")
    renamed.write.parquet(f"{scratch_dir}/libsvm_lines.parquet")
    assert lb.selected_positions(spark, scratch_dir) == lb.selected_positions(spark, sf001)


def test_training_rows_are_spread_by_their_number(spark, sf001, monkeypatch):
    files = lb.training_rows(spark, sf001).rdd.getNumPartitions()
    n = lb.training_rows(spark, sf001).count()
    monkeypatch.setattr(lb, "ROWS_PER_TASK", n // (files + 3))
    rows, train, _ = lb._split(spark, sf001)
    assert train.rdd.getNumPartitions() >= files + 3 > rows.rdd.getNumPartitions()


def test_training_rows_are_spread_when_most_file_splits_are_empty(spark, scratch_dir, monkeypatch):
    # Made-up lines in one file, whose rows all lie in one of its many splits.
    lines = [("f", k, f"{k % 2} 3:{k} 9:{k * 7 % 1000}") for k in range(2000)]
    spark.createDataFrame(lines, "file_name string, line_no int, line string").coalesce(1) \
        .write.parquet(f"{scratch_dir}/libsvm_lines.parquet")
    monkeypatch.setattr(lb, "ROWS_PER_TASK", 100)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows, train, _ = lb._split(spark, scratch_dir)
        assert rows.rdd.getNumPartitions() > 20
        held = [len(part) for part in train.select("line_no").rdd.glom().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert 1300 < sum(held) < 1500 and max(held) <= 120
