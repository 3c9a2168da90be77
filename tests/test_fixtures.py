"""Small hand-checked cases: the worked examples of the operations, plus
empty, single-row, all-null and constant inputs.  Every row here is made
up for the tests (customers, sales reps, nationalities included)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statlake.functions.distributions import chi2_sf
from statlake.operators import evaluation as ev
from statlake.operators import features as fe
from statlake.operators import missing as mi
from statlake.operators import outliers as ol
from statlake.operators import relational as rel
from statlake.operators import stats as st
from statlake.plans.deals import rep_shares

# Customer rows of the worked example: churn, sessions, revenue, recency.
CUSTOMERS = [(1, 1, 20, 61.24, 103), (2, 1, 8, 80.64, 23), (3, 0, 4, 100.94, 42),
             (4, 0, 8, 99.48, 26), (5, 1, 17, 120.56, 47)]
FIG = ["sessions", "revenue", "recency"]


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame(CUSTOMERS, "id long, churn int, sessions int, revenue double, recency int")


def test_pearson_and_spearman(spark):
    df = spark.createDataFrame([(2.0, 1.0), (9.0, 3.0), (-7.0, 5.0)], "x double, y double")
    assert math.isclose(st.pearson_pair(df, "x", "y").first().pearson, -0.561041, abs_tol=1e-6)
    assert math.isclose(st.spearman_pair(df, "x", "y").first().spearman, -0.5, abs_tol=1e-12)


def test_correlation_matrix(spark):
    df = spark.createDataFrame([(2.0, 9.0, -7.0), (1.0, -3.0, 5.0), (4.0, 0.0, -5.0)], "a double, b double, c double")
    got = {(r.i, r.j): r.value for r in st.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert math.isclose(got[(0, 1)], 0.052414, abs_tol=1e-6)
    assert math.isclose(got[(0, 2)], -0.644902, abs_tol=1e-6)
    assert math.isclose(got[(1, 2)], -0.797017, abs_tol=1e-6)
    assert got[(2, 1)] == got[(1, 2)] and got[(1, 1)] == 1.0


def test_records_describe_and_covariance(spark):
    df = spark.createDataFrame([("a", 1, 3.7), ("b", -2, 2.1), ("c", 6, 0.7)], "d string, v1 int, v2 double")
    rows = {r.column_name: r for r in st.describe(df, ["v1", "v2"]).collect()}
    assert math.isclose(rows["v1"].mean, 1.666667, abs_tol=1e-6)
    assert math.isclose(rows["v2"].stddev, 1.501111, abs_tol=1e-6)
    cov = st.covariance_pair(df, "v1", "v2").first()
    assert math.isclose(cov.covariance, -3.566667, abs_tol=1e-6)
    assert math.isclose(cov.pearson, -0.587912, abs_tol=1e-6)


def test_chi_squared_examples(spark):
    assert math.isclose(chi2_sf(0.295, 6), 0.999521, abs_tol=1e-6)
    # Contingency table a x b with counts (column-major source).
    cells = [(0, 0, 13), (0, 1, 80), (1, 0, 47), (1, 1, 11), (2, 0, 40), (2, 1, 9)]
    rows = [(a, b) for a, b, c in cells for _ in range(c)]
    df = spark.createDataFrame(rows, "a int, b int")
    got = st.chisq_independence(df, "a", "b").first()
    assert math.isclose(got.statistic, 90.225890, abs_tol=1e-5)
    assert got.degrees_of_freedom == 2
    assert got.p_value < 1e-19


def test_standardise_normalise_minmax(spark, customers):
    vec = fe.assemble(customers, FIG, "f")
    scaled = fe.standard_scale(vec, "f", "s", with_mean=True)
    row1 = scaled.where("id = 1").select(fe.to_array("s").alias("s")).first().s
    assert np.allclose(row1, [1.270766, -1.392486, 1.697074], atol=1e-6)
    l1 = fe.normalize(vec, "f", "n", 1.0).where("id = 1").select(fe.to_array("n").alias("n")).first().n
    assert np.allclose(l1, [0.108554, 0.332393, 0.559053], atol=1e-6)
    mm = fe.minmax_scale(vec, "f", "m", -1.0, 1.0).where("id = 2").select(fe.to_array("m").alias("m")).first().m
    assert np.allclose(mm, [-0.5, -0.345920, -1.0], atol=1e-6)
    sliced = fe.slice_vector(vec, "f", [0, 1], "s2").where("id = 1").select(fe.to_array("s2").alias("s")).first().s
    assert sliced == [20.0, 61.24]


def test_mahalanobis_example(spark, customers):
    scored = ol.mahalanobis_sq(customers, FIG).orderBy("id").toPandas()
    assert np.allclose(scored.mahalanobis_sq, [3.166159, 2.363512, 2.984590, 0.489641, 2.996097], atol=1e-6)
    assert math.isclose(scored.mahalanobis_sq.sum(), 12.0, rel_tol=1e-9)
    kept, removed = ol.remove_top(ol.mahalanobis_sq(customers, FIG), 2, "id")
    assert sorted(r.id for r in removed.collect()) == [1, 5]
    assert kept.count() == 3


def test_constant_and_tiny_inputs(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert st.pearson_pair(const, "x", "y").first().pearson is None
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    row = st.covariance_pair(single, "x", "y").first()
    assert row.n == 1 and row.covariance is None and row.pearson is None
    empty = spark.createDataFrame([], "x double, y double")
    assert st.pearson_pair(empty, "x", "y").first().n == 0
    nulls = spark.createDataFrame([(None, None), (float("nan"), 1.0)], "x double, y double")
    agg = st.global_min_mean_max(nulls, ["x"]).first()
    assert agg.rows == 2 and agg.x_min is None and agg.x_mean is None
    # A constant feature scores 0 and does not break the inverse.
    df = spark.createDataFrame([(i, float(i), 5.0, float(i * i % 7)) for i in range(6)],
                               "id long, a double, b double, c double")
    scores = ol.mahalanobis_sq(df, ["a", "b", "c"]).toPandas()
    assert math.isclose(scores.mahalanobis_sq.sum(), 2 * 5, rel_tol=1e-9)


def test_imputers_tell_apart(spark):
    df = spark.createDataFrame([(1, 1.0, 10.0), (2, float("nan"), 20.0), (3, 4.0, None), (4, 7.0, 40.0)],
                               "id int, a double, b double")
    own = {r.id: r.a for r in mi.impute_mean(df, ["a"]).collect()}
    assert own[2] == 4.0
    cc = {r.id: (r.a, r.b) for r in mi.impute_complete_case(df, ["a", "b"]).collect()}
    assert cc[2][0] == 4.0 and cc[3][1] == 25.0
    assert mi.replace_nan(df, "a", 0.0).where("id = 2").first().a == 0.0
    assert mi.drop_any_missing(df, ["a", "b"]).count() == 2
    assert mi.drop_below_threshold(df, ["a", "b"], 2).count() == 2


def test_nationality_index_and_one_hot(spark):
    rows = [(1, "US"), (2, "UK"), (3, "FR"), (4, "US"), (5, "US"), (6, "FR")]
    df = spark.createDataFrame(rows, "id int, nat string")
    indexed, labels = fe.index_strings(df, "nat", "idx", keep_invalid=False)
    assert labels == ["US", "FR", "UK"]
    enc = fe.one_hot(indexed, "idx", "v", drop_last=True).where("id = 2").select(fe.to_array("v").alias("v"))
    assert enc.first().v == [0.0, 0.0]
    full = fe.one_hot(indexed, "idx", "v", drop_last=False).where("id = 2").select(fe.to_array("v").alias("v"))
    assert full.first().v == [0.0, 0.0, 1.0]
    back = fe.index_to_string(indexed, "idx", "lab").collect()
    assert all(r.lab == r.nat for r in back)


def test_sales_split_and_pivot(spark):
    rows = [(1, "2013", 1000, ["Jim", "Tom"]), (2, "2013", 1100, ["Fred", "Ann"]), (3, "2014", 2800, ["Jim"])]
    df = spark.createDataFrame(rows, "deal_id long, year string, commission int, sales_reps array<string>")
    wide = rep_shares(df).groupBy("sales_rep").pivot("year", ["2013", "2014"]).agg(F.sum("share"))
    got = {r.sales_rep: (r["2013"], r["2014"]) for r in wide.collect()}
    assert got == {"ann": (550.0, None), "fred": (550.0, None), "jim": (500.0, 2800.0),
                   "tom": (500.0, None)}


def test_latest_version_and_first_per_value(spark):
    rows = [(1, 5, "a"), (1, 7, "b"), (1, 7, "b"), (2, 1, None), (3, 2, None)]
    df = spark.createDataFrame(rows, "k long, v long, t string")
    latest = {r.k: r.t for r in rel.latest_version(df, "k", "v").collect()}
    assert latest == {1: "b", 2: None, 3: None}
    firsts = {r.k for r in rel.first_per_value(df, ["t"], "k").collect()}
    assert firsts == {1, 2}


def test_latest_version_of_odd_rows(spark):
    rows = [("a", None, 1), ("x", 5, 2), ("x", 5, 2), ("y", None, 2), (None, 3, None), ("z", 4, None), ("b", None, 3)]
    df = spark.createDataFrame(rows, "t string, v long, k long")
    latest = rel.latest_version(df, "k", "v")
    assert latest.columns == ["t", "v", "k"]
    # keys 1 and 3 have no version at all
    assert sorted(map(tuple, latest.collect()), key=str) == [("x", 5, 2), ("z", 4, None), (None,) * 3, (None,) * 3]
    assert sorted(map(tuple, rel.latest_version(df.select("k", "v"), "k", "v").collect()), key=str) == [
        (2, 5), (None, 4), (None, None), (None, None)]


def test_auc_ties_and_single_class(spark):
    rows = [("m", 1, 0.5), ("m", 0, 0.5), ("m", 1, 0.9), ("m", 0, 0.1), ("z", 1, 0.3)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = {r.g: r.auc for r in ev.area_under_roc(df, ["g"], "label", "score").collect()}
    assert math.isclose(got["m"], (1 + 1 + 1 + 0.5) / 4)
    assert got["z"] is None


def test_seeded_draws_ignore_partitioning(spark):
    from statlake.functions import random as rnd
    from statlake.operators import sampling as sa
    base = spark.range(5000).withColumnRenamed("id", "key")
    one = base.coalesce(1)
    many = base.repartition(13)
    for df_a, df_b in ((one, many),):
        a = sa.split_labels(df_a, {"train": 0.7, "test": 0.3}, 5, ["key"]).toPandas()
        b = sa.split_labels(df_b, {"train": 0.7, "test": 0.3}, 5, ["key"]).toPandas()
        assert a.sort_values("key").reset_index(drop=True).equals(
            b.sort_values("key").reset_index(drop=True))
        ka = sorted(r.key for r in sa.with_replacement(df_a, 1.0, 9, ["key"]).collect())
        kb = sorted(r.key for r in sa.with_replacement(df_b, 1.0, 9, ["key"]).collect())
        assert ka == kb
        ga = df_a.select("key", rnd.gamma(3, ["key"], 2.5).alias("g")).orderBy("key").toPandas()
        gb = df_b.select("key", rnd.gamma(3, ["key"], 2.5).alias("g")).orderBy("key").toPandas()
        assert ga.equals(gb)
        # Non-integer shape uses the rejection method: check its mean too.
        assert abs(ga.g.mean() - 2.5) < 5 * math.sqrt(2.5 / len(ga))
