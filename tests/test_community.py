import csv
import io
import math

import numpy as np
import pytest

from statlake.plans import community as m
from statlake.sources.delimited import parse_with_headers, upsert_latest
from tests.parity import assert_same

CASES = [
    (m.community_pearson_pair, m.COMMUNITY_PEARSON_PAIR_SQL, None),
    (m.community_spearman_pair, m.COMMUNITY_SPEARMAN_PAIR_SQL, None),
    (m.community_na_drop_all, m.COMMUNITY_NA_DROP_ALL_SQL, ["community_id"]),
    (m.community_na_drop_any, m.COMMUNITY_NA_DROP_ANY_SQL, ["community_id"]),
    (m.community_na_drop_threshold, m.COMMUNITY_NA_DROP_THRESHOLD_SQL, ["community_id"]),
    (m.community_na_fill, m.COMMUNITY_NA_FILL_SQL, ["community_id"]),
    (m.community_mask_above, m.COMMUNITY_MASK_ABOVE_SQL, ["community_id"]),
    (m.community_coordinate_entries, m.COMMUNITY_COORDINATE_ENTRIES_SQL, ["i", "j"]),
    (m.community_indexed_rows, m.COMMUNITY_INDEXED_ROWS_SQL, ["community_id"]),
    (m.community_formula_features, m.COMMUNITY_FORMULA_FEATURES_SQL, ["community_id"]),
    (m.community_kernel_density, m.COMMUNITY_KERNEL_DENSITY_SQL, ["point"]),
    (m.community_corr_matrix, m.COMMUNITY_CORR_MATRIX_SQL, ["i", "j"]),
    (m.community_standard_scale, m.COMMUNITY_STANDARD_SCALE_SQL, ["community_id"]),
    (m.community_minmax_scale, m.COMMUNITY_MINMAX_SCALE_SQL, ["community_id"]),
    (m.community_normalize_rows, m.COMMUNITY_NORMALIZE_ROWS_SQL, ["community_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[x[0].__name__ for x in CASES])
def test_community_jobs_match_sql(spark, sf001, odd_dir, job, sql, keys):
    for data_dir in (sf001, odd_dir):
        assert assert_same(job(spark, data_dir), data_dir, sql, keys) > 0


def _numpy_rows(spark, data_dir, cols):
    df = m._communities(spark, data_dir).select("community_id", *cols).toPandas()
    return df.dropna()


def test_scalers_against_numpy(spark, sf001):
    rows = _numpy_rows(spark, sf001, m.SCALE_FEATURES).sort_values("community_id")
    x = rows[m.SCALE_FEATURES].to_numpy()
    got = m.community_standard_scale(spark, sf001).toPandas().sort_values("community_id")
    assert np.allclose(np.vstack(got.scaled), x / x.std(0, ddof=1))
    got = m.community_minmax_scale(spark, sf001).toPandas().sort_values("community_id")
    lo, hi = x.min(0), x.max(0)
    assert np.allclose(np.vstack(got.scaled), -1 + 2 * (x - lo) / (hi - lo))
    got = m.community_normalize_rows(spark, sf001).toPandas().sort_values("community_id")
    norms = np.abs(x).sum(1, keepdims=True)
    assert np.allclose(np.vstack(got.normalized), x / norms)


def test_pca_against_numpy(spark, sf001):
    rows = _numpy_rows(spark, sf001, m.NUMERIC)
    cov = np.cov(rows[m.NUMERIC].to_numpy(), rowvar=False)
    got = m.community_pca(spark, sf001).toPandas()
    assert len(got) == 120
    load = got.pivot(index="feature", columns="component", values="loading").loc[m.NUMERIC]
    v = load.to_numpy()
    assert np.allclose(v.T @ v, np.eye(10), atol=1e-9)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(-vals)[:10]]
    assert np.allclose(np.abs(top.T @ v).diagonal(), 1, atol=1e-6)
    for j in range(10):
        col = v[:, j]
        assert col[np.argmax(np.abs(col))] > 0


def test_ks_and_mahalanobis(spark, sf001):
    rows = _numpy_rows(spark, sf001, ["household_size"])
    x = np.sort(rows.household_size.to_numpy())
    n = len(x)
    mu, sd = x.mean(), x.std(ddof=1)
    cdf = np.array([0.5 * math.erfc(-(v - mu) / sd / math.sqrt(2)) for v in x])
    i = np.arange(1, n + 1)
    stat = max(np.max(cdf - (i - 1) / n), np.max(i / n - cdf))
    got = m.community_ks_normal(spark, sf001).first()
    assert got.n == n and math.isclose(got.statistic, stat, rel_tol=1e-9)
    assert 0 <= got.p_value <= 1
    scores = m.community_mahalanobis_scores(spark, sf001).toPandas()
    assert math.isclose(scores.mahalanobis_sq.sum(), 6 * (len(scores) - 1), rel_tol=1e-6)
    ordered = scores.sort_values(["mahalanobis_sq", "community_id"], ascending=[False, True])
    assert list(ordered["rank"]) == list(range(1, len(scores) + 1))


def test_regression_laws(spark, sf001):
    coef = m.community_crime_regression(spark, sf001).toPandas().set_index("term").weight
    res = m.community_regression_residuals(spark, sf001).toPandas()
    feats = m.community_formula_features(spark, sf001).toPandas().set_index("community_id")
    x = np.vstack(feats.loc[res.community_id].features)
    pred = coef["intercept"] + x @ coef[m.SCALE_FEATURES].to_numpy()
    assert np.allclose(pred, res.prediction, rtol=1e-9)
    summ = m.community_regression_summary(spark, sf001).first()
    y, p = res.label.to_numpy(), res.prediction.to_numpy()
    assert math.isclose(summ.mse, np.mean((y - p) ** 2), rel_tol=1e-9)
    assert math.isclose(summ.explained_variance, np.mean((p - y.mean()) ** 2), rel_tol=1e-9)
    assert math.isclose(summ.rmse ** 2, summ.mse, rel_tol=1e-9)
    ols = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]
    r2_ols = 1 - np.sum((y - np.column_stack([np.ones(len(x)), x]) @ ols) ** 2) / np.sum((y - y.mean()) ** 2)
    assert summ.r2 >= 0.9 * r2_ols
    hist = m.community_crime_history(spark, sf001).toPandas()
    assert 1 <= len(hist) <= 11
    all_terms = m.community_formula_all_terms(spark, sf001)
    assert all_terms.count() > 0


def test_generators(spark, sf001):
    g = m.gamma_series(spark, sf001).toPandas()
    n = len(g)
    assert (g.value > 0).all()
    assert abs(g.value.mean() - 2) < 5 * math.sqrt(2 / n)
    assert abs(g.value.var() - 2) < 2 * 5 * math.sqrt(3 / n)
    v = m.normal_vector_rows(spark, sf001).toPandas()
    arr = np.vstack(v.features)
    assert np.all(np.abs(arr.mean(0)) < 5 / math.sqrt(n))
    assert np.all(np.abs(arr.var(0, ddof=1) - 1) < 5 * math.sqrt(2 / n))


# Made-up CSV deliveries for the parser test, including malformed lines.
FILES = {
    "a_2015.csv": [
        "community_id,state_code,community_name,population,household_size",
        '1,5,"Town, ""Old""",100,2.5',
        "2,6,Plain,200,?",
        "3,7,Bad,n/a,1.0",
        "4,8,Short",
        "",
        '5,9,"Quote"broken,1,1.0',
        "6,10,Carriage,300,3.5\r",
    ],
    "b_2016.csv": [
        "HOUSEHOLD_SIZE, Community_ID ,state_code,population,community_name",
        "9.5,1,5,111,Renamed",
        "1.5,7,2,70,",
    ],
}


def test_csv_parse_and_upsert(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("community_id", T.LongType()),
                           T.StructField("state_code", T.IntegerType()),
                           T.StructField("community_name", T.StringType()),
                           T.StructField("population", T.LongType()),
                           T.StructField("household_size", T.DoubleType())])
    rows = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    records, quarantine = parse_with_headers(lines, schema)
    got = {r.community_id: r for r in records.collect()}
    assert got[1].community_name == "Renamed"
    assert set(got) == {1, 2, 6, 7}
    first = [r for r in records.collect() if r.file_name == "a_2015.csv" and r.community_id == 1][0]
    assert first.community_name == next(csv.reader(io.StringIO(FILES["a_2015.csv"][1])))[2]
    assert got[2].household_size is None and got[6].household_size == 3.5
    assert got[7].community_name is None
    bad = {r.line_no: r.reason for r in quarantine.collect()}
    assert set(bad) == {4, 5, 6, 7}
    base = spark.createDataFrame([(1, 1, "Base", 5, 0.1), (99, 1, "Only", 5, 0.2)], schema)
    merged = {r.community_id: r for r in upsert_latest(base, records, "community_id").collect()}
    assert merged[1].community_name == "Renamed" and merged[99].community_name == "Only"
    assert len(merged) == 5


def test_csv_ingest_on_tables(spark, sf001):
    merged = m.community_csv_ingest(spark, sf001)
    base = m._communities(spark, sf001)
    assert merged.count() >= base.count()
    assert merged.select("community_id").distinct().count() == merged.count()
    _, quarantine = m.parse_community_csv(spark, sf001)
    assert quarantine.count() > 0
