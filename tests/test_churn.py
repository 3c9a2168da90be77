import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statlake.plans import churn as c
from tests.parity import assert_same, duck

CASES = [
    (c.churn_global_aggregates, c.CHURN_GLOBAL_AGGREGATES_SQL, None),
    (c.churn_describe, c.CHURN_DESCRIBE_SQL, ["column_name"]),
    (c.churn_covariance, c.CHURN_COVARIANCE_SQL, None),
    (c.churn_impute_mean, c.CHURN_IMPUTE_MEAN_SQL, ["customer_id"]),
    (c.churn_impute_complete_case, c.CHURN_IMPUTE_COMPLETE_CASE_SQL, ["customer_id"]),
    (c.churn_training_table, c.CHURN_TRAINING_TABLE_SQL, ["customer_id"]),
    (c.churn_nan_replace, c.CHURN_NAN_REPLACE_SQL, ["customer_id"]),
    (c.churn_drop_duplicate_profiles, c.CHURN_DROP_DUPLICATE_PROFILES_SQL, ["customer_id"]),
    (c.churn_feature_slice, c.CHURN_FEATURE_SLICE_SQL, ["customer_id"]),
    (c.churn_outlier_removal, c.CHURN_OUTLIER_REMOVAL_SQL, ["customer_id"]),
    (c.churn_feature_stages, c.CHURN_FEATURE_STAGES_SQL, ["customer_id"]),
    (c.nationality_string_index, c.NATIONALITY_STRING_INDEX_SQL, ["customer_id"]),
    (c.nationality_index_roundtrip, c.NATIONALITY_INDEX_ROUNDTRIP_SQL, ["customer_id"]),
    (c.nationality_one_hot, c.NATIONALITY_ONE_HOT_SQL, ["customer_id"]),
    (c.nationality_one_hot_full, c.NATIONALITY_ONE_HOT_FULL_SQL, ["customer_id"]),
    (c.churn_nationality_year_crosstab, c.CHURN_NATIONALITY_YEAR_CROSSTAB_SQL,
     ["nationality", "signup_year"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[x[0].__name__ for x in CASES])
def test_churn_jobs_match_sql(spark, sf001, odd_dir, job, sql, keys):
    for data_dir in (sf001, odd_dir):
        assert assert_same(job(spark, data_dir), data_dir, sql, keys) > 0


def test_chi_squared_statistics(spark, sf001):
    got = c.nationality_uniformity_test(spark, sf001).first()
    want = duck(sf001, c.NATIONALITY_UNIFORMITY_TEST_STATISTIC_SQL).iloc[0]
    assert math.isclose(got.statistic, want.statistic, rel_tol=1e-9)
    assert got.degrees_of_freedom == want.degrees_of_freedom
    assert 0 <= got.p_value <= 1
    got = c.churn_nationality_independence(spark, sf001).first()
    want = duck(sf001, c.CHURN_NATIONALITY_INDEPENDENCE_STATISTIC_SQL).iloc[0]
    assert math.isclose(got.statistic, want.statistic, rel_tol=1e-9)
    assert got.degrees_of_freedom == want.degrees_of_freedom


def test_outlier_removal_laws(spark, sf001):
    scores = c.churn_outlier_scores(spark, sf001).toPandas()
    n = len(scores)
    assert math.isclose(scores.mahalanobis_sq.sum(), 3 * (n - 1), rel_tol=1e-6)
    kept = c.churn_outlier_removal(spark, sf001).toPandas()
    assert len(kept) == n - 2
    removed = scores[~scores.customer_id.isin(kept.customer_id)]
    assert removed.mahalanobis_sq.min() >= kept.mahalanobis_sq.max()
    # Cross-check the score with NumPy on the same rows.
    x = scores[["sessions", "revenue", "recency"]].to_numpy()
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    r = np.corrcoef(x, rowvar=False)
    want = np.einsum("ij,jk,ik->i", z, np.linalg.inv(r), z)
    assert np.allclose(np.sort(want), np.sort(scores.mahalanobis_sq.to_numpy()), rtol=1e-6)


def test_feature_stages(spark, sf001):
    out = c.churn_feature_stages(spark, sf001).toPandas()
    feats = np.vstack(out.features.to_numpy())
    sd = feats.std(0, ddof=1)
    assert np.allclose(sd[sd > 0], 1.0)


def test_random_columns_and_split(spark, sf001):
    df = c.customer_random_columns(spark, sf001).toPandas()
    n = len(df)
    assert abs(df.uniform.mean() - 0.5) < 5 * 0.2887 / math.sqrt(n)
    assert abs(df.normal.mean()) < 5 / math.sqrt(n)
    assert abs(df.normal.var() - 1) < 5 * math.sqrt(2 / n)
    again = c.customer_random_columns(spark, sf001).toPandas()
    assert df.sort_values("customer_id").equals(again.sort_values("customer_id"))
    split = c.churn_train_test_split(spark, sf001).toPandas()
    share = (split.split == "train").mean()
    assert abs(share - 0.7) < 5 * math.sqrt(0.21 / len(split))
    assert split.customer_id.is_unique


def test_poisson_and_exact_sample(spark, sf001):
    df = c.poisson_series(spark, sf001).toPandas()
    n = len(df)
    assert abs(df.value.mean() - 1) < 5 * math.sqrt(1 / n)
    assert abs(df.value.var(ddof=0) - 1) < 5 * math.sqrt(3 / n)
    sample = c.customer_stratified_exact_sample(spark, sf001).toPandas()
    nat = c.nationality_string_index(spark, sf001).where(
        F.col("nationality").isNotNull()).groupBy("nationality").count().toPandas()
    got = sample.groupby("nationality").size()
    for row in nat.itertuples():
        assert got[row.nationality] == math.ceil(0.1 * row.count)
    assert sample.customer_id.is_unique


def test_balanced_sample_has_exact_sizes(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        sizes = duck(data_dir, "SELECT churn, count(*) AS n FROM churn_customers WHERE churn IS NOT NULL GROUP BY 1")
        got = c.churn_balanced_sample(spark, data_dir).toPandas()
        assert set(got.groupby("churn").size()) == {sizes.n.min()} and got.customer_id.is_unique
        assert set(got.churn) == set(sizes.churn)
    n = dict(zip(sizes.churn, sizes.n))
    some = c.churn_balanced_sample(spark, odd_dir, {1: 0.5}).toPandas()
    assert set(some.churn) == {1} and len(some) == math.ceil(0.5 * n[1])


def test_unlabelled_customers_are_ranked_by_risk(spark, sf001):
    got = c.churn_unlabelled_scoring(spark, sf001).toPandas().sort_values("risk_rank")
    want = duck(sf001, "SELECT customer_id FROM churn_customers WHERE churn IS NULL")
    assert sorted(got.customer_id) == sorted(want.customer_id)
    assert list(got.risk_rank) == list(range(1, len(got) + 1))
    order = sorted(zip(-got.probability, got.customer_id))
    assert [i for _, i in order] == list(got.customer_id)
    assert got.probability.between(0, 1).all()


def test_penalty_selection_reports_one_choice(spark, sf001):
    got = c.churn_penalty_selection(spark, sf001).toPandas()
    assert len(got) == 4 and got.chosen.sum() == 1
    best = got[got.chosen].iloc[0]
    assert best.validation_auc == got.validation_auc.max() > 0.5
    assert got.test_auc.notna().equals(got.chosen)


def test_models(spark, sf001):
    report = c.fit_churn_logistic(spark, sf001).figures
    assert report["test_auc"] > 0.6
    tree = c.fit_churn_tree(c._tree_rows(spark, sf001)).figures
    assert tree["test_accuracy"] > tree["majority_accuracy"]
    over = c.churn_logistic_param_override(spark, sf001).toPandas()
    assert len(over) == 8
    assert len(c.churn_staged_fit_inspection(spark, sf001).limit(5).collect()) == 5


def test_pipeline_roundtrip(spark, sf001):
    out = c.churn_pipeline_roundtrip(spark, sf001).toPandas()
    assert len(out) > 0 and out.same.all()


def test_param_override_leaves_estimator_unchanged(spark, sf0001):
    first = c.churn_logistic_param_override(spark, sf0001).toPandas()
    again = c.churn_logistic_param_override(spark, sf0001).toPandas()
    base1 = first[first.fit == "base"].sort_values("term").weight.to_numpy()
    base2 = again[again.fit == "base"].sort_values("term").weight.to_numpy()
    assert np.allclose(base1, base2, rtol=1e-12)
    assert set(first.term) == {"intercept", "sessions", "revenue", "recency"}
