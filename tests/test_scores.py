from statlake.plans import scores as s
from tests.parity import assert_same

CASES = [
    (s.model_auc_by_model, s.MODEL_AUC_BY_MODEL_SQL, ["model_name"]),
    (s.model_roc_curve, s.MODEL_ROC_CURVE_SQL, ["model_name", "threshold", "fpr"]),
    (s.model_threshold_metrics, s.MODEL_THRESHOLD_METRICS_SQL, ["model_name", "threshold"]),
    (s.model_pr_curve, s.MODEL_PR_CURVE_SQL, ["model_name", "threshold"]),
    (s.model_best_threshold, s.MODEL_BEST_THRESHOLD_SQL, ["model_name"]),
    (s.model_multiclass_metrics, s.MODEL_MULTICLASS_METRICS_SQL, ["model_name"]),
    (s.model_revenue_regression_metrics, s.MODEL_REVENUE_REGRESSION_METRICS_SQL, ["model_name"]),
    (s.churn_score_monthly_report, s.CHURN_SCORE_MONTHLY_REPORT_SQL, ["model_name", "month"]),
]


def test_score_jobs_match_sql(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        for job, sql, keys in CASES:
            n = assert_same(job(spark, data_dir), data_dir, sql, keys)
            assert n > 0, job.__name__


def test_score_drift_statistic_matches_sql(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        drift = s.model_score_drift(spark, data_dir)
        assert drift.where("p_value < 0 OR p_value > 1 OR p_value IS NULL").isEmpty()
        assert assert_same(drift.drop("p_value"), data_dir, s.MODEL_SCORE_DRIFT_STATISTIC_SQL,
                           ["model_name", "month"]) > 0


def test_roc_trapezoid_equals_auc(spark, sf001):
    roc = s.model_roc_curve(spark, sf001).toPandas()
    auc = s.model_auc_by_model(spark, sf001).toPandas().set_index("model_name")["auc"]
    for name, grp in roc.groupby("model_name"):
        g = grp.sort_values(["fpr", "tpr"])
        area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2
                   for a, b in zip(g.iloc[:-1].itertuples(), g.iloc[1:].itertuples()))
        assert abs(area - auc[name]) < 1e-9
