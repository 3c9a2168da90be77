"""Churn rows from events, costs of thresholds, retention offers and payouts."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from statlake.operators.evaluation import cheapest_threshold
from statlake.plans import activity, deals, scores
from tests.parity import assert_same

CASES = [
    (activity.activity_churn_table, activity.ACTIVITY_CHURN_TABLE_SQL, ["user_id"]),
    (scores.churn_score_threshold_cost, scores.CHURN_SCORE_THRESHOLD_COST_SQL, ["model_name"]),
    (scores.churn_retention_offers, scores.CHURN_RETENTION_OFFERS_SQL, ["customer_id"]),
    (deals.commission_monthly_payout, deals.COMMISSION_MONTHLY_PAYOUT_SQL, ["sales_rep", "month"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, sf001, odd_dir, job, sql, keys):
    for data_dir in (sf001, odd_dir):
        assert assert_same(job(spark, data_dir), data_dir, sql, keys) > 0


def _events(spark, rows, shift=timedelta(0)):
    start = datetime(2015, 3, 1) + shift
    return spark.createDataFrame(
        [(i, start + timedelta(minutes=m) if m is not None else None, user, kind, value)
         for i, m, user, kind, value in rows],
        "event_id long, ts timestamp_ntz, user_id long, event_type string, value double")


def test_visits_end_after_half_an_hour(spark):
    # Made-up events; the last one sets the cutoff to minute 4320 - 1440 = 2880.
    rows = [(1, 0, 1, "view", None), (2, 30, 1, "purchase", 5.0), (2, 30, 1, "purchase", 5.0), (3, 61, 1, "purchase", float("nan")),
            (4, 2880, 2, "purchase", 2.0), (4, 2880, 2, "purchase", 3.0), (5, 2881, 2, "purchase", 100.0),
            (6, 4320, 3, "view", 1.0), (7, None, 1, "view", 1.0), (8, 10, None, "purchase", 1.0)]
    want = {(1, 1, 2, 5.0, 1), (2, 0, 1, 5.0, 0)}
    for shift in (timedelta(0), timedelta(days=28, minutes=17, microseconds=3)):
        got = activity.churn_table(_events(spark, rows, shift))
        assert {tuple(r) for r in got.collect()} == want
    assert activity.churn_table(_events(spark, rows).limit(0)).count() == 0


def test_written_churn_rows(spark, sf0001, scratch_dir):
    path = activity.activity_churn_table_job(spark, sf0001, scratch_dir)
    assert spark.read.parquet(path).count() == activity.activity_churn_table(spark, sf0001).count()


def test_threshold_costs_scale_and_tie(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.8), ("a", 0, 0.8), ("a", 0, 0.7), ("a", 1, 0.6), ("b", 0, 0.5), ("c", None, 0.5)]
    df = spark.createDataFrame(rows, "m string, label int, score double")
    find = lambda missed, needless: {r.m: tuple(r)[1:] for r in cheapest_threshold(
        df, ["m"], missed_cost=missed, needless_cost=needless).collect()}
    assert find(3, 1) == {"a": (0.9, 3.0, 1, 1, 0), "b": (None, 0.0, 0, 0, 0)}  # a tie with offers to all
    assert find(0.3, 0.1)["a"][0] == 0.9  # 3 * 0.1 is above 0.3 in floating point
    assert find(4, 1)["a"] == (0.6, 3.0, 5, 0, 3)


def test_payouts_add_up_to_the_latest_versions(spark, sf001):
    paid = deals.commission_monthly_payout(spark, sf001).groupBy("sales_rep").agg(F.sum("payout").alias("paid"))
    latest = deals.latest_deals(spark, sf001, ["commission", "sales_reps"]).withColumn("year", F.lit(""))
    owed = deals.rep_shares(latest).groupBy("sales_rep").agg(F.sum("share").alias("owed"))
    apart = paid.join(owed, "sales_rep", "full").where("paid is null or abs(paid - coalesce(owed, 0)) > 1e-6")
    assert apart.isEmpty()


def test_payouts_of_corrected_deals_take_one_shuffle_of_the_feed(spark, scratch_dir):
    # Made-up loads: deal 1 has copies, a correction within March and others in May and June; odd rows follow.
    at = lambda month, day=1: datetime(2015, month, day, 12)
    rows = [(1, 100, ["A", "b "], at(3)), (1, 100, ["A", "b "], at(3)), (1, 60, ["a", "B"], at(3, 31)), (1, 90, ["a", None, " "], at(5)),
            (1, None, ["a"], at(6)), (None, 7, ["c"], at(3)), (None, 8, ["c"], at(4)), (2, 5, [], at(3)), (3, 5, None, at(3)),
            (4, 5, ["d"], None), (4, 6, ["d"], at(4))]
    spark.createDataFrame(rows, "deal_id long, commission int, sales_reps array<string>, loaded_at timestamp_ntz").repartition(
        3).write.parquet(f"{scratch_dir}/commission_deals.parquet")
    paid = deals.commission_monthly_payout(spark, scratch_dir)
    assert {(r.sales_rep, r.month.month, r.earned, r.taken_back, r.payout) for r in paid.collect()} == {
        ("a", 3, 30, 0, 30), ("b", 3, 30, 0, 30), ("a", 5, 30, 30, 0), ("b", 5, 0, 30, -30), ("a", 6, 0, 30, -30),
        ("c", 3, 7, 0, 7), ("c", 4, 8, 7, 1), ("d", 4, 6, 0, 6)}
    plan = paid._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning(") == 2  # the feed by deal, then the sums by rep and month
    assert "partial_max_by" in plan  # so a deal with very many loads is reduced before it is sent
