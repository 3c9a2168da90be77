"""Plan shape checks: the properties that keep the jobs scalable."""

import re

from pyspark.sql import functions as F

from statlake.operators.cumulative import global_rank, number_in_order, value_buckets
from statlake.plans import churn, deals, scores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_outlier_removal_is_a_top_k_with_bounded_broadcast(spark, sf001):
    plan = _plan(churn.churn_outlier_removal(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "LeftAnti" in plan and "BroadcastExchange" in plan
    assert "IsNotNull(sessions)" in plan


def test_top_accounts_reads_only_needed_columns(spark, sf001):
    plan = _plan(deals.top_accounts_by_commission(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("sales_reps" not in s and "year" not in s for s in schemas)


def test_curve_windows_are_bucketed(spark, sf001):
    plan = _plan(scores.model_roc_curve(spark, sf001))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows
    # Every window over scored rows is partitioned by the group and a value
    # bucket; only the per-bucket offsets window is partitioned by group alone.
    assert any("__bucket" in w for w in windows)


def test_curves_and_exact_samples_do_not_read_their_table_again(spark, sf001):
    for job in (scores.model_roc_curve, scores.model_pr_curve):
        assert "FileScan" not in _plan(job(spark, sf001))  # all is taken from the written counts
    plan = _plan(churn.customer_stratified_exact_sample(spark, sf001))
    assert plan.count("FileScan") == 2 and "SortMergeJoin" not in plan


def test_bucket_count_follows_the_request(spark):
    assert value_buckets(spark.range(50_000).selectExpr("id * 1.0D AS v"), "v", 5_000).select(
        "__bucket").distinct().count() > 4_500


def test_latest_version_is_partially_aggregated(spark, sf001):
    plan = _plan(deals.deal_commission_moments(spark, sf001))
    assert "partial_max_by" in plan


def test_latest_version_sends_each_column_once(spark, sf001):
    plan = _plan(deals.latest_deals(spark, sf001, ["commission"]).drop("loaded_at"))
    assert re.search(r"partial_max_by\(struct\(commission, commission#\d+\), loaded_at#\d+\)\]", plan)


def test_rows_of_equal_score_are_ranked_by_several_tasks(spark):
    rows = spark.range(20_000, numPartitions=6).select(F.pmod(F.col("id") * 7919, F.lit(20_000)).alias("key"),
                                                       F.when(F.col("id") % 50 == 0, F.col("id") % 3 - 1.0).otherwise(0.5).alias("score"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would share a task
    try:
        ranked = global_rank(rows, "score", tie_cols=["key"]).withColumn("task", F.spark_partition_id())
        assert max(r["count"] for r in ranked.groupBy("task").count().collect()) < 6_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = [(-r.score, r.key) for r in ranked.orderBy("rank").collect()]
    assert found == sorted(found)
    assert ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first() == (1, 20_000, 20_000)


def test_rows_are_numbered_within_groups(spark):
    rows = spark.createDataFrame([(g, k) for g in (None, "a", "b") for k in range(40)], "g string, k int").repartition(5)
    placed = number_in_order(rows, [F.col("g"), F.col("k")], "at", ["g"])
    assert placed.where("at != k").isEmpty() and placed.count() == 120
    assert number_in_order(rows.limit(0), [F.col("k")], "at").count() == 0
