"""Evaluation jobs over ``model_scores``: the scores deployed churn models
gave to customers, with observed churn, value tiers and revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions import random as rnd
from statlake.functions.distributions import chi2_sf_udf
from statlake.functions.text import present
from statlake.operators import evaluation as ev
from statlake.session import materialize
from statlake.sources import read_table

GROUP = ["model_name"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def model_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of each model, with its class counts."""
    return ev.area_under_roc(_scores(spark, data_dir), GROUP, "label", "score")


def model_auc_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure each model's AUC is: standard error and 95% interval from 200 resamples."""
    return ev.auc_bootstrap(_scores(spark, data_dir), GROUP)


def model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of each model at every distinct score."""
    return ev.roc_curve(_scores(spark, data_dir), GROUP, "label", "score")


def model_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of each model at every distinct score."""
    return ev.threshold_metrics(_scores(spark, data_dir), GROUP, "label", "score")


def model_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall curve of each model."""
    return ev.pr_curve(_scores(spark, data_dir), GROUP, "label", "score")


def model_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-maximising threshold of each model."""
    return ev.best_threshold(model_threshold_metrics(spark, data_dir), GROUP)


def model_multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted metrics of each model's value-tier predictions."""
    return ev.multiclass_metrics(_scores(spark, data_dir), GROUP, "true_class",
                                 "predicted_class")


def model_revenue_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of each model's next-period revenue predictions."""
    return ev.regression_metrics(_scores(spark, data_dir), GROUP, "actual_revenue",
                                 "predicted_revenue")


def churn_score_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and calendar month: volume, labelled rows, exact AUC and
    accuracy of the 0.5 decision threshold."""
    scores = _scores(spark, data_dir).withColumn(
        "month", F.trunc(F.col("scored_at").cast("date"), "month"))
    keys = ["model_name", "month"]
    labelled = F.col("label").isNotNull() & ~F.isnan("score")
    volume = scores.groupBy(*keys).agg(
        F.count("*").alias("scored"),
        F.count(F.when(labelled, 1)).alias("labelled"),
        F.avg(F.when(labelled, ((F.col("score") >= 0.5) == (F.col("label") == 1))
                     .cast("double"))).alias("accuracy"))
    auc = ev.area_under_roc(scores, keys, "label", "score").select(*keys, "auc")
    return volume.join(auc, on=keys, how="left").select(
        "model_name", "month", "scored", "labelled", "auc", "accuracy")


def churn_score_threshold_cost(spark: SparkSession, data_dir: str, missed_cost: float = 5.0,
                               needless_cost: float = 1.0) -> DataFrame:
    """Each model's cheapest decision threshold, given what a missed and what a needless offer cost."""
    return ev.cheapest_threshold(_scores(spark, data_dir), GROUP, missed_cost=missed_cost, needless_cost=needless_cost)


def churn_retention_offers(spark: SparkSession, data_dir: str, missed_cost: float = 5.0,
                           needless_cost: float = 1.0) -> DataFrame:
    """Customers who should get a retention offer now.

    The model with the highest AUC decides, at its cheapest threshold and by its
    newest score of each customer.  Customers who have already left get none.
    """
    scores = _scores(spark, data_dir)
    best = (ev.area_under_roc(scores, GROUP).where(F.col("auc").isNotNull())
            .orderBy(F.col("auc").desc(), "model_name").first())
    own = scores.where(F.col("model_name") == F.lit(best and best.model_name))  # reaches the scan as a filter
    choice = ev.cheapest_threshold(own, GROUP, missed_cost=missed_cost, needless_cost=needless_cost).first()
    current = own.where(present("score")).groupBy("customer_id").agg(
        F.max_by(F.struct("model_name", "score", "scored_at"), F.struct("scored_at", "score_id")).alias("s"))
    left = read_table(spark, data_dir, "churn_customers").where("churn = 1").select("customer_id")
    return (current.select("customer_id", "s.*").where(F.col("score") >= F.lit(choice and choice.threshold).cast("double"))
            .join(left, "customer_id", "left_anti"))


# Brute-force restatement: compare every positive with every negative.
MODEL_AUC_BY_MODEL_SQL = """
WITH c AS (
  SELECT model_name, label, score FROM model_scores
  WHERE label IS NOT NULL AND score::VARCHAR NOT IN ('nan', '-nan')),
pairs AS (
  SELECT p.model_name,
         sum(CASE WHEN p.score > n.score THEN 1.0
                  WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM c p JOIN c n ON p.model_name = n.model_name AND p.label = 1 AND n.label <> 1
  GROUP BY 1),
tot AS (
  SELECT model_name, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::BIGINT AS positives,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END)::BIGINT AS negatives
  FROM c GROUP BY 1)
SELECT t.model_name,
       CASE WHEN positives > 0 AND negatives > 0
            THEN coalesce(wins, 0) / (positives * negatives) END AS auc,
       positives, negatives
FROM tot t LEFT JOIN pairs p USING (model_name)
"""

_THRESHOLD_COUNTS_SQL = """
WITH c AS (
  SELECT model_name, label, score FROM model_scores
  WHERE label IS NOT NULL AND score::VARCHAR NOT IN ('nan', '-nan')),
t AS (SELECT DISTINCT model_name, score AS threshold FROM c),
tot AS (
  SELECT model_name, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS positives,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS negatives FROM c GROUP BY 1),
k AS (
  SELECT t.model_name, t.threshold,
         sum(CASE WHEN c.label = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN c.label = 1 THEN 0 ELSE 1 END) AS fp
  FROM t JOIN c ON c.model_name = t.model_name AND c.score >= t.threshold
  GROUP BY 1, 2)
"""

MODEL_ROC_CURVE_SQL = _THRESHOLD_COUNTS_SQL + """
SELECT k.model_name, threshold,
       CASE WHEN negatives > 0 THEN fp / negatives END AS fpr,
       CASE WHEN positives > 0 THEN tp / positives END AS tpr
FROM k JOIN tot USING (model_name)
UNION ALL SELECT model_name, NULL, 0.0, 0.0 FROM tot
UNION ALL SELECT model_name, NULL, 1.0, 1.0 FROM tot
"""

MODEL_THRESHOLD_METRICS_SQL = _THRESHOLD_COUNTS_SQL + """,
m AS (
  SELECT k.model_name, threshold,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN positives > 0 THEN tp / positives END AS recall
  FROM k JOIN tot USING (model_name))
SELECT model_name, threshold, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
            WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

MODEL_PR_CURVE_SQL = """
WITH m AS (""" + MODEL_THRESHOLD_METRICS_SQL + """)
SELECT model_name, threshold, recall, precision FROM m
UNION ALL
SELECT model_name, NULL, 0.0, arg_max(precision, threshold) FROM m GROUP BY model_name
"""

MODEL_BEST_THRESHOLD_SQL = """
WITH m AS (""" + MODEL_THRESHOLD_METRICS_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY model_name
                                   ORDER BY f1 DESC, threshold DESC) AS rn
      FROM m WHERE f1 IS NOT NULL)
SELECT model_name, threshold, f1, precision, recall FROM r WHERE rn = 1
"""

CHURN_SCORE_THRESHOLD_COST_SQL = _THRESHOLD_COUNTS_SQL + """,
o AS (SELECT k.model_name, threshold, tp + fp AS offers, positives - tp AS missed, fp AS needless
      FROM k JOIN tot USING (model_name)
      UNION ALL SELECT model_name, NULL, 0, positives, 0 FROM tot)
SELECT model_name, threshold, (5 * missed + needless)::DOUBLE AS total_cost, offers::BIGINT AS offers,
       missed::BIGINT AS missed, needless::BIGINT AS needless
FROM o QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY 5 * missed + needless, offers) = 1
"""

CHURN_RETENTION_OFFERS_SQL = """
WITH a AS (""" + MODEL_AUC_BY_MODEL_SQL + """),
t AS (""" + CHURN_SCORE_THRESHOLD_COST_SQL + """),
best AS (SELECT model_name, threshold FROM a JOIN t USING (model_name)
         WHERE auc IS NOT NULL ORDER BY auc DESC, model_name LIMIT 1),
s AS (SELECT customer_id, model_name, score, scored_at, threshold FROM model_scores JOIN best USING (model_name)
      WHERE score::VARCHAR NOT IN ('nan', '-nan')
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT customer_id, model_name, score, scored_at FROM s
WHERE score >= threshold AND customer_id NOT IN (SELECT customer_id FROM churn_customers WHERE churn = 1)
"""

MODEL_MULTICLASS_METRICS_SQL = """
WITH c AS (SELECT model_name, true_class AS t, predicted_class AS p
           FROM model_scores WHERE true_class IS NOT NULL),
cls AS (
  SELECT x.model_name, x.t,
         count(*) AS n_c,
         sum(CASE WHEN x.p = x.t THEN 1 ELSE 0 END) AS tp,
         (SELECT count(*) FROM c y WHERE y.model_name = x.model_name AND y.p = x.t) AS pred_c
  FROM c x GROUP BY 1, 2),
m AS (
  SELECT *, CASE WHEN pred_c > 0 THEN tp / pred_c ELSE 0.0 END AS prec,
         tp / n_c AS rec FROM cls),
f AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1
      FROM m)
SELECT model_name, sum(tp) / sum(n_c) AS accuracy, 1 - sum(tp) / sum(n_c) AS test_error,
       sum(prec * n_c) / sum(n_c) AS weighted_precision,
       sum(rec * n_c) / sum(n_c) AS weighted_recall,
       sum(f1 * n_c) / sum(n_c) AS weighted_f1
FROM f GROUP BY 1
"""

MODEL_REVENUE_REGRESSION_METRICS_SQL = """
WITH c AS (SELECT model_name, actual_revenue AS y, predicted_revenue AS p
           FROM model_scores WHERE actual_revenue IS NOT NULL AND actual_revenue::VARCHAR NOT IN ('nan', '-nan')),
mu AS (SELECT model_name, avg(y) AS my FROM c GROUP BY 1)
SELECT model_name, sqrt(avg((y - p) * (y - p))) AS rmse, avg((y - p) * (y - p)) AS mse,
       avg(abs(y - p)) AS mae,
       CASE WHEN sum((y - my) * (y - my)) > 0
            THEN 1 - sum((y - p) * (y - p)) / sum((y - my) * (y - my)) END AS r2,
       count(*)::BIGINT AS n
FROM c JOIN mu USING (model_name) GROUP BY 1
"""

CHURN_SCORE_MONTHLY_REPORT_SQL = """
WITH s AS (SELECT *, date_trunc('month', scored_at)::DATE AS month,
                  label IS NOT NULL AND score::VARCHAR NOT IN ('nan', '-nan') AS lab FROM model_scores),
v AS (SELECT model_name, month, count(*)::BIGINT AS scored,
             count(*) FILTER (WHERE lab)::BIGINT AS labelled,
             avg(CASE WHEN lab THEN ((score >= 0.5) = (label = 1))::INT::DOUBLE END) AS accuracy
      FROM s GROUP BY 1, 2),
c AS (SELECT model_name, month, label, score FROM s WHERE lab),
pairs AS (
  SELECT p.model_name, p.month,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins,
         count(*) AS np
  FROM c p JOIN c n ON p.model_name = n.model_name AND p.month = n.month
                    AND p.label = 1 AND n.label <> 1
  GROUP BY 1, 2)
SELECT v.model_name, v.month, scored, labelled,
       CASE WHEN np > 0 THEN wins / np END AS auc, accuracy
FROM v LEFT JOIN pairs USING (model_name, month)
"""


def lognormal_series(spark: SparkSession, data_dir: str, mu: float = 0.0,
                     sigma: float = 1.0, seed: int = 47) -> DataFrame:
    """Seeded log-normal draw per score row."""
    df = _scores(spark, data_dir).select("score_id")
    return df.select("score_id", rnd.lognormal(seed, ["score_id"], mu, sigma).alias("value"))


MODEL_CALIBRATION_REPORT_SQL = """
SELECT model_name, CAST(list_sum([CAST(score >= x / 10.0::DOUBLE AS INT) FOR x IN range(1, 10)]) AS INT) AS bin,
       count(*) AS scored, avg(score) AS mean_score, avg(CAST(label = 1 AS INT)) AS churn_rate
FROM model_scores
WHERE label IS NOT NULL AND score::VARCHAR NOT IN ('nan', '-nan')
GROUP BY ALL
"""


def model_calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability and observed churn rate per model and score
    level, to see whether a model promises too much or too little.

    A level is the number of limits 0.1, 0.2 .. 0.9 that a score reaches.
    """
    scores = read_table(spark, data_dir, "model_scores").where(
        F.col("label").isNotNull() & ~F.isnan("score"))
    return scores.groupBy("model_name", _level().alias("bin")).agg(
        F.count("*").alias("scored"), F.avg("score").alias("mean_score"),
        F.avg((F.col("label") == 1).cast("int")).alias("churn_rate"))


def _level() -> Column:
    return sum((F.col("score") >= k / 10).cast("int") for k in range(1, 10))


# The test statistic without its p-value, which SQL has no function for.
MODEL_SCORE_DRIFT_STATISTIC_SQL = """
WITH s AS (
  SELECT model_name, date_trunc('month', scored_at)::DATE AS month,
         list_sum([CAST(score >= x / 10.0::DOUBLE AS INT) FOR x IN range(1, 10)]) AS bin
  FROM model_scores WHERE score::VARCHAR NOT IN ('nan', '-nan')),
m AS (SELECT model_name, month, count(*) AS n FROM s GROUP BY ALL),
t AS (SELECT model_name, count(*) AS total FROM s GROUP BY ALL),
b AS (SELECT model_name, bin, count(*) AS c FROM s GROUP BY ALL),
o AS (SELECT model_name, month, bin, count(*) AS o FROM s GROUP BY ALL),
e AS (SELECT m.model_name, m.month, n, b.bin, n * c / total AS e FROM m JOIN b USING (model_name) JOIN t USING (model_name))
SELECT model_name, month, any_value(n) AS scored, sum((coalesce(o, 0) - e) * (coalesce(o, 0) - e) / e) AS statistic,
       CAST(count(*) - 1 AS INT) AS degrees_of_freedom
FROM e LEFT JOIN o USING (model_name, month, bin) GROUP BY ALL
"""


def model_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared test, per model and month, of whether the month's scores are
    spread over the ten score levels as all scores of the model are."""
    scores = _scores(spark, data_dir).where(F.col("score").isNotNull() & ~F.isnan("score"))
    cells = materialize(scores.groupBy(
        "model_name", F.trunc(F.col("scored_at").cast("date"), "month").alias("month"), _level().alias("bin"))
        .agg(F.count("*").cast("double").alias("o")))
    overall = cells.groupBy("model_name", "bin").agg(F.sum("o").alias("c"))
    total = cells.groupBy("model_name").agg(F.sum("o").alias("total"))
    months = cells.groupBy("model_name", "month").agg(F.sum("o").alias("scored"))
    expected = F.col("scored") * F.col("c") / F.col("total")
    apart = F.coalesce("o", F.lit(0.0)) - expected
    return (months.join(total, "model_name").join(overall, "model_name")
            .join(cells, ["model_name", "month", "bin"], "left")
            .groupBy("model_name", "month").agg(
                F.first("scored").cast("long").alias("scored"), F.sum(apart * apart / expected).alias("statistic"),
                (F.count("*") - 1).cast("int").alias("degrees_of_freedom"))
            .withColumn("p_value", chi2_sf_udf("statistic", "degrees_of_freedom")))
