"""Evaluation of scored rows: exact ROC/PR curves, AUC, threshold metrics,
multiclass and regression metrics, all grouped by a model (or any) key.

Everything is computed from counts per (group, distinct score), so the
curves are exact (no binning) and the heavy lifting is one partial
aggregation over the scored rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.operators.cumulative import running_totals
from statlake.session import materialize


def score_counts(df: DataFrame, group_cols: list[str], label_col: str,
                 score_col: str) -> DataFrame:
    """Positives and negatives per (group, distinct score).

    Rows count when the label is present and the score is not NaN; label 1
    is positive, any other present label negative.
    """
    counted = df.where(F.col(label_col).isNotNull() & F.col(score_col).isNotNull()
                       & ~F.isnan(F.col(score_col)))
    is_pos = (F.col(label_col) == 1).cast("long")
    return counted.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg"))


def threshold_counts(df: DataFrame, group_cols: list[str], label_col: str,
                     score_col: str) -> DataFrame:
    """True and false positives when each distinct score is the threshold
    (score >= threshold is positive), with the group's class totals and
    whether the threshold is the group's ``highest``."""
    counts = materialize(score_counts(df, group_cols, label_col, score_col))
    cum = running_totals(counts, group_cols, "score", ["pos", "neg"], descending=True)
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("positives"),
                                             F.sum("neg").alias("negatives"))
    return cum.join(totals, on=group_cols).select(
        *group_cols, F.col("score").alias("threshold"),
        F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
        "positives", "negatives",
        (F.col("cum_pos") + F.col("cum_neg") == F.col("pos") + F.col("neg")).alias("highest"))


def area_under_roc(df: DataFrame, group_cols: list[str], label_col: str = "label",
                   score_col: str = "score") -> DataFrame:
    """Exact AUC per group: P(score+ > score-) + 0.5 P(score+ = score-).

    One row per group with a counted row: auc (null without both classes),
    positives, negatives.
    """
    counts = materialize(score_counts(df, group_cols, label_col, score_col))
    cum = running_totals(counts, group_cols, "score", ["neg"], descending=False)
    pairs = cum.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") * 0.5))
        .alias("wins"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return pairs.select(
        *group_cols,
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("wins") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("auc"),
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"))


def auc_bootstrap(df: DataFrame, group_cols: list[str], label_col: str = "label", score_col: str = "score",
                  replicates: int = 200, seed: int = 37, interval: float = 0.95) -> DataFrame:
    """Exact AUC per group with its bootstrap ``std_error`` and interval (``ci_low``, ``ci_high``).

    Every replicate draws positives and negatives with replacement, on average as
    many as there are: a row is drawn Poisson(1) times, so the n equal rows
    behind one score together Poisson(n) times.  Draws follow from the seed,
    the group and the score alone.

    All replicates come from one sorted pass over the distinct scores: each range
    of scores adds up its own wins and its class totals per replicate, and the
    ranges, few as they are, are then put together in order.  Replicates without
    one of the classes are left out, as are groups without one.
    """
    counts = score_counts(df, group_cols, label_col, score_col)
    keyed = counts.select(F.to_json(F.struct(*group_cols), {"ignoreNullFields": "false"}).alias("__group"), "score", "pos",
                          "neg", F.xxhash64(F.lit(seed), *group_cols, "score").alias("__seed"))
    order = [F.col("__group"), F.col("score")]
    totals = ["pos", "neg", "wins"]

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sums = None, None
        for batch in batches:
            for name, pos, neg, own_seed in zip(*(c.to_pylist() for c in batch.columns)):
                if name != group:
                    if group is not None:
                        yield row(group, sums)
                    group, sums = name, np.zeros((3, replicates + 1))
                draw = np.random.Generator(np.random.Philox(key=own_seed % (1 << 64)))
                p = np.append(pos, draw.poisson(pos, replicates))  # the first column counts the rows as they are
                n = np.append(neg, draw.poisson(neg, replicates))
                sums[2] += p * (sums[1] + n / 2)
                sums[0] += p
                sums[1] += n
        if group is not None:
            yield row(group, sums)

    def row(group: str, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"__group": [group], **{c: [s] for c, s in zip(totals, sums)}})

    def combine(ranges: pd.DataFrame) -> pd.DataFrame:
        pos, neg, wins = np.zeros((3, replicates + 1))
        for r in ranges.sort_values("__range").itertuples(index=False):
            wins += r.wins + r.pos * neg
            pos, neg = pos + r.pos, neg + r.neg
        auc = np.divide(wins, pos * neg, out=np.full(len(wins), np.nan), where=pos * neg > 0)
        drawn = auc[1:][~np.isnan(auc[1:])]
        tail = (1 - interval) / 2
        low, high = np.quantile(drawn, [tail, 1 - tail]) if len(drawn) else (None, None)
        return pd.DataFrame({"__group": ranges["__group"][:1], "auc": auc[0],
                             "std_error": drawn.std(ddof=1) if len(drawn) > 1 else None, "ci_low": low, "ci_high": high})

    ranges = (keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("__group", "pos", "neg", "__seed")
              .mapInArrow(resample, "__group string, " + ", ".join(f"{c} array<double>" for c in totals))
              .withColumn("__range", F.spark_partition_id()))
    found = ranges.groupBy("__group").applyInPandas(
        combine, "__group string, auc double, std_error double, ci_low double, ci_high double")
    groups = F.from_json("__group", df.select(*group_cols).schema)
    return found.where(F.col("auc").isNotNull() & ~F.isnan("auc")).select(groups.alias("__g"), "*").select(
        "__g.*", "auc", "std_error", "ci_low", "ci_high")


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den)


def roc_curve(df: DataFrame, group_cols: list[str], label_col: str = "label",
              score_col: str = "score") -> DataFrame:
    """FPR and TPR at every distinct score, plus the (0, 0) and (1, 1) ends
    with a null threshold.  The ends are added next to the highest threshold, of
    which each group has one, so the counts are read once."""
    def point(threshold, fpr, tpr):
        return F.struct(threshold.cast("double").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))

    tc = threshold_counts(df, group_cols, label_col, score_col)
    own = point(F.col("threshold"), _ratio(F.col("fp"), F.col("negatives")),
                _ratio(F.col("tp"), F.col("positives")))
    ends = [point(F.lit(None), F.lit(v), F.lit(v)) for v in (0.0, 1.0)]
    return tc.select(*group_cols, F.inline(
        F.when(F.col("highest"), F.array(own, *ends)).otherwise(F.array(own))))


def _precision_recall(counts: DataFrame) -> DataFrame:
    return counts.withColumns({
        "precision": _ratio(F.col("tp"), F.col("tp") + F.col("fp")),
        "recall": _ratio(F.col("tp"), F.col("positives"))})


def threshold_metrics(df: DataFrame, group_cols: list[str], label_col: str = "label",
                      score_col: str = "score") -> DataFrame:
    """Precision, recall and F1 at every distinct score threshold."""
    out = _precision_recall(threshold_counts(df, group_cols, label_col, score_col)).select(
        *group_cols, "threshold", "precision", "recall")
    f1 = F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None)) \
          .when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0)) \
          .otherwise(2 * F.col("precision") * F.col("recall")
                     / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1.cast("double"))


def pr_curve(df: DataFrame, group_cols: list[str], label_col: str = "label",
             score_col: str = "score") -> DataFrame:
    """Recall and precision per distinct threshold, plus a starting point
    (null threshold, recall 0, the precision at the highest threshold)."""
    tc = _precision_recall(threshold_counts(df, group_cols, label_col, score_col))
    own = F.struct(F.col("threshold").cast("double").alias("threshold"), "recall", "precision")
    start = F.struct(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("recall"), "precision")
    return tc.select(*group_cols, F.inline(
        F.when(F.col("highest"), F.array(own, start)).otherwise(F.array(own))))


def best_threshold(metrics: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group, the threshold of highest F1; equal F1 goes to the higher
    threshold.  A single aggregation, no window."""
    best = metrics.where(F.col("f1").isNotNull()).groupBy(*group_cols).agg(
        F.max_by(F.struct("threshold", "f1", "precision", "recall"),
                 F.struct("f1", "threshold")).alias("b"))
    return best.select(*group_cols, "b.threshold", "b.f1", "b.precision", "b.recall")


def cheapest_threshold(df: DataFrame, group_cols: list[str], label_col: str = "label", score_col: str = "score",
                       missed_cost: float = 5.0, needless_cost: float = 1.0) -> DataFrame:
    """Per group, the threshold with the lowest total cost of wrong decisions.

    Rows with a score of at least the threshold get an offer.  ``missed_cost`` is
    paid per positive without one, ``needless_cost`` per negative with one.
    Making no offer at all competes as a null threshold; equal costs go to the
    choice with fewer offers.

    Costs are compared as whole multiples of a common unit, so that rounding
    neither breaks nor makes a tie.
    """
    if missed_cost <= 0 or needless_cost <= 0:
        raise ValueError("costs must be above 0")
    ratio = Fraction(str(missed_cost)) / Fraction(str(needless_cost))

    def choice(threshold, tp, fp):
        return F.struct(threshold.cast("double").alias("threshold"), (tp + fp).alias("offers"),
                        (F.col("positives") - tp).alias("missed"), fp.alias("needless"))

    counts = threshold_counts(df, group_cols, label_col, score_col)
    own, none = choice(F.col("threshold"), F.col("tp"), F.col("fp")), choice(F.lit(None), F.lit(0), F.lit(0))
    choices = counts.select(*group_cols, F.explode(
        F.when(F.col("highest"), F.array(own, none)).otherwise(F.array(own))).alias("c"))
    units = (F.col("c.missed") * F.lit(Decimal(ratio.numerator)) + F.col("c.needless") * F.lit(Decimal(ratio.denominator)))
    best = choices.groupBy(*group_cols).agg(F.min_by("c", F.struct(units, F.col("c.offers"))).alias("c"))
    cost = F.col("c.missed") * F.lit(float(missed_cost)) + F.col("c.needless") * F.lit(float(needless_cost))
    return best.select(*group_cols, "c.threshold", cost.alias("total_cost"), "c.offers", "c.missed", "c.needless")


def multiclass_metrics(df: DataFrame, group_cols: list[str], label_col: str,
                       prediction_col: str) -> DataFrame:
    """Accuracy, test error and weighted precision, recall and F1 over the
    true classes, from one confusion-count aggregation."""
    counted = df.where(F.col(label_col).isNotNull() & F.col(prediction_col).isNotNull())
    conf = counted.groupBy(*group_cols, F.col(label_col).alias("t"),
                           F.col(prediction_col).alias("p")).agg(F.count("*").alias("c"))
    per_true = conf.groupBy(*group_cols, "t").agg(
        F.sum("c").alias("n_c"),
        F.sum(F.when(F.col("t") == F.col("p"), F.col("c")).otherwise(0)).alias("tp"))
    per_pred = conf.groupBy(*group_cols, F.col("p").alias("t")).agg(
        F.sum("c").alias("pred_c"))
    cls = per_true.join(per_pred, on=[*group_cols, "t"], how="left").fillna(0, ["pred_c"])
    prec = F.when(F.col("pred_c") > 0, F.col("tp") / F.col("pred_c")).otherwise(0.0)
    rec = F.col("tp") / F.col("n_c")
    cls = cls.withColumn("prec", prec).withColumn("rec", rec).withColumn(
        "f1", F.when((F.col("prec") + F.col("rec")) > 0,
                     2 * F.col("prec") * F.col("rec") / (F.col("prec") + F.col("rec")))
        .otherwise(0.0))
    agg = cls.groupBy(*group_cols).agg(
        F.sum("n_c").alias("n"), F.sum("tp").alias("correct"),
        F.sum(F.col("prec") * F.col("n_c")).alias("wp"),
        F.sum(F.col("rec") * F.col("n_c")).alias("wr"),
        F.sum(F.col("f1") * F.col("n_c")).alias("wf"))
    n = F.col("n").cast("double")
    return agg.select(*group_cols,
                      (F.col("correct") / n).alias("accuracy"),
                      (1 - F.col("correct") / n).alias("test_error"),
                      (F.col("wp") / n).alias("weighted_precision"),
                      (F.col("wr") / n).alias("weighted_recall"),
                      (F.col("wf") / n).alias("weighted_f1"))


def regression_metrics(df: DataFrame, group_cols: list[str], label_col: str,
                       prediction_col: str) -> DataFrame:
    """RMSE, MSE, MAE and R squared per group in one aggregation.

    The total sum of squares is ``n * var_pop(y)``, which Spark accumulates
    with a numerically stable update, so one pass suffices.
    """
    counted = df.where(F.col(label_col).isNotNull() & ~F.isnan(F.col(label_col))
                       & F.col(prediction_col).isNotNull())
    err = F.col(label_col) - F.col(prediction_col)
    agg = counted.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("sse"),
        F.var_pop(label_col).alias("vy"))
    r2 = F.when(F.col("vy") > 0, 1 - F.col("sse") / (F.col("vy") * F.col("n")))
    return agg.select(*group_cols, F.sqrt("mse").alias("rmse"), "mse", "mae",
                      r2.alias("r2"), F.col("n").cast("long").alias("n"))
