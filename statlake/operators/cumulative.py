"""Running totals in sort order without funnelling a group into one task.

A window ``partitionBy(group).orderBy(value)`` sends every row of a group to
one task; with one group holding a third of the rows that task becomes the
job.  Instead the value axis is cut into buckets at approximate quantiles
(computed once and fixed as literals, so a recomputed task after an
executor loss lands every row in the same bucket), each (group, bucket)
total is summed into small offsets, and the running sum inside a bucket is
a window over ``(group, bucket)`` plus its offset.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.session import materialize

_B = "__bucket"


def value_buckets(df: DataFrame, col: str, num_buckets: int,
                  out_col: str = _B) -> DataFrame:
    """Add ``out_col``, the index of ``col``'s approximate-quantile bucket."""
    probs = [i / num_buckets for i in range(1, num_buckets)]
    # The error is a fraction of a bucket, so bounds stay apart however many there are.
    error = min(0.001, 0.25 / num_buckets)
    bounds = sorted(set(df.approxQuantile(col, probs, error))) if probs else []
    if not bounds:
        return df.withColumn(out_col, F.lit(0.0))
    splits = [float("-inf"), *bounds, float("inf")]
    return Bucketizer(splits=splits, inputCol=col, outputCol=out_col,
                      handleInvalid="keep").transform(df)


def running_totals(df: DataFrame, group_cols: list[str], order_col: str,
                   sum_cols: list[str], descending: bool = False,
                   num_buckets: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><c>`` = sum of ``c`` over the rows of the same group that
    come at or before this row in ``order_col`` order.

    ``df`` should hold one row per (group, order value) -- aggregate first --
    so ties are already combined, and be written once (``session.materialize``),
    since the bucket bounds, the offsets and the totals all read it.
    """
    spark = df.sparkSession
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = value_buckets(df, order_col, n)
    bucket_order = F.col(_B).desc() if descending else F.col(_B).asc()
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    part_totals = bucketed.groupBy(*group_cols, _B).agg(
        *[F.sum(c).alias(f"__part_{c}") for c in sum_cols])
    offset_window = Window.partitionBy(*group_cols).orderBy(bucket_order) \
                          .rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        *group_cols, _B,
        *[F.coalesce(F.sum(f"__part_{c}").over(offset_window), F.lit(0))
          .alias(f"__off_{c}") for c in sum_cols])
    within = Window.partitionBy(*group_cols, _B).orderBy(order) \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = bucketed.join(offsets, on=[*group_cols, _B], how="inner")
    return joined.select(
        *df.columns,
        *[(F.sum(c).over(within) + F.col(f"__off_{c}")).alias(f"{prefix}{c}")
          for c in sum_cols])


def number_in_order(df: DataFrame, order: list[Column], out_col: str,
                    group_cols: list[str] | None = None) -> DataFrame:
    """Add ``out_col``, the 0-based place of every row in ``order``, counted per
    group if ``group_cols`` are given; ``order`` must then begin with them.

    Spark cuts the table into ranges of the whole order, so rows that agree in
    its first columns are split by the later ones.  The sorted ranges are
    written once: places come from the written copy, whose ranges cannot
    change any more, and from the sizes of the ranges ahead.  Cutting reads
    ``df`` twice; pass a written table where that is costly.
    """
    groups = group_cols or []
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("__row", F.monotonically_increasing_id()))
    # The upper bits of the row number are the number of the range.
    placed = placed.withColumn("__range", F.shiftright("__row", 33))
    ahead = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("__range", *groups).agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__size"))
    shifts = sizes.select(
        F.col("__range").alias("__of"), *[F.col(c).alias(f"__of_{c}") for c in groups],
        (F.coalesce(F.sum("__size").over(ahead), F.lit(0)) - F.col("__first")).alias("__shift"))
    same = F.col("__range") == F.col("__of")
    for c in groups:
        same &= F.col(c).eqNullSafe(F.col(f"__of_{c}"))
    if not groups:
        shifts = F.broadcast(shifts)  # one row per range
    return placed.join(shifts, same).select(*df.columns, (F.col("__row") + F.col("__shift")).alias(out_col))


def global_rank(df: DataFrame, order_col: str, descending: bool = True,
                tie_cols: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """Dense 1-based position of every row in ``order_col`` order, ties
    broken by ``tie_cols`` ascending, however many rows are equal in
    ``order_col``."""
    first = F.col(order_col).desc() if descending else F.col(order_col).asc()
    placed = number_in_order(df, [first, *[F.col(c).asc() for c in tie_cols or []]], rank_col)
    return placed.withColumn(rank_col, F.col(rank_col) + 1)
