"""Keyed reductions used by many jobs: latest version per key and first row
per distinct value.  Both are single hash aggregations with map-side
partial aggregation (``max_by`` / ``min`` over a struct), so a hot key is
pre-reduced inside each task before the shuffle, unlike a window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col``.
    Rows equal in key and version are assumed to be identical re-sends.
    A key that has no version gives a row of nulls.

    Key and version are sent once, beside the other columns, and a caller
    that drops the version does not send it again as a result."""
    rest = [c for c in df.columns if c not in (key, version_col)]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(version_col)).alias("__rest"),
                                 F.max(version_col).alias("__version"))
    found = {key: F.when(F.col("__rest").isNotNull(), F.col(key)), version_col: F.col("__version")}
    return latest.select(*[found.get(c, F.col(f"__rest.{c}")).alias(c) for c in df.columns])


def earliest_version(df: DataFrame, key: str, version_col: str) -> DataFrame:
    cols = df.columns
    packed = df.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(version_col)).alias("__row"))
    return packed.select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def first_per_value(df: DataFrame, value_cols: list[str], id_col: str) -> DataFrame:
    """For every distinct combination of ``value_cols`` (null equals null,
    NaN equals NaN) keep the row with the lowest ``id_col``, as stored."""
    cols = [id_col] + [c for c in df.columns if c != id_col]
    best = df.groupBy(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(value_cols)]).agg(
        F.min(F.struct(*[F.col(c) for c in cols])).alias("__row"))
    return best.select(*[F.col(f"__row.{c}").alias(c) for c in df.columns])


def top_k(df: DataFrame, k: int, order_cols) -> DataFrame:
    """The first k rows in a total order; planned as a top-k, not a sort."""
    return df.orderBy(*order_cols).limit(k)
