"""Helpers for building projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage(df: DataFrame, keep: list[str], **cols) -> DataFrame:
    """Evaluate ``cols`` once per row and expose them as plain columns.

    Catalyst inlines projected expressions into later filters, projections
    and lambdas, so an array built with ``transform`` and then read in
    several places (or inside ``exists``) would be rebuilt each time.
    Emitting the values through a generator (``inline`` of a one-element
    array) makes them real columns that later expressions read instead of
    recomputing, and keeps each generated method small.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(k) for k, c in cols.items()]))))
