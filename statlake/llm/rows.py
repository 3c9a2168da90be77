"""Telling rows and documents apart."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def homes(ids: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each id: ``pmod(xxhash64(id), buckets)``, as Spark computes it for a long."""
    known, place = np.unique(ids, return_inverse=True)
    signed = [(xxhash.xxh64_intdigest(i.tobytes(), 42) + (1 << 63)) % (1 << 64) - (1 << 63) for i in known]
    return np.array([h % buckets for h in signed], np.int64)[place] if len(known) else np.empty(0, np.int64)


def home_of(id_col: str, text_col: str, buckets: int):
    """The same bucket as a column; rows without an id are dealt by their text."""
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    return F.pmod(key, F.lit(buckets)).cast("int")


def number_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_copy``, the place of a row among those that share its id.

    Rows are ordered by their texts, so every reading of ``docs`` gives a text the
    same places.  Only rows with a repeated id are shuffled.
    """
    repeated = (docs.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_repeated"))
                .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_repeated"))
    single = F.lit(0).cast("long")
    if repeated.isEmpty():
        return docs.withColumn("_copy", single)
    place = F.row_number().over(Window.partitionBy(id_col).orderBy(F.xxhash64(text_col), text_col)) - 1
    same = F.col(id_col) == F.col("_repeated")
    return (docs.join(repeated, same, "left_anti").withColumn("_copy", single)
            .unionByName(docs.join(repeated, same, "left_semi").withColumn("_copy", place.cast("long"))))
