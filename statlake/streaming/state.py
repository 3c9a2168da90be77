"""Batch-addressed folders that hold a streaming job's applied changes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def batch_path(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"{BATCH_COL}={batch_id}")


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write one batch's rows for ``name`` unless that batch is already
    committed (its folder holds ``_SUCCESS``), so a replayed batch leaves
    applied output alone.  Only a folder left unfinished by a failed attempt
    of this same batch is replaced."""
    path = batch_path(root, name, batch_id)
    if _exists(df.sparkSession, os.path.join(path, "_SUCCESS")):
        return
    df.write.mode("overwrite").parquet(path)


def read_log(spark: SparkSession, root: str, name: str, schema: T.StructType,
             before_batch: int | None = None) -> DataFrame:
    """All rows written for ``name`` (optionally only by earlier batches).

    The batch id is a partition column, so ``before_batch`` prunes folders
    instead of reading them.
    """
    path = os.path.join(root, name)
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    if before_batch is not None:
        df = df.where(df[BATCH_COL] < before_batch)
    return df


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def committed_batches(spark: SparkSession, root: str, name: str) -> list[int]:
    """Ids of the batches that are completely written for ``name``, ascending."""
    path = os.path.join(root, name)
    if not _exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(hpath):
        folder = status.getPath().getName()
        if folder.startswith(f"{BATCH_COL}=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(folder.split("=", 1)[1]))
    return sorted(ids)


def read_as_of(spark: SparkSession, root: str, name: str, schema: T.StructType, batch_id: int | None) -> DataFrame:
    """The table ``name`` as it was written for ``batch_id``; empty for None."""
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, name, batch_id))
