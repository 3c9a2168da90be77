"""Parquet table access.

Tables live as ``<data_dir>/<name>.parquet``.  Reads go through
``spark.read.parquet`` so projections and filters reach the scan
(``ReadSchema`` / ``PushedFilters`` in ``explain``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet and return the path.

    Writing a table is also how long jobs cut lineage: later steps read the
    written files instead of recomputing the plan.  By default an existing
    path is an error, so a job never replaces data it did not write.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
