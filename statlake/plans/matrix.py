"""Jobs over ``matrix_entries``: one huge sparse matrix as coordinates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators.components import Components, project_rows, sparse_components
from statlake.session import materialize
from statlake.sources import read_table, write_table


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_entries")


def summed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per coordinate; repeated coordinates add up."""
    return _entries(spark, data_dir).groupBy("row_index", "col_index").agg(
        F.sum("value").alias("value"))


def matrix_entries_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed sparse rows: per row its column indexes ascending and values.

    A row's entries are bounded by the column count, so collecting one row
    into one list is bounded however many rows the matrix has; the dense
    row 0 is simply the longest list.
    """
    entries = summed_entries(spark, data_dir)
    size = _entries(spark, data_dir).agg(F.max("col_index")).first()[0]
    size = 0 if size is None else int(size) + 1
    rows = entries.groupBy("row_index").agg(
        F.sort_array(F.collect_list(F.struct(F.col("col_index").cast("int").alias("j"),
                                             "value"))).alias("e"))
    return rows.select("row_index", F.lit(size).alias("size"),
                       F.col("e.j").alias("indices"), F.col("e.value").alias("values"))


def matrix_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, distinct coordinates, stored rows and non-zero sums."""
    entries = summed_entries(spark, data_dir)
    return entries.agg(
        (F.max("row_index") + 1).cast("long").alias("num_rows"),
        (F.max("col_index") + 1).cast("long").alias("num_cols"),
        F.count("*").alias("entries"),
        F.count_distinct("row_index").alias("stored_rows"),
        F.count(F.when(F.col("value") != 0, 1)).alias("nonzeros"))


def _components(spark: SparkSession, data_dir: str, k: int) -> tuple[DataFrame, Components]:
    rows = materialize(matrix_entries_to_rows(spark, data_dir))
    first = rows.select("size").first()
    return rows, sparse_components(rows, first["size"] if first else 0, k)


def matrix_component_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every matrix row reduced to its ``k`` principal component features."""
    rows, components = _components(spark, data_dir, k)
    return project_rows(rows, components, ["row_index"])


def matrix_component_features_job(spark: SparkSession, data_dir: str, out_dir: str, k: int = 10) -> dict:
    """Write the features, and the components with one row of loadings per matrix column."""
    rows, components = _components(spark, data_dir, k)
    loadings = spark.createDataFrame([(j, row.tolist()) for j, row in enumerate(components.loadings)],
                                     "col_index int, loadings array<double>")
    return {"features": write_table(project_rows(rows, components, ["row_index"]), os.path.join(out_dir, "matrix_features")),
            "components": write_table(loadings, os.path.join(out_dir, "matrix_components"))}


MATRIX_ENTRIES_TO_ROWS_SQL = """
WITH e AS (SELECT row_index, col_index, sum(value) AS value FROM matrix_entries GROUP BY 1, 2),
s AS (SELECT max(col_index) + 1 AS size FROM matrix_entries)
SELECT row_index, (SELECT size FROM s)::INT AS size,
       list(col_index::INT ORDER BY col_index) AS indices,
       list(value ORDER BY col_index) AS values
FROM e GROUP BY row_index
"""

MATRIX_DIMENSIONS_SQL = """
WITH e AS (SELECT row_index, col_index, sum(value) AS value FROM matrix_entries GROUP BY 1, 2)
SELECT (max(row_index) + 1)::BIGINT AS num_rows, (max(col_index) + 1)::BIGINT AS num_cols,
       count(*)::BIGINT AS entries, count(DISTINCT row_index)::BIGINT AS stored_rows,
       count(*) FILTER (WHERE value <> 0)::BIGINT AS nonzeros
FROM e
"""
