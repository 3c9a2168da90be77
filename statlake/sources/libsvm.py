"""LIBSVM text lines (``label index:value ...``) parsed with Spark SQL.

Lines arrive as rows of a table (file name, line number, raw line).  The
parse is a projection of string and higher-order array functions, so it
runs on the executors inside generated code.  File indexes are 1-based and
become 0-based.

Learners need ``VectorUDT`` features.  The valid rows are written once as
Parquet with the vector's storage layout (a struct of type, size, indices
and values) and read back with a ``VectorUDT`` schema: no Python runs per
row, and the written table cuts the lineage, so every training pass reads
the parsed rows instead of re-parsing text.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.functions.columns import stage
from statlake.functions.text import strip_ws, to_number

INF = float("inf")


def _finite(c):
    return c.isNotNull() & (F.abs(c) < F.lit(INF))


def parse_libsvm_lines(lines: DataFrame, num_features: int,
                       file_col: str = "file_name", line_no_col: str = "line_no",
                       line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Return ``(rows, quarantine)``.

    rows: file_name, line_no, label, feature_size, feature_indices (0-based),
    feature_values -- one per valid line, pairs in file order, explicit
    zeros kept.  Blank lines and ``#`` comments are skipped silently;
    malformed lines go to the quarantine with a reason.
    """
    base = lines.select(F.col(file_col).alias("file_name"), F.col(line_no_col).alias("line_no"),
                        F.col(line_col).alias("line"))
    keys = ["file_name", "line_no", "line"]
    text = stage(base, keys, __text=strip_ws(F.col("line")))
    text = text.where((F.col("__text") != "") & ~F.startswith(F.col("__text"), F.lit("#")))
    tokens = stage(text, keys, __tokens=F.split(F.col("__text"), r"\s+"))
    pairs = F.slice("__tokens", 2, F.greatest(F.size("__tokens") - 1, F.lit(0)))
    split = stage(tokens, keys, label=to_number(F.col("__tokens").getItem(0)),
                   __pairs=pairs)
    idx = F.transform("__pairs", lambda p: F.when(
        F.substring_index(p, ":", 1).rlike(r"^[0-9]{1,9}$"),
        F.substring_index(p, ":", 1).cast("int")))
    vals = F.transform("__pairs", lambda p: to_number(F.regexp_extract(p, r"^[^:]*:(.+)$", 1)))
    parsed = stage(split, [*keys, "label", "__pairs"], __idx=idx, __vals=vals)
    n = F.size("__idx")
    descending = F.when(n > 1, F.exists(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                                        lambda i: F.element_at("__idx", i)
                                        <= F.element_at("__idx", i - 1))).otherwise(False)
    reason = (F.when(~_finite(F.col("label")), F.lit("label is not a finite number"))
              .when(F.exists("__pairs", lambda p: ~p.contains(":")),
                    F.lit("feature without index:value form"))
              .when(F.exists("__idx", lambda i: i.isNull() | (i < 1) | (i > num_features)),
                    F.lit(f"index is not an integer in 1..{num_features}"))
              .when(F.exists("__vals", lambda v: ~_finite(v)),
                    F.lit("value is not a finite number"))
              .when(descending, F.lit("indices are not strictly ascending")))
    checked = stage(parsed, [*keys, "label", "__idx", "__vals"], reason=reason)
    rows = checked.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "label", F.lit(num_features).alias("feature_size"),
        F.transform("__idx", lambda i: i - 1).alias("feature_indices"),
        F.col("__vals").alias("feature_values"))
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line")
    return rows, quarantine


SPARSE = 0  # storage tag of a sparse vector in VectorUDT's struct layout


def vector_struct(size_col: str = "feature_size", indices_col: str = "feature_indices",
                  values_col: str = "feature_values"):
    """A sparse vector in ``VectorUDT`` storage layout, built from columns."""
    return F.struct(F.lit(SPARSE).cast("tinyint").alias("type"),
                    F.col(size_col).alias("size"), F.col(indices_col).alias("indices"),
                    F.col(values_col).alias("values"))


def write_vectors(rows: DataFrame, path: str, key_cols: list[str]) -> str:
    """Write parsed rows as (keys..., label, features) with features in
    vector storage layout."""
    rows.select(*key_cols, "label", vector_struct().alias("features")) \
        .write.parquet(path)
    return path


def read_vectors(spark: SparkSession, path: str, key_schema: list[T.StructField]) -> DataFrame:
    """Read a table written by ``write_vectors`` with ``VectorUDT`` features."""
    schema = T.StructType([*key_schema, T.StructField("label", T.DoubleType()),
                           T.StructField("features", VectorUDT())])
    return spark.read.schema(schema).parquet(path)


def exploded_entries(rows: DataFrame) -> DataFrame:
    """One row per explicit (row, position, value) entry."""
    return rows.select("file_name", "line_no", "label", F.explode(
        F.arrays_zip(F.col("feature_indices").alias("feature"),
                     F.col("feature_values").alias("value"))).alias("e")) \
               .select("file_name", "line_no", "label", "e.feature", "e.value")
