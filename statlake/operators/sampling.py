"""Seeded sampling and splitting.

Draws come from ``functions.random.uniform`` over a row key, so a sample is
a pure filter: repeatable under any partitioning and safe to recompute
after an executor loss.  Tables without a key use the Parquet row identity
(file name and row index), which is equally stable.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlake.functions.random import poisson, uniform
from statlake.session import materialize

#: Up to this number of strata their cut-offs are sent to every executor.
MAX_BROADCAST_STRATA = 100_000


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add ``_src_file`` and ``_src_row`` from the Parquet scan metadata:
    a key that tells apart even byte-identical rows.  The file is named by its
    path from the table on, as files of different partitions may share a name."""
    inside = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*\.parquet(/.*)?)$", 1)
    return df.select("*", inside.alias("_src_file"),
                     F.col("_metadata.row_index").alias("_src_row"))


def bernoulli(df: DataFrame, fraction: float, seed: int, keys) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.where(uniform(seed, keys) < F.lit(float(fraction)))


def with_replacement(df: DataFrame, fraction: float, seed: int, keys) -> DataFrame:
    """Bootstrap: each row appears Poisson(``fraction``) times."""
    copies = poisson(seed, keys, fraction).cast("int")
    return df.withColumn("__copies", copies).where(F.col("__copies") > 0) \
             .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies")))) \
             .drop("__copies", "__copy")


def split_labels(df: DataFrame, weights: dict[str, float], seed: int, keys,
                 out_col: str = "split") -> DataFrame:
    """Assign every row to exactly one named part; weights are normalised."""
    total = float(sum(weights.values()))
    u = uniform(seed, keys)
    expr = None
    acc = 0.0
    names = list(weights)
    for name in names[:-1]:
        acc += weights[name] / total
        expr = (F.when(u < F.lit(acc), F.lit(name)) if expr is None
                else expr.when(u < F.lit(acc), F.lit(name)))
    last = F.lit(names[-1])
    return df.withColumn(out_col, last if expr is None else expr.otherwise(last))


def random_split(df: DataFrame, weights: list[float], seed: int, keys) -> list[DataFrame]:
    """Disjoint, exhaustive parts with normalised weights."""
    labelled = split_labels(df, {str(i): w for i, w in enumerate(weights)}, seed, keys,
                            "__part")
    return [labelled.where(F.col("__part") == str(i)).drop("__part")
            for i in range(len(weights))]


def stratified(df: DataFrame, strata_col: str, fractions: dict, seed: int, keys) -> DataFrame:
    """One-pass sample with a fraction per stratum; unlisted strata get 0."""
    frac = None
    for value, f in fractions.items():
        cond = F.col(strata_col) == F.lit(value)
        frac = F.when(cond, F.lit(float(f))) if frac is None else frac.when(cond, F.lit(float(f)))
    frac = F.lit(0.0) if frac is None else frac.otherwise(F.lit(0.0))
    return df.where(uniform(seed, keys) < frac)


def rounded_up(n: Column, fraction: float) -> Column:
    """``ceil(fraction * n)`` for the fraction as written: 0.07 of 100 rows are 7, not 8."""
    return F.ceil(n * F.lit(Decimal(str(fraction)))).cast("long")


def stratified_exact(df: DataFrame, strata_col: str, wanted: Column, seed: int,
                     id_col: str, buckets: int = 4096) -> DataFrame:
    """Exactly ``wanted`` rows of every stratum, the ones with the lowest seeded
    draws (a uniformly random subset).

    ``wanted`` is an expression of ``n``, the rows in the stratum, and the
    stratum itself; null or 0 takes none.

    A plain ``row_number`` per stratum would sort a hot stratum in one task.
    Instead the draws are counted in ``buckets`` equal-width buckets, which show
    per stratum which bucket holds the cut-off.  Every row below it is kept
    outright, and only the rows of that one bucket are ranked.
    """
    drawn = df.withColumn("__u", uniform(seed, [id_col])).withColumn(
        "__b", F.floor(F.col("__u") * F.lit(buckets)))
    stratum = Window.partitionBy(strata_col)
    counted = drawn.groupBy(strata_col, "__b").agg(F.count("*").alias("__c")).select(
        strata_col, "__b", F.sum("__c").over(stratum).alias("n"),
        (F.sum("__c").over(stratum.orderBy("__b")) - F.col("__c")).alias("__before"), "__c")
    need = wanted.cast("long") - F.col("__before")
    cut = materialize(counted.withColumn("__need", need).where(
        (F.col("__need") > 0) & (F.col("__need") <= F.col("__c"))).select(
        strata_col, F.col("__b").alias("__edge"), "__need"))
    if cut.count() <= MAX_BROADCAST_STRATA:
        cut = F.broadcast(cut)
    marked = drawn.join(cut, on=strata_col)
    rank = F.row_number().over(stratum.orderBy("__u", id_col))
    edge = marked.where(F.col("__b") == F.col("__edge")).withColumn("__r", rank).where(
        F.col("__r") <= F.col("__need")).drop("__r")
    return marked.where(F.col("__b") < F.col("__edge")).unionByName(edge).select(*df.columns)
