"""Missing values: null and NaN are both missing unless a step says
otherwise.  Means used for imputation are computed by one aggregation and
applied as literals, so filling is a projection with no join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.functions.text import missing, present


def count_present(cols: list[str]):
    total = None
    for c in cols:
        term = present(c).cast("int")
        total = term if total is None else total + term
    return total


def drop_below_threshold(df: DataFrame, cols: list[str], min_present: int) -> DataFrame:
    """Rows with at least ``min_present`` present values among ``cols``."""
    return df.na.drop(thresh=min_present, subset=cols)


def drop_all_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.na.drop(how="all", subset=cols)


def drop_any_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.na.drop(how="any", subset=cols)


def fill_values(df: DataFrame, values: dict) -> DataFrame:
    """Replace null (and NaN in floating columns) with per-column values."""
    return df.na.fill(values)


def replace_nan(df: DataFrame, col: str, value: float) -> DataFrame:
    """NaN becomes ``value``; null stays null."""
    return df.withColumn(col, F.when(F.isnan(col), F.lit(float(value))).otherwise(F.col(col)))


def replace_values(df: DataFrame, cols: list[str], values: dict[float, float | None]) -> DataFrame:
    """Replace each value equal to a key of ``values`` (NaN equals NaN) by its new
    value, once; all others, null included, stay."""
    def replaced(c: str):
        old, out = F.col(c), None
        for was, now in values.items():
            new = F.lit(now).cast("double")
            out = F.when(old == F.lit(float(was)), new) if out is None else out.when(old == F.lit(float(was)), new)
        return old if out is None else out.otherwise(old)

    return df.withColumns({c: replaced(c) for c in cols})


def mask_above(df: DataFrame, col: str, limit: float) -> DataFrame:
    """Values above ``limit`` become NaN; null stays null."""
    c = F.col(col).cast("double")
    return df.withColumn(col, F.when(c > F.lit(float(limit)), F.lit(float("nan")))
                         .otherwise(c))


def column_means(df: DataFrame, cols: list[str]) -> dict:
    row = df.agg(*[F.avg(F.when(present(c), F.col(c).cast("double"))).alias(c)
                   for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill each column with the mean of its own present values."""
    means = column_means(df, cols)
    out = df
    for c in cols:
        out = out.withColumn(c, F.when(missing(c), F.lit(means[c]))
                             .otherwise(F.col(c).cast("double")))
    return out


def impute_complete_case(df: DataFrame, cols: list[str], source: DataFrame | None = None) -> DataFrame:
    """Fill each column with its mean over those rows of ``source`` (default:
    ``df``) where every column of ``cols`` is present, not over the column's
    own present values."""
    cond = None
    for c in cols:
        cond = present(c) if cond is None else cond & present(c)
    means = column_means((df if source is None else source).where(cond), cols)
    out = df
    for c in cols:
        out = out.withColumn(c, F.when(missing(c), F.lit(means[c]).cast("double"))
                             .otherwise(F.col(c).cast("double")))
    return out
