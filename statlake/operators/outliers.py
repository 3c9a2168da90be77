"""Multivariate outliers by squared Mahalanobis distance.

The d x d correlation matrix is the only thing that reaches the driver.  For
a few columns, one aggregation gives it and its pseudo-inverse is folded into
the score as a column expression of d^2 terms, so scoring stays inside
whole-stage code generation.  For many columns that expression would be too
long; they are gathered into vectors and scored in batches of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.functions.text import present


#: From more columns than this, rows are scored as vectors.
WIDE = 20


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    if len(cols) > WIDE:
        values = F.array(*[F.col(c).cast("double") for c in cols])
        return df.where(F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v)))
    cond = None
    for c in cols:
        cond = present(c) if cond is None else cond & present(c)
    return df.where(cond)


def _wide_mahalanobis_sq(rows: DataFrame, cols: list[str], score_col: str) -> DataFrame:
    vectors = VectorAssembler(inputCols=cols, outputCol="__v").transform(
        rows.select(*[F.col(c).cast("double").alias(c) for c in cols])).select("__v")
    summary = vectors.select(Summarizer.metrics("mean", "std", "count").summary(F.col("__v")).alias("s")).first()["s"]
    if summary["count"] < 2:
        return rows.withColumn(score_col, F.lit(0.0))
    mean, std = summary["mean"].toArray(), summary["std"].toArray()
    corr = np.nan_to_num(Correlation.corr(vectors, "__v", "pearson").head()[0].toArray())
    scale = np.divide(1.0, std, out=np.zeros(len(cols)), where=std > 0)
    corr[std == 0] = corr[:, std == 0] = 0.0
    form = np.linalg.pinv(corr, hermitian=True)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        z = (np.stack(x.to_numpy()) - mean) * scale
        return pd.Series(((z @ form) * z).sum(axis=1))

    return rows.withColumn(score_col, score(F.array(*[F.col(c).cast("double") for c in cols])))


def mahalanobis_sq(df: DataFrame, cols: list[str], score_col: str = "mahalanobis_sq") -> DataFrame:
    """Score every complete row by ``z' R^+ z`` (squared, no root), with z
    the row standardised by mean and sample deviation and R the Pearson
    correlation matrix of ``cols``.  Incomplete rows are dropped."""
    rows = complete_rows(df, cols)
    if len(cols) > WIDE:
        return _wide_mahalanobis_sq(rows, cols, score_col)
    d = len(cols)
    x = [F.col(c).cast("double") for c in cols]
    aggs = [F.avg(x[i]).alias(f"m{i}") for i in range(d)]
    aggs += [F.stddev_samp(x[i]).alias(f"s{i}") for i in range(d)]
    aggs += [F.try_divide(F.covar_samp(x[i], x[j]),
                          F.stddev_samp(x[i]) * F.stddev_samp(x[j])).alias(f"r{i}_{j}")
             for i in range(d) for j in range(i + 1, d)]
    st = rows.agg(*aggs).first()
    means = [st[f"m{i}"] for i in range(d)]
    sds = [st[f"s{i}"] for i in range(d)]
    corr = np.eye(d)
    for i in range(d):
        for j in range(i + 1, d):
            v = st[f"r{i}_{j}"]
            corr[i, j] = corr[j, i] = 0.0 if v is None else v
    usable = [i for i in range(d) if sds[i] not in (None, 0.0)]
    for i in range(d):
        if i not in usable:
            corr[i, :] = 0.0
            corr[:, i] = 0.0
    inv = np.linalg.pinv(corr)
    z = [((x[i] - F.lit(means[i])) / F.lit(sds[i])) if i in usable else F.lit(0.0)
         for i in range(d)]
    score = None
    for i in usable:
        for j in usable:
            w = float(inv[i, j])
            if w == 0.0:
                continue
            term = F.lit(w) * z[i] * z[j]
            score = term if score is None else score + term
    return rows.withColumn(score_col, score if score is not None else F.lit(0.0))


def top_outliers(scored: DataFrame, k: int, key: str,
                 score_col: str = "mahalanobis_sq") -> DataFrame:
    """The k highest scores, lower key first on ties (a top-k, not a sort)."""
    return scored.orderBy(F.col(score_col).desc(), F.col(key).asc()).limit(k)


def remove_top(scored: DataFrame, k: int, key: str,
               score_col: str = "mahalanobis_sq") -> tuple[DataFrame, DataFrame]:
    """Split scored rows into (kept, removed) where removed are the top k.

    The removed set holds exactly k rows, so broadcasting it into the
    anti-join is bounded by k regardless of the table size.
    """
    removed = top_outliers(scored, k, key, score_col)
    kept = scored.join(F.broadcast(removed.select(key)), on=key, how="left_anti")
    return kept, removed
