"""Feature engineering with ``pyspark.ml`` stages.

Stages run as JVM expressions over vector columns; results leave as plain
``array<double>`` columns (``vector_to_array``) so any SQL engine can read
them.  Fitted stages hold only per-feature or per-category state.
"""

from __future__ import annotations

from pyspark.ml.feature import (IndexToString, MinMaxScaler, Normalizer,
                                OneHotEncoder, RegexTokenizer, StandardScaler,
                                StringIndexer, VectorAssembler, VectorIndexer,
                                VectorSlicer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokenize(df: DataFrame, col: str, out_col: str = "tokens") -> DataFrame:
    """Lower-case and split at every single white-space character, keeping
    inner and leading empty tokens and dropping trailing ones (the
    behaviour of ``ml.feature.Tokenizer``, which splits with Java's
    ``String.split``).  An empty text gives one empty token, an all-space
    text none, and null stays null."""
    low = F.lower(F.col(col))
    trimmed = F.regexp_replace(low, r"\s+\z", "")
    tokens = F.when(low.isNull(), F.lit(None)) \
              .when(low == "", F.array(F.lit(""))) \
              .when(trimmed == "", F.array().cast("array<string>")) \
              .otherwise(F.split(trimmed, r"\s", -1))
    return df.withColumn(out_col, tokens)


def regex_tokenize(df: DataFrame, col: str, out_col: str = "tokens",
                   pattern: str = r"\s+") -> DataFrame:
    """Lower-case and split at runs of ``pattern``, dropping empty tokens
    (``ml.feature.RegexTokenizer`` with ``minTokenLength=1``); null stays
    null."""
    tok = RegexTokenizer(inputCol="__text", outputCol="__tokens", pattern=pattern,
                         gaps=True, toLowercase=False, minTokenLength=1)
    # The stage itself would lower-case by the rules of the machine's language.
    filled = df.withColumn("__text", F.lower(F.coalesce(F.col(col), F.lit(""))))
    return tok.transform(filled).withColumn(
        out_col, F.when(F.col(col).isNotNull(), F.col("__tokens"))).drop("__text", "__tokens")


def assemble(df: DataFrame, cols: list[str], out_col: str = "features",
             handle_invalid: str = "skip") -> DataFrame:
    """Vector of ``cols``; rows with null or NaN are skipped by default."""
    return VectorAssembler(inputCols=cols, outputCol=out_col,
                           handleInvalid=handle_invalid).transform(df)


def slice_vector(df: DataFrame, col: str, indices: list[int], out_col: str) -> DataFrame:
    return VectorSlicer(inputCol=col, outputCol=out_col, indices=indices).transform(df)


def to_array(col: str):
    return vector_to_array(F.col(col), "float64")


def standard_scale(df: DataFrame, col: str, out_col: str, with_mean: bool = False,
                   with_std: bool = True) -> DataFrame:
    model = StandardScaler(inputCol=col, outputCol=out_col, withMean=with_mean,
                           withStd=with_std).fit(df)
    return model.transform(df)


def minmax_scale(df: DataFrame, col: str, out_col: str, lo: float = 0.0,
                 hi: float = 1.0) -> DataFrame:
    model = MinMaxScaler(inputCol=col, outputCol=out_col, min=lo, max=hi).fit(df)
    return model.transform(df)


def normalize(df: DataFrame, col: str, out_col: str, p: float = 2.0) -> DataFrame:
    return Normalizer(inputCol=col, outputCol=out_col, p=p).transform(df)


def string_indexer(col: str, out_col: str, keep_invalid: bool = True) -> StringIndexer:
    """Most frequent value first, equal counts alphabetically; with
    ``keep_invalid`` null and unseen values get the index after the last."""
    return StringIndexer(inputCol=col, outputCol=out_col,
                         stringOrderType="frequencyDesc",
                         handleInvalid="keep" if keep_invalid else "error")


def index_strings(df: DataFrame, col: str, out_col: str, keep_invalid: bool = True):
    """Fit a string indexer on ``df`` and apply it; returns (df, labels)."""
    model = string_indexer(col, out_col, keep_invalid).fit(df)
    return model.transform(df), list(model.labels)


def index_to_string(df: DataFrame, col: str, out_col: str,
                    labels: list[str] | None = None) -> DataFrame:
    """Map indexes back to labels, from the column metadata or ``labels``."""
    stage = IndexToString(inputCol=col, outputCol=out_col)
    if labels is not None:
        stage.setLabels(labels)
    return stage.transform(df)


def one_hot(df: DataFrame, col: str, out_col: str, drop_last: bool = True) -> DataFrame:
    model = OneHotEncoder(inputCols=[col], outputCols=[out_col], dropLast=drop_last,
                          handleInvalid="error").fit(df)
    return model.transform(df)


def vector_index(df: DataFrame, col: str, out_col: str, max_categories: int):
    """Re-encode positions with at most ``max_categories`` distinct values as
    category indexes (0.0 first, then ascending).  Returns (df, model)."""
    model = VectorIndexer(inputCol=col, outputCol=out_col,
                          maxCategories=max_categories, handleInvalid="keep").fit(df)
    return model.transform(df), model
