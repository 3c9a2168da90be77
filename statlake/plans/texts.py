"""Jobs over ``sentences``: short labelled texts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions import random as rnd
from statlake.operators import evaluation as ev
from statlake.operators import features as fe
from statlake.operators import models as mo
from statlake.operators import relational as rel
from statlake.operators import sampling as sa
from statlake.session import materialize
from statlake.sources import read_table

#: Tokens are numbered by their hash, so no vocabulary is gathered; with this many numbers few tokens share one.
TOKEN_NUMBERS = 1 << 20


def _sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentences")


def sentence_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens split at every single white-space character."""
    df = _sentences(spark, data_dir).select("sentence_id", "sentence")
    return fe.tokenize(df, "sentence").select("sentence_id", "tokens")


def sentence_regex_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens split at runs of white space, no empty tokens."""
    df = _sentences(spark, data_dir).select("sentence_id", "sentence")
    return fe.regex_tokenize(df, "sentence").select("sentence_id", "tokens")


def sentence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentence per distinct text (byte-exact; nulls alike), lowest id kept."""
    df = _sentences(spark, data_dir).select("sentence_id", "label", "sentence")
    return rel.first_per_value(df, ["sentence"], "sentence_id")


def sentence_label_classifier(spark: SparkSession, data_dir: str, seed: int = 41) -> DataFrame:
    """Predicted label of every labelled sentence, learned from how often each token occurs.

    L2 logistic regression learns from the 70% marked 'train'.  The test AUC is
    taken from the returned rows and logged; the model is fitted once.
    """
    df = _sentences(spark, data_dir).where("label IS NOT NULL AND sentence IS NOT NULL").select(
        "sentence_id", "sentence", F.col("label").cast("double").alias("label"))
    counts = HashingTF(inputCol="tokens", outputCol="features", numFeatures=TOKEN_NUMBERS)
    rows = counts.transform(fe.tokenize(df, "sentence"))
    rows = materialize(sa.split_labels(rows, {"train": 0.7, "test": 0.3}, seed, ["sentence_id"]).select(
        "sentence_id", "split", "label", "features"))
    model = LogisticRegression(maxIter=10, regParam=0.01).fit(rows.where("split = 'train'"))
    scored = materialize(model.transform(rows).select(
        "sentence_id", "split", "label", mo.positive_probability().alias("probability")))
    test = ev.area_under_roc(scored.where("split = 'test'"), ["split"], "label", "probability").first()
    mo.report("sentence_label_classifier", test_auc=test and test["auc"], intercept=model.intercept)
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def exponential_series(spark: SparkSession, data_dir: str, mean: float = 1.0,
                       seed: int = 43) -> DataFrame:
    """Seeded exponential draw per sentence."""
    df = _sentences(spark, data_dir).select("sentence_id")
    return df.select("sentence_id", rnd.exponential(seed, ["sentence_id"], mean).alias("value"))


SENTENCE_DEDUP_SQL = """
SELECT sentence_id, label, sentence FROM sentences
QUALIFY row_number() OVER (PARTITION BY sentence ORDER BY sentence_id) = 1
"""

SENTENCE_REGEX_TOKENIZE_SQL = """
SELECT sentence_id,
       list_filter(regexp_split_to_array(lower(sentence), '[ \\t\\n\\x0B\\f\\r]+'),
                   lambda t: t <> '') AS tokens
FROM sentences
"""
