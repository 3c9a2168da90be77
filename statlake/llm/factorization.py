"""A text-quality classifier built on a factorisation machine.

A document becomes one sparse vector: hashed words, weighted by their share,
and a few figures on its structure and length.  The machine learns a weight
per feature and a short factor vector per feature, whose inner products are
the weights of feature pairs.  By the sum-of-squares identity all pairs
together cost one pass over the features that a document has.

Everything from splitting to scoring runs as Spark expressions and
``pyspark.ml`` stages.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.quality_rules import SYMBOLS, count_of, let, words_of
from statlake.session import materialize
from statlake.sources.tables import read_table

HASHED_WORDS = 1 << 12
#: Labelled rows that one task learns from.
ROWS_PER_TASK = 4_000
FIGURES = ["_symbol_share", "_shouted_share", "_distinct_share", "_word_length", "_line_length", "_length", "_bias"]


def with_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``_words`` and the figures on structure and length, each about 0 to 1.

    A null or empty text has no words and figures of 0."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    words = words_of(text)

    def figures(w: Column) -> Column:
        n, solid = F.size(w), F.length(F.array_join(w, ""))
        lines = count_of(text, "\n") + 1
        values = [share(count_of(text, SYMBOLS + "!"), solid), share(count_of(text, "A-Z"), solid),
                  share(F.size(F.array_distinct(w)), n), F.least(share(solid, n) / 20, F.lit(1.0)),
                  F.least(F.log1p(n / lines) / 10, F.lit(1.0)), F.least(F.log1p(F.length(text)) / 20, F.lit(1.0)),
                  F.lit(1.0)]
        return F.struct(w.alias("_words"), *[v.cast("double").alias(k) for k, v in zip(FIGURES, values)])

    return docs.withColumn("_features", let(words, figures)).select(*docs.columns, "_features.*")


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", max_rows: int = 4_000, factors: int = 4, iterations: int = 100,
        seed: int = 11) -> PipelineModel | None:
    """Fit the classifier on labelled documents.

    At most ``max_rows`` labelled rows are used, chosen by a hash of their id,
    so the choice is the same on every run.  Rows without a label are
    ignored.  Returns None if nothing is left to learn from.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id", F.lit(seed)), "_id").limit(max_rows))
    # at most max_rows ids and labels are sent to the executors
    train = docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
    train = materialize(with_features(train.select("_label", text_col), text_col).drop(text_col))
    rows = train.count()
    if not rows:
        return None
    # Every task sends a gradient of all weights in each iteration, so the number of tasks follows the rows to learn
    # from, not the size of the corpus.
    train = train.coalesce(math.ceil(rows / ROWS_PER_TASK))
    return Pipeline(stages=[
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=HASHED_WORDS),
        Normalizer(inputCol="_counts", outputCol="_shares", p=2.0),
        VectorAssembler(inputCols=["_shares", *FIGURES], outputCol="_vector"),
        FMClassifier(featuresCol="_vector", labelCol="_label", probabilityCol="_probability",
                     rawPredictionCol="_raw", predictionCol="_prediction", factorSize=factors, maxIter=iterations,
                     stepSize=0.05, regParam=1e-4, initStd=0.05, fitIntercept=False, seed=seed),
    ]).fit(train)


def score(docs: DataFrame, model: PipelineModel | None, *, text_col: str = "text") -> DataFrame:
    """Add ``score``, the chance (0 to 1) that a document has label 1; 0.5 without a model.

    Repeated rows score alike.  All columns stay but one already called ``score``, which is
    replaced; names with a leading underscore are used inside."""
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    scored = model.transform(with_features(docs, text_col))
    return scored.withColumn("score", vector_to_array("_probability")[1]).select(*docs.columns, "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document.

    Documents whose id hashes to remainder 2 of 4 are held out: their labels
    are never learned from.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
