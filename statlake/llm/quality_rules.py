"""Rules that decide which documents are good enough to train on.

Method: words and word pairs are hashed into a fixed number of buckets.  Two
multinomials are counted over all documents: one from texts trusted as good,
one from the whole raw corpus.  A document's score is the mean log-likelihood
ratio of its n-grams, so long and short texts compare; every document with a
score of at least ``threshold`` is kept, without any random draw.  Two base
rules (too few words, too much repetition) reject a document beforehand.

Texts are split once into arrays, and all per-document figures are computed
inside the row.  Only the bucket counts are shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 16
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
#: Mean log-ratio per n-gram from which a document is kept.
THRESHOLD = -0.12


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def count_of(text: Column, signs: str) -> Column:
    """How many characters of ``text`` are among ``signs``."""
    return F.regexp_count(text, F.lit(f"[{signs}]"))


def ngram_buckets(words: Column, buckets: int = BUCKETS) -> Column:
    """Bucket numbers of all words and of all pairs of neighbouring words."""
    def both(hashes: Column) -> Column:
        pairs = F.zip_with(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))),
                           F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.pmod(F.hash(a, b), F.lit(buckets)))
        return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets))), pairs)

    return let(F.transform(words, lambda w: F.hash(w)), both)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that the text holds twice or more.

    Windows are compared by 64-bit hashes, built by joining neighbours of half
    the width, so ``window`` is a power of two.  Texts without a repeated window,
    which are most, need no sort.
    """
    def covered(places: Column) -> Column:
        gaps = F.zip_with(places, F.slice(places, 2, F.size(places)),
                          lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(keys: Column) -> Column:
        def places(ordered: Column) -> Column:
            again = F.filter(ordered, lambda e, i: (e["h"] == F.get(ordered, i + 1)["h"])
                             | (e["h"] == F.get(ordered, i - 1)["h"]))
            return F.sort_array(F.transform(again, lambda e: e["i"]))

        ordered = F.sort_array(F.transform(keys, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(
            let(let(ordered, places), covered))

    def keyed(keys: Column, width: int) -> Column:
        if width == window:
            return let(F.slice(keys, 1, F.greatest(F.size(keys) - (window - 1), F.lit(0))), repeated)
        doubled = F.zip_with(keys, F.slice(keys, width + 1, F.size(keys)), lambda a, b: F.xxhash64(a, b))
        return let(doubled, lambda wider: keyed(wider, 2 * width))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda keys: keyed(keys, 1)).cast("long")


def base_figures(text: Column, words: Column) -> dict[str, Column]:
    """Counts behind the base rules: ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an
    earlier line) and ``n_repeat_words``."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": count_of(text, SYMBOLS).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def bucket_counts(docs: DataFrame, *, text_col: str = "text", buckets: int = BUCKETS) -> list[int]:
    """How many n-grams of all texts fall into each bucket: ``buckets`` numbers, whatever the corpus."""
    numbers = docs.select(F.explode(ngram_buckets(words_of(F.col(text_col)), buckets)).alias("bucket"))
    counts = [0] * buckets
    for bucket, n in numbers.groupBy("bucket").agg(F.count(F.lit(1))).collect():
        counts[bucket] = n
    return counts


def log_ratios(raw: list[int], good: list[int], smoothing: float = 4.0) -> Column:
    """An array constant that holds the log-ratio of every bucket, to four decimals.

    ``smoothing`` is added to every bucket of both counts.  With no trusted
    text all weights are 0, so the scores decide nothing.
    """
    # Raw counts shrink to the trusted part's size, so that both carry the same smoothing and
    # a bucket with little evidence weighs little.
    share = sum(good) / max(sum(raw), 1)
    ratios = [round(math.log((g + smoothing) / (r * share + smoothing)), 4) for r, g in zip(raw, good)]
    return F.from_json(F.lit(json.dumps(ratios)), "array<double>")  # Spark folds the text into one array literal


def bucket_weights(docs: DataFrame, trusted: Column, *, text_col: str = "text",
                   buckets: int = BUCKETS, smoothing: float = 4.0) -> Column:
    """``log_ratios`` between the rows where ``trusted`` holds and all rows of ``docs``."""
    raw, good = (bucket_counts(d, text_col=text_col, buckets=buckets) for d in (docs, docs.where(trusted)))
    return log_ratios(raw, good, smoothing)


def judge(docs: DataFrame, weights: Column, *, text_col: str = "text", buckets: int = BUCKETS,
          threshold: float = THRESHOLD, out_col: str = "quality") -> DataFrame:
    """All rows and columns of ``docs`` plus a struct ``out_col`` with the base
    figures, ``base_failed``, ``score`` and ``kept``.

    A null or empty text has no words and fails the base rules.  Each row is
    judged by its text alone, repeated rows alike.  A column that is already
    called ``out_col`` is replaced; name another one to keep it.
    """
    def score(numbers: Column) -> Column:
        total = F.aggregate(numbers, F.lit(0.0), lambda s, b: s + F.get(weights, b))
        return F.coalesce(F.try_divide(total, F.size(numbers)), F.lit(0.0))

    def figures(words: Column) -> Column:
        return F.struct(*[c.alias(k) for k, c in base_figures(F.col(text_col), words).items()],
                        let(ngram_buckets(words, buckets), score).alias("score"))

    def verdict(q: Column) -> Column:
        failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return F.struct(*[q[n].alias(n) for n in names], failed.alias("base_failed"), q["score"].alias("score"),
                        (~failed & (q["score"] >= threshold)).alias("kept"))

    return docs.withColumn(out_col, let(let(words_of(F.col(text_col)), figures), verdict))


def judge_documents(docs: DataFrame, labels: DataFrame, *, broadcast_ids: int = 1_000_000,
                    out_col: str = "quality") -> DataFrame:
    """``judge`` with weights counted from ``docs`` (``doc_id``, ``text``).

    Trusted are all documents labelled as good and not toxic.  Up to
    ``broadcast_ids`` of their ids are sent to the executors, so that texts are
    counted where they are read; more are joined with the texts.  Either way
    ``docs`` is read three times.
    """
    good = (labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull())
            .select(F.col("doc_id").alias("_good")).distinct())
    if good.count() <= broadcast_ids:
        good = F.broadcast(good)
    trusted = docs.select("doc_id", "text").join(good, F.col("doc_id") == F.col("_good"), "left_semi")
    return judge(docs, log_ratios(bucket_counts(docs), bucket_counts(trusted)), out_col=out_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base figures and verdict of every document."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "quality.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "score")
