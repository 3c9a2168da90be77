"""Find documents that repeat benchmark items, also with passages reordered.

Method: greedy string tiling.  Documents and items that share a seed (a run
of ``min_match`` equal words) are compared: the longest common run of words
not yet covered is marked again and again until none of ``min_match`` words
is left.  The share of an item's words under marks is its coverage; an item
counts as leaked into a document from ``threshold`` upwards.  Because marks
may lie anywhere, reordered sentences are covered as well as verbatim ones.

Words are runs of bytes other than ASCII white space and punctuation, with
A-Z lower-cased.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from statlake.llm.wordhash import PUNCTUATION, WHITE_SPACE, byte_set, find_words, lower_ascii, text_chunks, windows
from statlake.sources.tables import read_table

_SEPARATORS, _FOLD = byte_set(WHITE_SPACE + PUNCTUATION), lower_ascii()
_FILTER_BITS = 22


def tile(text: np.ndarray, item: np.ndarray, min_match: int) -> int:
    """Number of words of ``item`` covered by a greedy tiling with ``text``.

    Both are arrays of word hashes.  Rolling (Karp-Rabin) hashes of
    ``min_match`` words give all seeds; seeds that follow each other on one
    diagonal form the maximal common runs.  The longest run whose words are
    all free is marked; a run that lost words to earlier marks comes back as
    its free parts.
    """
    t, ti = windows(text, np.zeros(len(text), np.int8), min_match)
    p, pi = windows(item, np.zeros(len(item), np.int8), min_match)
    order = np.argsort(p, kind="stable")
    low = np.searchsorted(p[order], t, "left")
    count = np.searchsorted(p[order], t, "right") - low
    at = np.repeat(ti, count)
    step = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    of = pi[order][np.repeat(low, count) + step]
    by = np.lexsort((at, at - of))
    at, of = at[by], of[by]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(of) != 1)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(at))) + min_match - 1
    runs = [(-int(n), int(of[f]), int(at[f])) for f, n in zip(first, length)]
    heapq.heapify(runs)
    used_text, used_item = np.zeros(len(text), bool), np.zeros(len(item), bool)
    while runs:
        n, i, t0 = heapq.heappop(runs)
        n = -n
        free = ~(used_text[t0:t0 + n] | used_item[i:i + n])
        if free.all():
            used_text[t0:t0 + n] = used_item[i:i + n] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[0], free.view(np.int8), [0]])))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= min_match:
                heapq.heappush(runs, (a - b, i + a, t0 + a))
    return int(used_item.sum())


class _Items:
    """Word hashes and sorted seeds of one block of benchmark items."""

    def __init__(self, ids: list, texts: list, min_match: int):
        self.words, self.ids = [], []
        seeds, owner = [], []
        for _, data, offsets in text_chunks(pa.array(texts, pa.string()), 1 << 62):
            words = find_words(data, offsets, _SEPARATORS, _FOLD)
            bounds = np.searchsorted(words.row, np.arange(len(ids) + 1))
            for k, ident in enumerate(ids):
                own = words.hashes[bounds[k]:bounds[k + 1]]
                if not len(own):
                    continue
                got, _ = windows(own, np.zeros(len(own), np.int8), min(min_match, len(own)))
                seeds.append(got)
                owner.append(np.full(len(got), len(self.ids)))
                self.ids.append(ident)
                self.words.append(own)
        self.sizes = sorted({min(min_match, len(w)) for w in self.words})
        seeds = np.concatenate(seeds) if seeds else np.empty(0, np.uint64)
        owner = np.concatenate(owner) if owner else np.empty(0, np.int64)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], owner[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Distinct (row, item) pairs that share a seed."""
        pairs = []
        for size in self.sizes:
            seen, first = windows(hashes, row, size)
            keep = self.filter[seen >> np.uint64(64 - _FILTER_BITS)]
            seen, first = seen[keep], first[keep]
            low = np.searchsorted(self.seeds, seen, "left")
            count = np.searchsorted(self.seeds, seen, "right") - low
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            pairs.append(np.stack([np.repeat(row[first], count), self.owner[np.repeat(low, count) + step]], 1))
        return np.unique(np.concatenate(pairs), axis=0) if pairs else np.empty((0, 2), np.int64)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[tuple[list, list]]:
    """The benchmark in blocks of about ``block_bytes`` of text, one at a time."""
    items = benchmark.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-total // block_bytes)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        if rows:
            yield [r.id for r in rows], [r.text for r in rows]


def leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
          item_id_col: str = "item_id", item_text_col: str = "text", min_match: int = 5,
          threshold: float = 0.5, block_bytes: int = 8 << 20) -> DataFrame:
    """One row per document and benchmark item of which the document covers at
    least ``threshold``: id, item id, ``item_words``, ``covered_words`` and
    ``coverage``.

    The benchmark is compared in blocks of at most about ``block_bytes`` of
    text, each sent to the executors once; a larger benchmark takes more
    passes over the documents.  An item shorter than ``min_match`` words is
    matched as a whole.  Null or empty texts and items never match; repeated
    document rows give repeated result rows, repeated items count once;
    other columns are ignored.
    """
    spark = docs.sparkSession
    id_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_id_col].dataType
    schema = T.StructType([
        T.StructField(id_col, id_type), T.StructField(item_id_col, item_type),
        T.StructField("item_words", T.LongType()), T.StructField("covered_words", T.LongType()),
        T.StructField("coverage", T.DoubleType())])
    item_arrow = to_arrow_type(item_type)
    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    found = None
    for ids, texts in _blocks(benchmark, item_id_col, item_text_col, block_bytes):
        block = spark.sparkContext.broadcast((ids, texts))

        def compare(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            items = _Items(*block.value, min_match)
            for batch in batches:
                rows = []
                for base, data, offsets in text_chunks(batch.column(1)):
                    words = find_words(data, offsets, _SEPARATORS, _FOLD)
                    for row, k in items.candidates(words.hashes, words.row).tolist():
                        low, high = np.searchsorted(words.row, (row, row + 1))
                        item = items.words[k]
                        covered = tile(words.hashes[low:high], item, min(min_match, len(item)))
                        if covered >= threshold * len(item):
                            rows.append((base + row, items.ids[k], len(item), covered))
                if rows:
                    at, item_ids, sizes, covered = zip(*rows)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(at)), pa.array(item_ids, item_arrow), pa.array(sizes, pa.int64()),
                        pa.array(covered, pa.int64()), pa.array(np.divide(covered, sizes))],
                        [f.name for f in schema])

        part = source.mapInArrow(compare, schema)
        found = part if found is None else found.unionAll(part)
    return spark.createDataFrame([], schema) if found is None else found


def remove_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that cover no benchmark item; all columns are kept.

    A document with a null id stays only if none of the rows with a null id
    leaks."""
    id_col = options.get("id_col", "doc_id")
    leaking = leaks(docs, benchmark, **options).select(F.col(id_col).alias("_leaking")).distinct()
    return docs.join(leaking, F.col(id_col).eqNullSafe(F.col("_leaking")), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items they cover."""
    return leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
