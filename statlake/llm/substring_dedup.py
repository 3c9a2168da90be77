"""Remove passages that an earlier document already holds.

Method: difference-cover anchors.  Whatever two positions a long common
passage starts at, within ``PERIOD`` words it holds a position that lies on
the cover modulo the period in both documents.  So only windows at cover
positions are hashed and compared across documents; where such an anchor is
shared, all full windows around it are compared (the extension), and only
those decide.

Hashes travel packed, one row per batch and bucket.  Each batch first
reduces itself to the smallest document per hash, so a passage that a third
of all documents hold costs one entry per batch, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.rows import home_of, homes
from statlake.llm.wordhash import WHITE_SPACE, Words, byte_set, find_words, mix, text_chunks
from statlake.sources.tables import read_table

WINDOW = 13
#: Every difference modulo the period is a difference of two cover positions.
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

_SPACE = byte_set(WHITE_SPACE)
_FLUSH = 1 << 20
_PACKED = "bucket int, settled boolean, keys binary, owners binary"
_NONE = np.empty(0, np.uint64), np.empty(0, np.int64)


def compare(keys: np.ndarray, owners: np.ndarray, later: bool) -> tuple:
    """Compare the owners of equal keys.

    Returns the (key, owner) pairs that count as shared (``later``: all but the
    smallest owner of a key; else every owner of a key with several) and, of
    each key, the pair with the smallest owner.
    """
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    keys, owners = keys[fresh], owners[fresh]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    if later:
        shared = ~first
    else:
        shared = ~first | np.append(~first[1:], False)
    return (keys[shared], owners[shared]), (keys[first], owners[first])


def _pack(pairs: tuple, place: np.ndarray, settled: bool) -> pa.RecordBatch:
    """One row per distinct place with all its keys and owners."""
    order = np.argsort(place, kind="stable")
    keys, owners, place = pairs[0][order], pairs[1][order], place[order]
    cuts = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else np.empty(0, np.int64)
    ends = np.append(cuts[1:], len(place))
    spans = list(zip(cuts.tolist(), ends.tolist())) if len(place) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(place[cuts].astype(np.int32)), pa.array(np.full(len(cuts), settled)),
         pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
         pa.array([owners[a:b].tobytes() for a, b in spans], pa.binary())],
        ["bucket", "settled", "keys", "owners"])


def _unpack(table: pa.Table, settled: bool | None = None) -> tuple:
    if settled is not None:
        table = table.filter(pc.equal(table["settled"], settled))
    join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    return join("keys", np.uint64), join("owners", np.int64)


def _send(keys: np.ndarray, owners: np.ndarray, later: bool, buckets: int) -> Iterator[pa.RecordBatch]:
    """What one batch sends on: shared pairs it can settle itself, and its smallest owner per key."""
    settled, smallest = compare(keys, owners, later)
    yield _pack(smallest, smallest[0] % np.uint64(buckets), False)
    if len(settled[0]):
        yield _pack(settled, settled[0] % np.uint64(buckets), True)


def _settle(packed: DataFrame, later: bool, buckets: int) -> DataFrame:
    """Compare keys across batches; the shared pairs return packed by their owner's bucket."""
    def settle(table: pa.Table) -> pa.Table:
        shared, _ = compare(*_unpack(table, False), later)
        known = _unpack(table, True)
        pairs = np.concatenate([shared[0], known[0]]), np.concatenate([shared[1], known[1]])
        return pa.Table.from_batches([_pack(pairs, homes(pairs[1], buckets), True)])

    return packed.groupBy("bucket").applyInArrow(settle, _PACKED)


def _columns(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, int, Words, np.ndarray, np.ndarray]]:
    """For each run of texts of a table (id, text): first row, row count, words, ids and which ids are known."""
    ids = table.column(0).combine_chunks() if isinstance(table.column(0), pa.ChunkedArray) else table.column(0)
    for base, data, offsets in text_chunks(table.column(1)):
        words = find_words(data, offsets, _SPACE)
        count = len(offsets) - 1
        own = ids.slice(base, count)
        known = np.asarray(own.is_valid())
        yield base, count, words, np.where(known, own.fill_null(0).to_numpy(zero_copy_only=False), -1), known


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the anchor windows, at cover positions of each document."""
    keys, first = words.windows(ANCHOR)
    begin = np.searchsorted(words.row, words.row[first])
    on_cover = np.isin((first - begin) % PERIOD, COVER)
    return keys[on_cover], first[on_cover]


def _joint(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """One value for each (key, owner)."""
    return keys ^ mix(owners.astype(np.uint64) + np.uint64(1))


def _member(keys: np.ndarray, owners: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Whether each (key, owner) is among ``pairs``, which are sorted joint values."""
    wanted = _joint(keys, owners)
    return pairs[np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)] == wanted


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   buckets: int | None = None) -> DataFrame:
    """Remove every word inside a run of 13 words that also starts in a document with a smaller id.

    Returns the id, ``n_words``, ``n_removed`` and ``kept`` (the words left,
    joined by one space).  Runs are judged on the input, not on what is left.
    Ids are whole numbers; rows that share an id do not remove each other's
    words, and a row with a null id keeps all and removes nothing.  A null
    text has no words.  Other columns are ignored.

    ``buckets`` sets how finely texts and hashes are divided; one bucket must
    fit into a task's memory (default: one per shuffle partition).
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, words, ids, known in _columns(batch):
                keys, first = _anchors(words)
                row = words.row[first]
                keys, row = keys[known[row]], row[known[row]]
                held.append((keys, ids[row]))
                size += len(keys)
                if size > _FLUSH:
                    yield from _send(*map(np.concatenate, zip(*held)), False, buckets)
                    held, size = [], 0
        if size:
            yield from _send(*map(np.concatenate, zip(*held)), False, buckets)

    def extend(table: pa.Table, shared: pa.Table) -> pa.Table:
        pairs, found = np.sort(_joint(*_unpack(shared))), [_NONE]
        if len(pairs):
            for _, _, words, ids, known in _columns(table):
                keys, first = _anchors(words)
                row = words.row[first]
                hit = first[known[row] & _member(keys, ids[row], pairs)]
                near = np.zeros(len(words.row) + 1, np.int64)  # windows that start up to PERIOD - 1 words before
                np.add.at(near, np.maximum(hit - PERIOD + 1, 0), 1)
                np.add.at(near, hit + 1, -1)
                keys, first = words.windows(WINDOW)
                around = np.cumsum(near)[first] > 0
                found.append((keys[around], ids[words.row[first[around]]]))
        return pa.Table.from_batches(list(_send(*map(np.concatenate, zip(*found)), True, buckets)))

    def remove(table: pa.Table, repeated: pa.Table) -> pa.Table:
        pairs, out = np.sort(_joint(*_unpack(repeated))), []
        raw = table.column(1).to_pylist()
        for base, count, words, ids, known in _columns(table):
            gone = np.zeros(len(words.row) + 1, np.int64)
            if len(pairs):
                keys, first = words.windows(WINDOW)
                row = words.row[first]
                hit = first[known[row] & _member(keys, ids[row], pairs)]
                np.add.at(gone, hit, 1)
                np.add.at(gone, hit + WINDOW, -1)
            stays = np.cumsum(gone)[:-1] == 0
            bounds = np.searchsorted(words.row, np.arange(count + 1)).tolist()
            for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                parts, keep = (raw[base + k] or "").encode().split(), stays[a:b]
                if not keep.all():
                    parts = [parts[i] for i in np.flatnonzero(keep).tolist()]
                out.append((b - a, b - a - len(parts), b" ".join(parts).decode()))
        sizes, removed, kept = zip(*out) if out else ((), (), ())
        return pa.table({"id": table.column(0), "n_words": pa.array(sizes, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    def with_texts(packed: DataFrame, function, schema: str) -> DataFrame:
        by_home = texts.withColumn("home", home_of("id", "text", buckets)).groupBy("home")
        plain = lambda left, right: function(left.select(["id", "text"]), right)
        return by_home.cogroup(packed.groupBy("bucket")).applyInArrow(plain, schema)

    shared = _settle(texts.mapInArrow(anchors, _PACKED), False, buckets)
    repeated = _settle(with_texts(shared, extend, _PACKED), True, buckets)
    return (with_texts(repeated, remove, "id long, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_col))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as counts and a digest."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
