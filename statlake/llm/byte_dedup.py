"""Remove long byte strings that already stand earlier in the corpus.

Method: prefix doubling, as in the sorting of suffixes.  Positions get a rank
for the string of some length that starts there; the rank for twice the
length is the pair of the ranks at the position and at an offset of that
length.  After each round, positions whose rank no other one shares are done:
nothing that starts there repeats.

* The first round ranks half the length sought, and only at chosen positions.
  Every string of full length holds one, the smallest rank within it, so where
  that is unique, so is the string.  Neighbours with the same chosen position
  form a run.
* Runs whose bytes agree as a whole are past the threshold at every position:
  all but the earliest are repeats, and no position of theirs is sent.
* The last round compares pairs of ranks for the positions that are left, at
  the edges of repeated passages.

Spark deals ranks and texts to tasks; each task sorts its share.  Ranks are
64-bit hashes, so a longer string needs no look-up of ranks in other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.rows import home_of, homes
from statlake.llm.wordhash import ByteHashes, mix, text_chunks
from statlake.sources.tables import read_table

_FLUSH = 1 << 20
_PACKED = "bucket int, kind int, data binary"
#: Ranks with the string they stand for and its document; runs and positions known as repeats; runs to look into.
RANK, REPEATED, OPEN = range(3)
_RANK = np.dtype([("rank", "<u8"), ("whole", "<u8"), ("doc", "<i8")])
_MARK = np.dtype([("mark", "<u8")])


def _first_of(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins (all columns sorted together)."""
    first = np.ones(len(columns[0]), bool)
    first[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return first


def _mark(whole: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """One value for a string in a document."""
    return mix(whole ^ mix(doc.astype(np.uint64) + np.uint64(1)))


def _has(sorted_marks: np.ndarray, marks: np.ndarray) -> np.ndarray:
    if not len(sorted_marks):
        return np.zeros(len(marks), bool)
    return sorted_marks[np.minimum(np.searchsorted(sorted_marks, marks), len(sorted_marks) - 1)] == marks


def _pack(kind: int, records: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """One row per bucket; records are sorted and written byte plane by byte plane, which compresses well."""
    order = np.argsort(place, kind="stable")
    records, place = records[order], place[order]
    cuts = np.flatnonzero(_first_of(place)) if len(place) else np.empty(0, np.int64)
    planes = [records[a:b].view(np.uint8).reshape(b - a, -1).T.tobytes() for a, b in zip(cuts, [*cuts[1:], len(place)])]
    return pa.RecordBatch.from_arrays(
        [pa.array(place[cuts], pa.int32()), pa.array(np.full(len(cuts), kind, np.int32)),
         pa.array([zstandard.compress(p, 1) for p in planes], pa.binary())], ["bucket", "kind", "data"])


def _unpack(table: pa.Table, kind: int) -> np.ndarray:
    dtype = _RANK if kind == RANK else _MARK
    parts = [np.frombuffer(zstandard.decompress(row), np.uint8).reshape(dtype.itemsize, -1).T
             for row in table["data"].filter(pc.equal(table["kind"], kind)).to_pylist()]
    return np.ascontiguousarray(np.concatenate(parts)).view(dtype).ravel() if parts else np.empty(0, dtype)


def _repeats(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranks by the strings behind them: those that an earlier document holds too, and the earliest of each."""
    ranks = ranks[np.lexsort((ranks["doc"], ranks["whole"], ranks["rank"]))]
    if not len(ranks):
        return ranks, ranks
    ranks = ranks[_first_of(ranks["rank"], ranks["whole"], ranks["doc"])]
    first = _first_of(ranks["rank"], ranks["whole"])
    return ranks[~first], ranks[first]


def _send_marks(kind: int, ranks: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Tell documents what became of their strings."""
    return _pack(kind, _mark(ranks["whole"], ranks["doc"]).view(_MARK), homes(ranks["doc"], buckets))


def _send(ranks: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Settle what a batch can settle itself and send the earliest of each string on to meet other batches."""
    later, earliest = _repeats(ranks)
    yield _send_marks(REPEATED, later, buckets)
    yield _pack(RANK, earliest, earliest["rank"] % np.uint64(buckets))


def _rerank(sent: DataFrame, buckets: int) -> DataFrame:
    """Compare ranks across batches; only marks are left."""
    def compare(table: pa.Table) -> pa.Table:
        later, earliest = _repeats(_unpack(table, RANK))
        fresh = np.append(_first_of(earliest["rank"]), True) if len(earliest) else np.ones(1, bool)
        shared = earliest[~(fresh[:-1] & fresh[1:])]  # their ranks stand for several strings
        marks = [_send_marks(REPEATED, later, buckets), _send_marks(OPEN, shared, buckets)]
        return pa.concat_tables([table.filter(pc.not_equal(table["kind"], RANK)), pa.Table.from_batches(marks)])

    return sent.groupBy("bucket").applyInArrow(compare, _PACKED)


@dataclass
class Runs:
    """Positions of several texts at which a string of full length starts, in runs that share a chosen position."""

    half: int
    ranks: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    chosen: np.ndarray
    whole: np.ndarray
    inner: np.ndarray

    @classmethod
    def of_texts(cls, data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
        half, count = length // 2, len(data) - length + 1
        if count <= 0:
            none, empty = np.empty(0, np.int64), np.empty(0, np.uint64)
            return cls(half, empty, none, none, none, empty, empty, np.empty(0, bool))
        hashes = ByteHashes(data)
        ranks = hashes.windows(half)
        lowest, width, reach = ranks, 1, length - half + 1
        while width < reach:  # the smallest rank within each string
            step = min(width, reach - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
        fits = np.arange(length, length + count) <= offsets[1:][row]
        start = np.flatnonzero(_first_of(lowest, row, fits))
        end = np.append(start[1:], count)
        start, end = start[fits[start]], end[fits[start]]
        # A chosen rank that starts a string before the run's last occurs in the run again.
        again = np.concatenate([[0], np.cumsum(ranks[:count] == lowest)])
        return cls(half, ranks, start, end, row[start], lowest[start],
                   hashes.slices(start, end + length - 1) ^ mix((end - start).astype(np.uint64)),
                   again[end - 1] > again[start])

    def positions(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of some runs and the index of their runs."""
        size = (self.end - self.start)[which]
        run = np.repeat(np.flatnonzero(which), size)
        return self.start[run] + np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size), run

    def pairs(self, at: np.ndarray) -> np.ndarray:
        """The rank of the full string at each position, from the pair of its halves' ranks."""
        return mix(self.ranks[at] + mix(self.ranks[at + self.half]))

    def repeats_inside(self) -> np.ndarray:
        """Positions whose string starts earlier in the same text."""
        order = np.lexsort((self.chosen, self.row))
        first = np.append(_first_of(self.row[order], self.chosen[order]), True) if len(order) else np.ones(1, bool)
        which = self.inner.copy()
        which[order[~(first[:-1] & first[1:])]] = True
        at, run = self.positions(which)
        rank, row = self.pairs(at), self.row[run]
        order = np.lexsort((at, rank, row))
        return at[order[~_first_of(row[order], rank[order])]] if len(at) else at


def remove_repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                          buckets: int | None = None) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts earlier.

    Earlier is a smaller id, or an earlier place in the same text; such strings may
    overlap and are judged on the input, not on what is left.  Returns the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept``, the
    bytes left (binary, since a cut may split a character).

    ``length`` is even.  Ids are whole numbers; rows that share one do not remove
    each other's bytes, and a row without an id is compared with itself only.  A
    null text is empty.  Other columns are ignored.  ``buckets`` sets how finely
    texts and ranks are divided; one bucket must fit into a task's memory
    (default: one per shuffle partition).
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def chunks(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
        ids = table.column(0).combine_chunks() if isinstance(table, pa.Table) else table.column(0)
        known = np.asarray(ids.is_valid())
        ids = np.asarray(ids.fill_null(0))
        for base, data, offsets in text_chunks(table.column(1)):
            rows = slice(base, base + len(offsets) - 1)
            yield data, offsets, Runs.of_texts(data, offsets, length), ids[rows], known[rows]

    def ranked(rank: np.ndarray, whole: np.ndarray, doc: np.ndarray) -> np.ndarray:
        out = np.empty(len(rank), _RANK)
        out["rank"], out["whole"], out["doc"] = rank, whole, doc
        return out

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, runs, ids, known in chunks(batch):
                own = known[runs.row]
                held.append(ranked(runs.chosen[own], runs.whole[own], ids[runs.row[own]]))
                size += len(held[-1])
                if size > _FLUSH:
                    yield from _send(np.concatenate(held), buckets)
                    held, size = [], 0
        if size:
            yield from _send(np.concatenate(held), buckets)

    def last_round(table: pa.Table, marks: pa.Table) -> pa.Table:
        still_open, found = np.sort(_unpack(marks, OPEN)["mark"]), [np.empty(0, _RANK)]
        if len(still_open):
            for _, _, runs, ids, known in chunks(table):
                at, run = runs.positions(known[runs.row] & _has(still_open, _mark(runs.whole, ids[runs.row])))
                rank = runs.pairs(at)
                found.append(ranked(rank, rank, ids[runs.row[run]]))
        return pa.concat_tables([marks, pa.Table.from_batches(list(_send(np.concatenate(found), buckets)))])

    def remove(table: pa.Table, marks: pa.Table) -> pa.Table:
        repeated, still_open = (np.sort(_unpack(marks, kind)["mark"]) for kind in (REPEATED, OPEN))
        parts = []
        for data, offsets, runs, ids, known in chunks(table):
            mark = _mark(runs.whole, ids[runs.row])
            whole = known[runs.row] & _has(repeated, mark)
            at, run = runs.positions(known[runs.row] & ~whole & _has(still_open, mark))
            at = np.concatenate([at[_has(repeated, _mark(runs.pairs(at), ids[runs.row[run]]))], runs.repeats_inside()])
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.concatenate([runs.start[whole], at]), 1)
            np.add.at(change, np.concatenate([runs.end[whole] + length - 1, at + length]), -1)
            gone = np.cumsum(change)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            begins[inner] = gone[inner]
            removed, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, begins))
            kept = pa.Array.from_buffers(pa.binary(), len(ids), [
                None, pa.py_buffer((offsets - removed).astype(np.int32)), pa.py_buffer(data[~gone])])
            parts.append(pa.RecordBatch.from_arrays(
                [pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(spans)), kept], result.names))
        left = pa.Table.from_batches(parts, result)
        return left.add_column(0, "id", table.column(0))

    def with_texts(marks: DataFrame, function, schema: str) -> DataFrame:
        plain = lambda left, right: function(left.select(["id", "text"]), right)
        return texts.groupBy("home").cogroup(marks.groupBy("bucket")).applyInArrow(plain, schema)

    result = pa.schema([*((c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())])
    marks = _rerank(texts.mapInArrow(first_round, _PACKED), buckets)
    texts = texts.withColumn("home", home_of("id", "text", buckets))
    marks = _rerank(with_texts(marks, last_round, _PACKED), buckets)
    return (with_texts(marks, remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without long strings that stand earlier, as counts and a digest."""
    found = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
