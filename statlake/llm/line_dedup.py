"""Remove lines that are nearly the same as an earlier line.

Method: exact set-similarity join.  A line is the set of its words, rarest
first.  Two sets with a Jaccard similarity of ``threshold`` must share a word
among the first few of both (prefix filter), have similar sizes (length
filter), and enough words left behind the shared one (positional filter).
A 64-bit parity sketch, which never differs in more bits than the sets
differ in words, sorts out most other pairs.  The similarity of the pairs
that are left is computed in full.

Texts are parsed once.  Each word set goes to the home of its sketch, its
join keys go out without the words, and only sets with a possible partner
travel on to be compared.  Words are compared by 64-bit hashes, ordered by rarity.

Short lines hold few rare words, so up to ``SHORT`` words two shared words
are asked for; that is as exact and keeps groups small.  Equal lines are
reduced to the earliest one per batch before anything is sent.  Sets so small
that one other word makes them too different only have equal partners: they
meet by their signature and need no keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.rows import number_copies
from statlake.llm.wordhash import WHITE_SPACE, byte_set, find_words, mix, text_chunks
from statlake.session import materialize
from statlake.sources.tables import read_table

SHORT = 16
RANK_BITS = 18
#: In groups of candidates from this size, an entry lists at most ``LISTED`` partners by name.
LARGE_GROUP = 512
LISTED = 64
#: Lines that one task compares with each other; larger groups are cut into blocks that meet two by two.
ROOM = 4096
#: Lines from this number of words send a sketch of 128 bits; 64 bits tell such long lines apart badly.
WIDE = 48

_SPACE = byte_set(WHITE_SPACE)
_FLUSH = 1 << 21
_REST = np.uint64((1 << (64 - RANK_BITS)) - 1)  # the bits of a word's code below its rank
_PACKED = "bucket int, kind int, data binary, words binary, rest binary"
SET, ENTRY, MARK, GONE, LINE = range(5)
_KINDS = {
    SET: np.dtype([("sig", "<u8"), ("doc", "<i8"), ("line", "<i8"), ("n", "<i4")]),
    ENTRY: np.dtype([("key", "<u8"), ("sketch", "<u8"), ("half", "<u8"), ("doc", "<i8"),
                     ("n", "<i4"), ("at", "<i4")]),
    MARK: np.dtype([("sketch", "<u8"), ("room", "<u8")]),
    GONE: np.dtype([("doc", "<i8"), ("line", "<i8"), ("by_doc", "<i8"), ("by_line", "<i8")]),
    LINE: np.dtype([("room", "<u8"), ("doc", "<i8"), ("line", "<i8"), ("n", "<i4")]),
}


def _record(kind: int, **columns) -> np.ndarray:
    out = np.empty(len(next(iter(columns.values()))), _KINDS[kind])
    for name, values in columns.items():
        out[name] = values
    return out


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indexes of the ranges that begin at ``starts`` and hold ``counts`` items."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _first_of(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins (all columns sorted together)."""
    first = np.ones(len(columns[0]), bool)
    first[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return first


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts, dtype=np.int64) - counts


def _sketches(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Parity of the words per bit; ``words`` holds the sets one after the other."""
    bits = np.uint64(1) << (words & np.uint64(63))
    return np.bitwise_xor.reduceat(bits, _starts(n)) if len(n) else np.empty(0, np.uint64)


def _halves(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The share of every second word in the sketch of long sets, 0 for others; with
    the rest of the sketch it makes one of twice the width."""
    bits = (np.uint64(1) << (words & np.uint64(63))) * (words >> np.uint64(6) & np.uint64(1))
    return np.where(n >= WIDE, np.bitwise_xor.reduceat(bits, _starts(n)), 0) if len(n) else np.empty(0, np.uint64)


def _varied(n: np.ndarray, threshold: float) -> np.ndarray:
    """Whether sets of ``n`` words can be similar to a set that is not equal, at best one with one word more."""
    return n >= threshold * (n + 1) - 1e-9


@dataclass
class Lines:
    """Word sets of lines: ``n`` words each in ``words``, one set after the other, rarest word first.

    ``line`` holds the line number and, above its 32 bits, the row's place among those of one id.
    """

    words: np.ndarray
    n: np.ndarray
    doc: np.ndarray
    line: np.ndarray

    @classmethod
    def of_texts(cls, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, copies: np.ndarray,
                 ranks: np.ndarray) -> Lines:
        """All lines with a word."""
        words = find_words(data, offsets, _SPACE)
        breaks = np.concatenate([[0], np.cumsum(data == 10)])
        place = breaks[words.start]
        first = np.flatnonzero(_first_of(words.row, place)) if len(place) else np.empty(0, np.int64)
        count = np.diff(np.append(first, len(place)))
        code = ranks[words.hashes >> np.uint64(64 - RANK_BITS)] | words.hashes & _REST
        line = np.repeat(np.arange(len(count), dtype=np.uint64), count)
        upper = line << np.uint64(32) | code >> np.uint64(32)  # sorts nearly all words of a line
        order = np.argsort(upper)
        upper, code = upper[order], code[order]
        if ((upper[1:] == upper[:-1]) & (code[1:] != code[:-1])).any():
            order = np.lexsort((code, upper))
            upper, code = upper[order], code[order]
        fresh = _first_of(upper, code)
        line = (upper[fresh] >> np.uint64(32)).astype(np.int64)
        row = words.row[first]
        return cls(code[fresh], np.bincount(line, minlength=len(count)),
                   ids[row], (copies[row] << 32) + place[first] - breaks[offsets[row]])

    @classmethod
    def joined(cls, parts: list[Lines]) -> Lines:
        return cls(*(np.concatenate([getattr(part, f.name) for part in parts]) for f in fields(cls)))

    def take(self, which: np.ndarray) -> Lines:
        return Lines(self.words[_spans(_starts(self.n)[which], self.n[which])], self.n[which], self.doc[which],
                     self.line[which])

    def signatures(self) -> np.ndarray:
        mixed = mix(self.words + np.uint64(0x5BD1E99500000000))  # sums of mixed hashes tell sets apart
        return mix(np.add.reduceat(mixed, _starts(self.n))) if len(self.n) else np.empty(0, np.uint64)

    def keys(self, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Join keys of lines that unequal ones may match: line index, key and the place of its (first) word."""
        start, words, varied = _starts(self.n), self.words, _varied(self.n, threshold)
        overlap = np.ceil(threshold * self.n - 1e-9).astype(np.int64)
        both = lambda left, right: mix(mix(words[left]) + words[right])
        which = np.flatnonzero(varied & (self.n >= np.ceil(threshold * (SHORT + 1) - 1e-9)))
        count = (self.n - overlap + 1)[which]
        at = _spans(np.zeros(len(which), np.int64), count)
        found = [(np.repeat(which, count), mix(words[np.repeat(start[which], count) + at]), at)]
        reach = np.where(varied & (self.n <= SHORT), self.n - overlap + 2, 0)
        for a in range(int(reach.max(initial=0))):
            for b in range(a + 1, int(reach.max())):
                which = np.flatnonzero(reach > b)
                found.append((which, both(start[which] + a, start[which] + b), np.full(len(which), a)))
        return tuple(map(np.concatenate, zip(*found)))


def word_ranks(docs: DataFrame, text_col: str = "text") -> Broadcast:
    """The place of each hashed word bucket when all are ordered by how common their words are
    over all texts, as the upper bits of a word's code; its other bits are those of the word's hash.
    A second row holds the code of a usual word of each place, nearly always the most common one."""
    parts = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, usual = np.zeros((2, 1 << RANK_BITS), np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                hashes = find_words(data, offsets, _SPACE).hashes
                total += np.bincount(hashes >> np.uint64(64 - RANK_BITS), minlength=len(total))
                usual[hashes >> np.uint64(64 - RANK_BITS)] = hashes & _REST  # common words are met most often
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(parts), pa.int32()), *(pa.array([p.tobytes() for p in np.split(x, parts)])
                                                   for x in (total, usual))], ["part", "n", "usual"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(n, np.int64) for n in table["n"].to_pylist()], axis=0)
        usual = np.sort([np.frombuffer(word, np.int64) for word in table["usual"].to_pylist()], axis=0)
        usual = usual[len(usual) // 2]  # the word that most tasks name, if there is one
        return pa.table({"part": table["part"][:1], "n": [total.tobytes()], "usual": [usual.tobytes()]})

    schema = "part int, n binary, usual binary"
    rows = docs.select(text_col).mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    held = {r.part: np.stack([np.frombuffer(x, np.int64) for x in (r.n, r.usual)]) for r in rows}
    empty = np.zeros((2, (1 << RANK_BITS) // parts), np.int64)  # four megabytes in all, whatever the corpus
    total, usual = np.concatenate([held.get(p, empty) for p in range(parts)], axis=1)
    order = np.argsort(total, kind="stable")
    places = np.arange(len(total), dtype=np.uint64) << np.uint64(64 - RANK_BITS)
    ranks = np.empty((2, len(total)), np.uint64)
    ranks[0, order], ranks[1] = places, places | usual[order].astype(np.uint64)
    return docs.sparkSession.sparkContext.broadcast(ranks)


def _squeeze(records: np.ndarray) -> bytes:
    """Records byte plane by byte plane, compressed: bytes that hardly change cost little."""
    return zstandard.compress(records.view(np.uint8).reshape(len(records), records.itemsize).T.tobytes(), 1)


def _spread(data: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(
        np.frombuffer(zstandard.decompress(data), np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _place(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of a hash; buckets are ranges, so sorted hashes have sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _spread_docs(docs: np.ndarray, buckets: int) -> np.ndarray:
    return mix(docs.astype(np.uint64)) % np.uint64(buckets)


def _pack_words(words: np.ndarray, usual: np.ndarray) -> tuple[bytes, bytes]:
    """The steps from rank to rank, and the other bits of words that are not the usual one of their rank."""
    rank = words >> np.uint64(64 - RANK_BITS)
    rare = words != usual[rank]
    code = rank.astype(np.uint32) << np.uint32(1) | rare
    return _squeeze(np.diff(code, prepend=np.uint32(0))), _squeeze(words[rare] & _REST)


def _read_words(codes: bytes, rest: bytes, usual: np.ndarray) -> np.ndarray:
    code = np.cumsum(_spread(codes, np.dtype(np.uint32)), dtype=np.uint32)
    words, rare = usual[code >> np.uint32(1)], (code & np.uint32(1)).astype(bool)
    words[rare] = words[rare] & ~_REST | _spread(rest, np.dtype(np.uint64))
    return words


def _pack(kind: int, data: np.ndarray, place: np.ndarray, words: np.ndarray | None = None,
          usual: np.ndarray | None = None) -> pa.RecordBatch:
    """Records as one row per bucket; ``words`` belong to the records in turn, ``n`` to each."""
    order = np.argsort(place, kind="stable")
    if words is not None:
        words = words[_spans(_starts(data["n"])[order], data["n"][order].astype(np.int64))]
    data, place = data[order], place[order]
    cuts = np.flatnonzero(_first_of(place)) if len(place) else np.empty(0, np.int64)
    ends = np.append(cuts[1:], len(place)) if len(place) else cuts
    lengths = np.concatenate([[0], np.cumsum(data["n"], dtype=np.int64)]) if words is not None else None
    codes, rest = [None] * len(cuts), [None] * len(cuts)
    for k, (a, b) in enumerate(zip(cuts, ends) if words is not None else ()):
        codes[k], rest[k] = _pack_words(words[lengths[a]:lengths[b]], usual)
    return pa.RecordBatch.from_arrays(
        [pa.array(place[cuts].astype(np.int32)), pa.array(np.full(len(cuts), kind, np.int32)),
         pa.array([_squeeze(data[a:b]) for a, b in zip(cuts, ends)], pa.binary()), pa.array(codes, pa.binary()),
         pa.array(rest, pa.binary())], ["bucket", "kind", "data", "words", "rest"])


def _unpack(table: pa.Table, kind: int) -> np.ndarray:
    rows = table["data"].filter(pc.equal(table["kind"], kind)).to_pylist()
    return np.concatenate([np.empty(0, _KINDS[kind]), *(_spread(row, _KINDS[kind]) for row in rows)])


def _unpack_words(table: pa.Table, kind: int, usual: np.ndarray) -> np.ndarray:
    rows = table.select(["words", "rest"]).filter(pc.equal(table["kind"], kind))
    return np.concatenate([np.empty(0, np.uint64), *(
        _read_words(codes, rest, usual) for codes, rest in zip(rows["words"].to_pylist(), rows["rest"].to_pylist()))])


def _copies(sig: np.ndarray, doc: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the earliest line of each set, and the others as removed lines."""
    order = np.lexsort((line, doc, sig))
    first = _first_of(sig[order]) if len(order) else np.empty(0, bool)
    source, later = order[np.flatnonzero(first)[np.cumsum(first) - 1]][~first], order[~first]
    return order[first], _record(GONE, doc=doc[later], line=line[later], by_doc=doc[source], by_line=line[source])


def _may_match(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Length, positional and sketch filters on pairs of entries that share a key."""
    total = x["n"] + y["n"]
    overlap = np.ceil(threshold / (1 + threshold) * total - 1e-9)
    behind = np.minimum(x["n"] - x["at"], y["n"] - y["at"]) + np.minimum(x["at"], y["at"])
    apart, half = x["sketch"] ^ y["sketch"], x["half"] ^ y["half"]
    apart = np.where(np.minimum(x["n"], y["n"]) >= WIDE, np.bitwise_count(half) + np.bitwise_count(apart ^ half),
                     np.bitwise_count(apart))
    return (np.minimum(x["n"], y["n"]) >= overlap) & (behind >= overlap) & (apart <= total - 2 * overlap)


def _distinct(marks: np.ndarray) -> np.ndarray:
    marks = marks[np.lexsort((marks["room"], marks["sketch"]))]
    return marks[_first_of(marks["sketch"], marks["room"])] if len(marks) else marks


def _shared_rooms(entries: np.ndarray, size: np.ndarray, room_size: int) -> np.ndarray:
    """Marks for groups of ``size`` entries under one key: half of ``room_size`` makes a
    block, and every two blocks have a room of their own, so all pairs meet."""
    blocks = np.maximum(-(-2 * size // room_size), 2)
    own = (mix(entries["sketch"]) % blocks.astype(np.uint64)).astype(np.int64)
    which = np.repeat(np.arange(len(entries)), blocks - 1)
    other = _spans(np.zeros(len(entries), np.int64), blocks - 1)
    other += other >= own[which]
    pair = np.minimum(own[which], other) * blocks[which] + np.maximum(own[which], other)
    return _record(MARK, sketch=entries["sketch"][which], room=mix(mix(entries["key"][which]) + pair.astype(np.uint64)))


def _near_pairs(entries: np.ndarray, size: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of entries under one key that may match, as two arrays of indexes, lower ones first.

    ``size`` holds the sizes of the groups with one key.  The last array tells which entries
    of large groups have partners beyond those listed; all such partners are marked with them.
    """
    order = np.lexsort((entries["n"], entries["key"]))  # sets of much different sizes need no look
    held, n, sketch = entries[order], entries["n"][order].astype(np.int64), entries["sketch"][order]
    group, first = np.repeat(np.arange(len(size)), size), _starts(size)
    longest = np.floor(n / threshold + 1e-6).astype(np.int64)
    last = np.searchsorted(group << 32 | n, group << 32 | longest, "right")
    most = (n + longest) * (1 - threshold) / (1 + threshold) + 1e-6  # bits that similar sets differ in
    most = np.minimum(most, 64).astype(np.uint8)
    large, listed, crowd = (size >= LARGE_GROUP)[group], np.zeros(len(n), np.int32), np.zeros(len(n), bool)
    a, low, high = np.arange(len(n)), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for shift in range(1, int(size.max(initial=1))):
        a = a[a + shift < last[a]]
        if shift % LARGE_GROUP == 0:
            a = a[~np.logical_and.reduceat(crowd, first)[group[a]]]
        if not len(a):
            break
        near = a[np.bitwise_count(sketch[a] ^ sketch[a + shift]) <= most[a]]  # rules out most pairs
        near = near[~(crowd[near] & crowd[near + shift])]
        near = near[_may_match(held[near], held[near + shift], threshold)]
        more = large[near] & (listed[near] >= LISTED)
        listed[near] += 1
        crowd[near[more]] = crowd[near[more] + shift] = True
        near = near[~more]
        low.append(np.minimum(order[near], order[near + shift]))
        high.append(np.maximum(order[near], order[near + shift]))
    marked = np.zeros(len(n), bool)
    marked[order[crowd]] = True
    low, high = np.concatenate(low), np.concatenate(high)
    listed = ~(marked[low] & marked[high])
    return low[listed], high[listed], marked


def _promising(entries: np.ndarray, threshold: float, room_size: int = ROOM) -> np.ndarray:
    """Marks for the sketches of all sets with a possible partner, with the rooms to meet it in.

    A room is named after the first entry that its members may match, so lines
    that meet over several keys are sent to one room, not to one per key.
    Pairs that no such room brings together meet in the room of their key, or, in
    large groups, in rooms for two blocks of those that are left.
    """
    order = np.argsort(entries["key"])
    first = np.append(_first_of(entries["key"][order]), True) if len(order) else np.ones(1, bool)
    entries = entries[order[~(first[:-1] & first[1:])]]  # most keys belong to one line only
    same = ("key", "sketch", "half", "n", "at")  # sets with one sketch meet at its home
    entries = entries[np.lexsort([entries[c] for c in ("doc", *reversed(same))])]
    entries = entries[_first_of(*(entries[c] for c in same))] if len(entries) else entries
    entries = entries[np.lexsort((entries["sketch"], entries["doc"], entries["key"]))]
    first = np.flatnonzero(_first_of(entries["key"])) if len(entries) else np.empty(0, np.int64)
    size = np.diff(np.append(first, len(entries)))
    a, b, crowd = _near_pairs(entries, size, threshold)
    lead = np.arange(len(entries))
    np.minimum.at(lead, b, a)
    apart = (lead[b] != a) & (lead[a] != lead[b])
    follows = np.flatnonzero(lead != np.arange(len(entries)))
    member, host = np.concatenate([follows, lead[follows]]), entries[np.tile(lead[follows], 2)]
    left = np.zeros(len(entries), bool)
    left[a[apart]] = left[b[apart]] = True
    large = np.repeat(size >= LARGE_GROUP, size)
    others, crowd = entries[left & ~large], crowd | left & large
    group = np.repeat(np.arange(len(size)), size)[crowd]
    return _distinct(np.concatenate([
        _shared_rooms(entries[crowd], np.bincount(group, minlength=len(size))[group], room_size),
        _record(MARK, sketch=entries["sketch"][member], room=mix(host["sketch"] ^ mix(host["n"].astype(np.uint64)))),
        _record(MARK, sketch=others["sketch"], room=mix(others["key"]))]))


def _meetings(sketch: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which sets go to which rooms: those that ``marks`` name, and one room for sets with equal sketches."""
    low = np.searchsorted(marks["sketch"], sketch, "left")
    count = np.searchsorted(marks["sketch"], sketch, "right") - low
    order = np.argsort(sketch)
    first = np.append(_first_of(sketch[order]), True) if len(order) else np.ones(1, bool)
    twins = order[~(first[:-1] & first[1:])]
    return (np.concatenate([np.repeat(np.arange(len(sketch)), count), twins]),
            np.concatenate([marks["room"][_spans(low, count)], mix(~sketch[twins])]))


def _similar(lines: np.ndarray, words: np.ndarray, threshold: float) -> np.ndarray:
    """Lines that are similar enough to an earlier line in the same room."""
    sketch, starts = _sketches(words, lines["n"]), _starts(lines["n"])
    words = np.unique(words, return_inverse=True)[1].astype(np.uint64)  # small numbers, equal for equal words only
    order = np.lexsort((lines["line"], lines["doc"], lines["room"]))
    lines, starts, sketch = lines[order], starts[order], sketch[order]
    source = np.full(len(lines), -1)
    fresh = np.flatnonzero(_first_of(lines["room"])) if len(lines) else np.empty(0, np.int64)
    leader = np.repeat(fresh, np.diff(np.append(fresh, len(lines))))

    def compare(later: np.ndarray, earlier: np.ndarray) -> None:
        total = lines["n"][earlier].astype(np.int64) + lines["n"][later]
        least = np.ceil(threshold / (1 + threshold) * total - 1e-9)
        near = np.flatnonzero(np.bitwise_count(sketch[earlier] ^ sketch[later]) <= total - 2 * least)
        near = near[np.minimum(lines["n"][earlier[near]], lines["n"][later[near]]) >= least[near]]
        for some in np.array_split(near, len(near) // 4096 + 1):
            both = np.concatenate([earlier[some], later[some]])
            held = words[_spans(starts[both], lines["n"][both].astype(np.int64))]
            pair = np.repeat(np.tile(np.arange(len(some), dtype=np.uint64), 2), lines["n"][both])
            held = np.sort(pair << np.uint64(32) | held)
            twice = held[1:][held[1:] == held[:-1]] >> np.uint64(32)
            match = some[np.bincount(twice.astype(np.int64), minlength=len(some)) >= least[some]]
            source[later[match]] = earlier[match]

    later = np.flatnonzero(leader != np.arange(len(lines)))
    compare(later, leader[later])  # most lines are close to the one their room is named after
    for shift in range(1, len(lines)):
        later = later[(source[later] < 0) & (later - shift > leader[later])]
        if not len(later):
            break
        compare(later, later - shift)
    gone = np.flatnonzero(source >= 0)
    by = lines[source[gone]]
    return _record(GONE, doc=lines["doc"][gone], line=lines["line"][gone], by_doc=by["doc"], by_line=by["line"])


def _number(line: str) -> Column:
    return F.col(line).bitwiseAND(F.lit((1 << 32) - 1)).cast("int")


def similar_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Lines whose word set is similar to that of an earlier line, in this or another document.

    Returns the id, ``line`` (from 0), and an earlier line like it as
    ``by_doc`` and ``by_line``.  Lines are ordered by id and place; every line
    counts as earlier, removed or not.  Lines without a word
    and rows with a null id or text take no part.  Rows that share an id are
    documents of their own, one after the other; a line that only repeats the
    line of the same id and number is not listed.

    Options: ``threshold`` (0.8) must be over 0.5; ``buckets`` sets how finely
    word sets and keys are divided; one bucket must fit into a task's memory
    (default: one per shuffle partition); ``room_size`` is about how many lines one
    task compares with each other.
    """
    found = _find(number_copies(docs, id_col, text_col), id_col, text_col, **options)
    return (found.select("doc", _number("line").alias("line"), "by_doc", _number("by_line").alias("by_line"))
            .where("doc != by_doc or line != by_line")
            .groupBy(F.col("doc").alias(id_col), "line").agg(F.min(F.struct("by_doc", "by_line")).alias("by"))
            .select(id_col, "line", "by.*"))


def _find(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8, buckets: int | None = None,
          room_size: int = ROOM) -> DataFrame:
    """``doc``, ``line``, ``by_doc`` and ``by_line`` of similar lines, with lines as in ``Lines``; some come repeatedly."""
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranks = word_ranks(docs, text_col)
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), "_copy")

    def send(held: list[Lines]) -> Iterator[pa.RecordBatch]:
        lines = Lines.joined(held)
        sig = lines.signatures()
        first, gone = _copies(sig, lines.doc, lines.line)
        lines, sig = lines.take(first), sig[first]
        sketch = _sketches(lines.words, lines.n)
        yield _pack(GONE, gone, _spread_docs(gone["doc"], buckets))
        home = np.where(_varied(lines.n, threshold), mix(sketch), sig)
        yield _pack(SET, _record(SET, sig=sig, doc=lines.doc, line=lines.line, n=lines.n), _place(home, buckets),
                    lines.words, ranks.value[1])
        of, key, at = lines.keys(threshold)
        order = np.argsort(key)
        of, key, at = of[order], key[order], at[order]
        entry = _record(ENTRY, key=key >> np.uint64(16), sketch=sketch[of],
                        half=_halves(lines.words, lines.n)[of], doc=lines.doc[of], n=lines.n[of], at=at)
        yield _pack(ENTRY, entry, _place(key, buckets))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids, copies = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for base, data, offsets in text_chunks(batch.column(1)):
                rows = slice(base, base + len(offsets) - 1)
                held.append(Lines.of_texts(data, offsets, ids[rows], copies[rows], ranks.value[0]))
                size += len(held[-1].words)
                if size > _FLUSH:
                    yield from send(held)
                    held, size = [], 0
        if held:
            yield from send(held)

    def filtered(table: pa.Table) -> pa.Table:
        marks = _promising(_unpack(table, ENTRY), threshold, room_size)
        return pa.Table.from_batches([_pack(MARK, marks, _place(mix(marks["sketch"]), buckets))])

    def with_words(table: pa.Table, marked: pa.Table) -> pa.Table:
        sets = _unpack(table, SET)
        first, copies = _copies(sets["sig"], sets["doc"], sets["line"])
        gone = np.concatenate([copies, _unpack(table, GONE)])
        lines = Lines(_unpack_words(table, SET, ranks.value[1]), sets["n"].astype(np.int64), sets["doc"], sets["line"])
        lines = lines.take(first[_varied(lines.n[first], threshold)])
        of, room = _meetings(_sketches(lines.words, lines.n), _distinct(_unpack(marked, MARK)))
        lines = lines.take(of)
        line = _record(LINE, room=room, doc=lines.doc, line=lines.line, n=lines.n)
        return pa.Table.from_batches([_pack(GONE, gone, _spread_docs(gone["doc"], buckets)),
                                      _pack(LINE, line, _place(room, buckets), lines.words, ranks.value[1])])

    def verified(table: pa.Table) -> pa.Table:
        near = _similar(_unpack(table, LINE), _unpack_words(table, LINE, ranks.value[1]), threshold)
        gone = np.concatenate([near, _unpack(table, GONE)])
        return pa.table({name: np.ascontiguousarray(gone[name]) for name in gone.dtype.names})

    # Both readers of the word sets share one shuffle of them.
    sets = texts.mapInArrow(index, _PACKED)
    marked = sets.groupBy("bucket").applyInArrow(filtered, _PACKED)
    lines = sets.groupBy("bucket").cogroup(marked.groupBy("bucket")).applyInArrow(with_words, _PACKED)
    return lines.groupBy("bucket").applyInArrow(verified, "doc long, line long, by_doc long, by_line long")


def remove_similar_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the lines that ``similar_lines`` finds; all columns and rows stay.

    A text of which no line is left is empty.
    """
    numbered = number_copies(docs, id_col, text_col)
    found = materialize(_find(numbered, id_col, text_col, **options).select("doc", "line").distinct())
    gone = (found.groupBy(F.col("doc").alias("_id"), F.shiftright("line", 32).alias("_row"))
            .agg(F.collect_set(_number("line")).alias("_gone")))
    left = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    own = (F.col(id_col) == F.col("_id")) & (F.col("_copy") == F.col("_row"))
    return numbered.join(gone, own, "left").withColumn(text_col, text).select(docs.columns)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all documents that nearly repeat an earlier line, each with such a line."""
    return similar_lines(read_table(spark, data_dir, "documents"))
