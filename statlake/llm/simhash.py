"""Groups of documents whose SimHash fingerprints differ in a few bits.

Method: the generalised pigeonhole principle.  The 64 bits are cut into
parts that hold correlated bits together.  If two fingerprints differ in at
most ``distance`` bits and the parts' thresholds sum up to
``distance - parts + 1``, then in some part they differ in no more bits than
its threshold (-1 leaves a part out).  Dynamic programming chooses the
thresholds that promise the fewest candidates and probes, from statistics of
all fingerprints.  Candidates that meet in a part are checked on all bits.

Equal fingerprints are one node from the start, and a group of candidates
only leaves the links that hold it together, so large groups of copies stay
linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.llm.components import connected_components
from statlake.llm.rows import number_copies
from statlake.session import materialize
from statlake.sources.tables import read_table

BITS = 64
#: Candidate groups from this size are searched by shared neighbours instead of pair by pair.
LARGE_GROUP = 256


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the XXH64 values of all ``shingle``-word runs; a bit is set if
    it is set in over half of them.  A-Z count as a-z.  A shorter text is one
    run; a text without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[size - 1:].tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The id and ``fingerprint`` (as a signed long) of every row."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("fingerprint", T.LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], schema.names)

    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(compute, schema)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += bits.T @ bits
            yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([float(len(bits))])], ["pair", "n"])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["pair", "n"])

    rows = prints.select("fingerprint").mapInArrow(count, "pair long, n double").groupBy("pair").agg(F.sum("n"))
    sums = dict(rows.collect())  # one number per pair of bits
    return int(sums.get(-1, 0)), np.array([sums.get(k, 0.0) for k in range(BITS * BITS)]).reshape(BITS, BITS)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds, for ``n`` fingerprints.

    Bits are lined up so that each follows the one it correlates with most,
    then cut into parts of nearly equal width.  The chance that two
    fingerprints differ in at most t bits of a part follows from the joint
    frequencies of neighbouring bits.
    """
    p = both / max(n, 1)
    ones = np.diag(p)
    spread = np.sqrt(np.maximum(np.outer(ones * (1 - ones), ones * (1 - ones)), 1e-12))
    strength = np.abs(p - np.outer(ones, ones)) / spread
    order, left = [0], set(range(1, BITS))
    while left:
        order.append(max(left, key=lambda b: (strength[order[-1], b], -b)))
        left.remove(order[-1])

    def within(bits: list[int]) -> np.ndarray:
        """Chance of at most 0, 1, .. ``distance`` differences in ``bits``."""
        x = ones[bits[0]]
        state = np.zeros((distance + 2, 2))  # differences so far; whether the last bit differs
        state[0, 0], state[1, 1] = x * x + (1 - x) ** 2, 2 * x * (1 - x)
        for a, b in zip(bits, bits[1:]):
            p11, p10, p01 = p[a, b], ones[a] - p[a, b], ones[b] - p[a, b]
            p00 = 1 - p11 - p10 - p01
            joint = np.array([[p11**2 + p10**2 + p01**2 + p00**2, 2 * (p00 * p01 + p10 * p11)],
                              [2 * (p00 * p10 + p01 * p11), 2 * (p00 * p11 + p01 * p10)]])
            step = joint / np.maximum(joint.sum(1, keepdims=True), 1e-12)
            moved = np.zeros_like(state)
            moved[:, 0] = state @ step[:, 0]
            moved[1:, 1] = (state @ step[:, 1])[:-1]
            state = moved
        return np.cumsum(state.sum(1))[:distance + 1]

    best = None
    for parts in range(1, distance + 3):
        cuts = [list(map(int, c)) for c in np.array_split(order, parts)]
        table = {0: (0.0, [])}  # sum of thresholds so far -> least cost, thresholds
        for bits in cuts:
            chance, fresh = within(bits), {}
            for total, (cost, chosen) in table.items():
                for t in range(-1, distance + 1):
                    probes = sum(comb(len(bits), k) for k in range(t + 1))
                    more = cost + (n * probes + n * n / 2 * chance[t] * probes if t >= 0 else 0)
                    if total + t not in fresh or more < fresh[total + t][0]:
                        fresh[total + t] = more, [*chosen, t]
            table = fresh
        cost, thresholds = table[distance - parts + 1]
        if best is None or cost < best[0]:
            best = cost, list(zip(cuts, thresholds))
    return [(bits, t) for bits, t in best[1] if t >= 0]


def _masks(bits: list[int], most: int) -> list[int]:
    return [sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(bits, k)]


def _meet(prints: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """One row per fingerprint, part and probed value of that part."""
    signed = lambda v: v - (1 << BITS) if v >= 1 << BITS - 1 else v
    probes = [F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(signed(sum(1 << b for b in bits))))
                       .bitwiseXOR(F.lit(signed(mask))).alias("value"))
              for k, (bits, t) in enumerate(parts) for mask in _masks(bits, t)]
    return prints.select("fingerprint", F.explode(F.array(*probes)).alias("key")).select("key.*", "fingerprint")


def close_links(values: np.ndarray, group: np.ndarray, distance: int) -> np.ndarray:
    """Links (pairs of values) that connect all values of one group within ``distance`` bits.

    ``values`` are distinct inside a group and sorted by group.
    """
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(starts, len(group)))
    links = [np.empty((0, 2), np.int64)]
    for a, n in zip(starts[sizes >= LARGE_GROUP].tolist(), sizes[sizes >= LARGE_GROUP].tolist()):
        links.append(_links_by_neighbours(values[a:a + n], distance))
    small = np.repeat(sizes < LARGE_GROUP, sizes)
    values, group = values[small], group[small]
    for shift in range(1, LARGE_GROUP):
        same = np.flatnonzero(group[shift:] == group[:-shift])
        if not len(same):
            break
        a, b = values[same], values[same + shift]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= distance
        links.append(np.stack([a[near], b[near]], 1))
    return np.concatenate(links)


def _links_by_neighbours(values: np.ndarray, distance: int) -> np.ndarray:
    """Links of one large group in time linear in its size.

    Two values within ``distance`` bits have a value between them that is
    half of ``distance`` away from one and the rest from the other.  All
    values near such a middle are linked to the first that is nearest.
    """
    inner = distance // 2
    middles, owners, outer = [], [], []
    for mask in _masks(list(range(BITS)), distance - inner):
        middles.append(values ^ np.uint64(mask).view(np.int64))
        owners.append(values)
        outer.append(np.full(len(values), mask.bit_count() > inner))
    middles, owners, outer = map(np.concatenate, (middles, owners, outer))
    order = np.lexsort((outer, middles))
    middles, owners, outer = middles[order], owners[order], outer[order]
    starts = np.concatenate([[True], middles[1:] != middles[:-1]])
    first = np.flatnonzero(starts)[np.cumsum(starts) - 1]
    linked = ~starts & ~outer[first]
    return np.unique(np.stack([owners[linked], owners[first[linked]]], 1), axis=0)


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Rows link if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links reach, null only if all ids
    of the group are null.  Texts without words share fingerprint 0.  Repeated
    rows stay; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, id_col=id_col, text_col=text_col, shingle=shingle))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    parts = plan_parts(*bit_statistics(nodes), distance)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for batch in (*batches, None):
            if batch is not None:
                fresh = np.stack([c.to_numpy() for c in batch.columns], 1).astype(np.int64)
                held = np.concatenate([held, fresh])
                if not len(fresh) or (held[0, :2] == held[-1, :2]).all():
                    continue
            new = np.any(held[1:, :2] != held[:-1, :2], axis=1)
            group = np.concatenate([[0], np.cumsum(new)]) if len(held) else np.empty(0, np.int64)
            done = len(held) if batch is None else int(np.searchsorted(group, group[-1]))
            if done:
                links = close_links(held[:done, 2], group[:done], distance)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])
            held = held[done:]

    links = (_meet(nodes, parts).repartition("part", "value").sortWithinPartitions("part", "value")
             .mapInArrow(verify, "a long, b long"))
    roots = connected_components(links)
    rooted = (nodes.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with only the smallest id of each group of near-duplicates.

    Rows that share an id are documents of their own, ordered by a hash of their
    texts.  Rows without an id cannot be told apart and all stay.
    """
    numbered = number_copies(docs, id_col, options.get("text_col", "text"))
    key = F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.col("_copy").alias("copy")))
    numbered = numbered.withColumn("_key", key).drop("_copy")
    found = near_duplicates(numbered, id_col="_key", **options)
    later = found.where(F.col("_key") > F.col("component_id")).select(F.col("_key").alias("_later"))
    return numbered.join(later, F.col("_key") == F.col("_later"), "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
