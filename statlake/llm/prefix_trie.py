"""The tree of shared conversation openings, to see what prompt caching would save.

A node stands for a distinct sequence of first turns; its members are the
conversations that start with it.

Method: splitter and skeleton.  Every conversation becomes a path of node
names, and Spark cuts the sorted paths into ranges.  The nodes that lie on
both sides of a cut form a small skeleton, which is sent to all tasks.  Each
range finishes all other nodes on its own in one walk over its paths; for
skeleton nodes it reports what it saw of them, and these reports are added up.
So an opening that a third of all conversations share is split like any other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.session import materialize

#: A step of a path: 16 bytes that name the node, then the bytes of its last text as a number of 8 bytes.
NAME, STEP = 16, 24
ROOT = b""
_PIECE = 1 << 16
_WALKED = ("kind int, node binary, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, "
           "n_leaves long, saved_tokens long, ends string, shard int, piece long")
DONE, BELOW_SKELETON, SEEN, ENDS = range(4)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, one step per turn; equal openings have equal steps."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    name = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    steps = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", name.alias("name"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id is not null").distinct()
        steps = steps.unionByName(ids.withColumn("turn", F.lit(None).cast(steps.schema["turn"].dataType)))
    # Only digests are gathered, never texts; lists leave nulls out.
    steps = steps.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for names, sizes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                node, path = ROOT, bytearray()
                for name, size in zip(names, sizes):
                    node = hashlib.blake2b(node + name.encode(), digest_size=NAME).digest()
                    path += node + size.to_bytes(STEP - NAME, "big")
                paths.append(bytes(path))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary())], ["conv_id", "path"])

    return steps.select("conv_id", "turns.name", "turns.size").mapInArrow(chain, "conv_id long, path binary")


def _skeleton(shards: DataFrame) -> dict[bytes, tuple[bytes, int, int]]:
    """Parent, depth and text size of every node that lies in more than one shard, and of the root.

    At most one path per cut, so the size follows from the number of partitions,
    not of conversations.
    """
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = batch.column(0)[0].as_py() if first is None else first
                last = batch.column(0)[-1].as_py()
        if first is not None:
            yield pa.RecordBatch.from_pydict({"shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "first": [first], "last": [last]})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, before in zip(*(c.to_pylist() for c in batch.columns)):
                common = len(os.path.commonprefix([first, before or b""])) // STEP * STEP
                steps = [first[k:k + STEP] for k in range(0, common, STEP)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s[:NAME] for s in steps], pa.binary()),
                     pa.array([ROOT, *(s[:NAME] for s in steps)][:len(steps)], pa.binary()),
                     pa.array(range(1, len(steps) + 1), pa.int64()),
                     pa.array([int.from_bytes(s[NAME:], "big") for s in steps], pa.int64())],
                    ["node", "parent", "depth", "size"])

    cuts = shards.select("path").mapInArrow(ends, "shard int, first binary, last binary")
    cuts = cuts.select("first", F.lag("last").over(Window.orderBy("shard")).alias("before"))  # one row per shard
    nodes = cuts.mapInArrow(shared, "node binary, parent binary, depth long, size long").distinct().collect()
    return {ROOT: (ROOT, 0, 0), **{bytes(r.node): (bytes(r.parent), r.depth, r.size) for r in nodes}}


@dataclass
class _Node:
    """An opening whose members are being read."""

    name: bytes
    size: int
    low: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: hashlib._Hash | None = None
    text: list[str] = field(default_factory=list)
    children: list[tuple] = field(default_factory=list)


def _walk(shards: DataFrame, skeleton: dict) -> DataFrame:
    """Finished nodes, and for skeleton nodes what each shard saw of them."""
    known = shards.sparkSession.sparkContext.broadcast(set(skeleton))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, names = TaskContext.get().partitionId(), known.value
        schema = pa.schema([("kind", pa.int32()), ("node", pa.binary()), *((c, pa.int64()) for c in (
            "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")),
            ("ends", pa.string()), ("shard", pa.int32()), ("piece", pa.int64())])
        open_nodes, before, out, pieces = [_Node(ROOT, 0)], b"", [], 0

        def send_ends(node: _Node) -> None:
            nonlocal pieces
            if node.text:
                out.append((ENDS, node.name, *[None] * 7, ",".join(node.text), shard, pieces))
                node.text, pieces = [], pieces + 1

        def close() -> None:
            node = open_nodes.pop()
            parent = open_nodes[-1] if open_nodes else None
            if parent:
                parent.n_convs += node.n_convs
                parent.low = node.low if parent.low is None else min(parent.low, node.low)
            depth = len(open_nodes)
            if node.name in names:
                send_ends(node)
                out.append((SEEN, node.name, node.low, None, depth, node.n_convs, node.n_children, node.n_leaves,
                            node.saved, None, shard, None))
                return
            out.extend((DONE, None, c[0], node.low, *c[1:], None, None) for c in node.children)
            saved, leaves = node.saved + (node.n_convs - 1) * node.size, node.n_leaves or 1
            own = (node.low, depth, node.n_convs, node.n_children, leaves, saved,
                   node.ends.hexdigest() if node.ends else _NO_ENDS)
            parent.n_children += 1
            parent.n_leaves += leaves
            parent.saved += saved
            if parent.name in names:  # its smallest member may be in another shard
                out.append((BELOW_SKELETON, parent.name, own[0], None, *own[1:], None, None))
            else:
                parent.children.append(own)

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            out.clear()
            return batch

        for batch in batches:
            for conv_id, path in zip(*(c.to_pylist() for c in batch.columns)):
                common = len(path) if path == before else len(os.path.commonprefix([path, before])) // STEP * STEP
                while len(open_nodes) > common // STEP + 1:
                    close()
                open_nodes.extend(_Node(path[k:k + NAME], int.from_bytes(path[k + NAME:k + STEP], "big"))
                                  for k in range(common, len(path), STEP))
                node, before = open_nodes[-1], path
                node.low = conv_id if node.low is None else min(node.low, conv_id)
                node.n_convs += 1
                if node.name in names:
                    node.text.append(str(conv_id))
                    if len(node.text) > _PIECE // 8:
                        send_ends(node)
                elif node.ends is None:
                    node.ends = hashlib.sha256(str(conv_id).encode())
                else:
                    node.ends.update(f",{conv_id}".encode())
                if len(out) > _PIECE // 8:
                    yield rows()
        if open_nodes[0].low is not None or before or len(open_nodes) > 1:
            while open_nodes:
                close()
            yield rows()

    return shards.select("conv_id", "path").mapInArrow(walk, _WALKED)


def _hash_ends(walked: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each skeleton node, read piece by piece in order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        result = lambda: pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])],
                                                    ["node", "ends_sha256"])
        for batch in batches:
            for node, text in zip(*(c.to_pylist() for c in batch.columns)):
                if node != current:
                    if state:
                        yield result()
                    current, state = node, hashlib.sha256(text.encode())
                else:
                    state.update(f",{text}".encode())
        if state:
            yield result()

    pieces = walked.where(F.col("kind") == ENDS).repartition("node").sortWithinPartitions("node", "shard", "piece")
    return pieces.select("node", "ends").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), the empty one included.

    An opening is known by its ``depth`` and ``conv_id``, its smallest member.
    ``parent_conv_id`` is that of the opening one turn shorter (null at the root),
    ``n_convs`` counts members, ``n_children`` the openings one turn longer and
    ``n_leaves`` those in its subtree that go no further.  ``saved_tokens`` sums
    up, over its subtree, the bytes of text that need not be read again if every
    opening is read once.  ``ends_sha256`` covers the ids of the conversations that
    end there, ascending and joined by commas.

    ``conversations`` may name ids without a turn; they end at the root.  Ids are
    whole numbers; turns without one are left out.  A null role or text is empty.
    Turns go by number, null first; turns that share one are ordered by a hash of
    role and text, and repeated rows are repeated turns.  Without conversations
    there is no row.  Other columns are ignored.  The turns of one conversation
    are held together as digests of 64 bytes.
    """
    spark = turns.sparkSession
    order = [F.col("path"), F.col("conv_id")]
    shards = materialize(conversation_paths(turns, conversations).repartitionByRange(*order).sortWithinPartitions(*order))
    skeleton = _skeleton(shards)
    walked = materialize(_walk(shards, skeleton))
    seen = {bytes(r.node): r for r in walked.where(F.col("kind") == SEEN).groupBy("node").agg(
        F.min("conv_id").alias("low"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ).collect()}  # one row per skeleton node
    totals = {name: [r.n_children, r.n_leaves, r.saved_tokens] for name, r in seen.items()}
    for name in sorted(seen, key=lambda n: -skeleton[n][1]):
        parent, depth, size = skeleton[name]
        own = totals[name]
        own[1] = own[1] or 1
        own[2] += (seen[name].n_convs - 1) * size
        if depth:
            above = totals[parent]
            above[0], above[1], above[2] = above[0] + 1, above[1] + own[1], above[2] + own[2]
    rows = [(name, r.low, skeleton[name][1], seen[skeleton[name][0]].low if name else None, r.n_convs, *totals[name])
            for name, r in seen.items()]
    shared = spark.createDataFrame(rows, "node binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
                                         "n_children long, n_leaves long, saved_tokens long")
    lows = F.broadcast(shared.select("node", F.col("conv_id").alias("low")))
    plain = walked.withColumn("ends_sha256", F.col("ends"))
    below = plain.where(F.col("kind") == BELOW_SKELETON).join(lows, "node").withColumn("parent_conv_id", F.col("low"))
    shared = shared.join(_hash_ends(walked), "node", "left").fillna({"ends_sha256": _NO_ENDS})
    return plain.where(F.col("kind") == DONE).select(RESULT).unionByName(below.select(RESULT)).unionByName(shared.select(RESULT))
