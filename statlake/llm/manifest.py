"""A Merkle manifest that proves which rows a dataset holds.

Every row becomes a leaf, the SHA-256 digest of its values.  The leaves of a
group, in order, are hashed in runs of 16 until one digest is left; the groups'
digests are hashed in the same way into the root.  Whoever knows the root can
check a single row from the digests beside its way up.

Method: concatenated-level strings.  An aligned block of 4,096 digests keeps
each of its levels as one string of hex digits.  Fixed-width substrings of a
level are hashed into the level above; what flanks a digest in its run is its
segment of the proof.  The digests that blocks end in form blocks again, so a
tree of any size takes a few rounds, and no group is ever in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators.cumulative import number_in_order
from statlake.session import materialize
from statlake.sources.tables import read_table

RUN = 16
LEVELS = 3
BLOCK = RUN ** LEVELS
DIGITS = 64


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The leaf of a row: each value with its length in bytes, so no two rows are written alike."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its way up."""
    return F.aggregate(path, leaf, lambda node, beside: digest(F.concat(beside["left"], node, beside["right"])))


def proof_text(path: Column) -> Column:
    """All digests beside the way up, joined from the leaf to the root."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _cut(level: Column, first: Column, count: int = RUN) -> Column:
    return F.substring(level, (first * DIGITS + 1).cast("int"), F.lit(count * DIGITS))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (RUN * DIGITS)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda run: digest(_cut(level, run * RUN))), "")


def _beside(run: Column, place: Column) -> Column:
    """What flanks the digest at ``place`` of a run."""
    return F.struct(_cut(run, F.lit(0)).substr(F.lit(1), place * DIGITS).alias("left"), _cut(run, place + 1).alias("right"))


def _climb(nodes: DataFrame, sizes: DataFrame, most: int, keep: list[str]) -> DataFrame:
    """``tree``, ``at``, ``keep``, ``node``, its ``path`` up and the ``top`` of its tree for all nodes.

    ``nodes`` has ``tree``, ``at`` (place in the tree) and ``node``; ``sizes``
    the number ``n`` of nodes of each tree, at most ``most``.
    """
    members = F.sort_array(F.collect_list(F.struct("at", "node", *keep)))
    blocks = (nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(members.alias("members"))
              .join(sizes, F.col("tree").eqNullSafe(F.col("of_tree"))).drop("of_tree")
              .withColumn("level0", F.array_join("members.node", "")))
    for k in range(1, LEVELS + 1):  # a tree of one block ends where one digest is left
        below = F.col(f"level{k - 1}")
        blocks = blocks.withColumn(f"level{k}", F.when(F.col("n") > RUN ** (k - 1), _parents(below)).otherwise(below))
    blocks = materialize(blocks.withColumnRenamed(f"level{LEVELS}", "top"))
    if most > BLOCK:
        tops = blocks.select("tree", F.col("block").alias("at"), F.col("top").alias("node"))
        above = _climb(tops, sizes.withColumn("n", F.ceil(F.col("n") / BLOCK)), -(-most // BLOCK), [])
        above = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_block"), F.col("path").alias("above"),
                             F.col("top").alias("_top"))
        blocks = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))
                             ).drop("top").withColumnRenamed("_top", "top")
    else:
        blocks = blocks.withColumn("above", F.array().cast("array<struct<left:string,right:string>>"))

    def run(number: Column) -> Column:
        """One run of leaves with its digests and the part of the path that they share."""
        shared, place = [], number
        for k in range(1, LEVELS):
            run_above = _cut(F.col(f"level{k}"), F.floor(place / RUN) * RUN)
            shared.append(F.when(F.col("n") > RUN ** k, _beside(run_above, F.pmod(place, F.lit(RUN)))))
            place = F.floor(place / RUN)
        return F.struct(_cut(F.col("level0"), number * RUN).alias("run"), F.array_compact(F.array(*shared)).alias("shared"),
                        F.slice("members", number * RUN + 1, RUN).alias("members"))

    def member(one: Column, place: Column) -> Column:
        own = F.when(F.col("n") > 1, F.array(_beside(F.col("run"), place)))
        path = F.concat(F.coalesce(own, F.array()), F.col("shared"), F.col("above"))
        return F.struct(*[one[c].alias(c) for c in ("at", "node", *keep)], path.alias("path"))

    numbers = F.sequence(F.lit(0), F.ceil(F.size("members") / RUN).cast("int") - 1)
    return (blocks.select("tree", "n", "top", "above", F.inline(F.transform(numbers, run)))
            .select("tree", "top", F.inline(F.transform("members", member))))


def build_manifest(rows: DataFrame, *, leaf_col: str = "leaf", group_col: str = "source", order_col: str = "doc_id",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``rows``: group, order and ``keep`` columns, ``leaf``, the digest
    ``subroot`` of its group, the ``root`` of all, and ``path``, the digests beside its way up.

    ``path`` lists, from the leaf to the root, what stands ``left`` and ``right``
    of the way in each run.  Leaves ascend by ``order_col`` (null first; rows with
    equal values by leaf, repeated rows are leaves of their own), groups by
    ``group_col`` (null first, a group like any other).  An empty table has no
    leaves and no root.  Columns not named are ignored.
    """
    kept = [F.col(c).alias(f"keep{k}") for k, c in enumerate(keep)]
    names = [f"keep{k}" for k in range(len(keep))]
    leaves = materialize(rows.select(F.col(group_col).alias("tree"), F.col(order_col).alias("key"),
                                     F.col(leaf_col).alias("node"), *kept))
    placed = number_in_order(leaves, [F.col("tree"), F.col("key"), F.col("node")], "at", ["tree"])
    sizes = materialize(leaves.groupBy(F.col("tree").alias("of_tree")).agg(F.count(F.lit(1)).alias("n")))
    most, trees = sizes.agg(F.coalesce(F.max("n"), F.lit(0)), F.count(F.lit(1))).first()
    found = _climb(placed, sizes, most, ["key", *names])
    tops = number_in_order(found.where("at = 0").select(F.col("tree").alias("group"), F.col("top").alias("node")),
                           [F.col("group")], "at").withColumn("tree", F.lit(0))
    whole = rows.sparkSession.range(1).select(F.lit(0).alias("of_tree"), F.lit(trees).cast("long").alias("n"))
    roots = _climb(tops, whole, trees, ["group"]).select(
        "group", F.col("path").alias("beyond"), F.col("top").alias("root"))
    return found.join(roots, F.col("tree").eqNullSafe(F.col("group"))).select(
        F.col("tree").alias(group_col), F.col("key").alias(order_col),
        *[F.col(n).alias(c) for n, c in zip(names, keep)], F.col("node").alias("leaf"), F.col("top").alias("subroot"),
        "root", F.concat("path", "beyond").alias("path"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, proof and root of every document, with a check that must notice altered texts.

    A fifth of the documents is checked with a text in lower case: the root that
    follows from such a leaf differs wherever the text held a capital letter.
    """
    docs = read_table(spark, data_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select("doc_id", "source", row_digest(*values, F.col("text")).alias("leaf"),
                         F.when(altered, row_digest(*values, F.translate("text", capitals, capitals.lower()))).alias("shown"))
    found = build_manifest(leaves, keep=("shown",))
    return (found.withColumn("folded_root", fold(F.coalesce("shown", "leaf"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", digest(proof_text(F.col("path"))).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
