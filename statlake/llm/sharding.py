"""Spread records over shards through a fixed number of virtual slots.

Method: a record's key decides its slot, and a small versioned map decides
each slot's shard.  Bytes are summed per slot; the heaviest slots go first,
each to the shard that is lightest so far.  When shards are added or loads
change, a new version of the map moves only as many slots as needed, so most
records stay where they are.

The map has one row per slot and version; its size depends on ``n_slots``,
not on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.session import materialize, new_work_dir
from statlake.sources.tables import read_table

SLOTS = 8192


def slot_of(*key: str | Column, n_slots: int = SLOTS) -> Column:
    """The virtual slot of a record; null key fields count as values."""
    return F.pmod(F.xxhash64(*key), F.lit(n_slots)).cast("int")


def slot_loads(records: DataFrame, slot: str = "virtual_slot", size: str = "size") -> DataFrame:
    """``slot``, ``bytes`` and ``rows`` of every slot that holds records; a null size counts 0."""
    return records.groupBy(F.col(slot).alias("slot")).agg(
        F.coalesce(F.sum(size), F.lit(0)).alias("bytes"), F.count(F.lit(1)).alias("rows"))


def edit_map(loads: DataFrame, n_shards: int, current: DataFrame | None = None, *,
             n_slots: int = SLOTS, slack: float = 0.01) -> DataFrame:
    """The next version of the slot map: ``version``, ``slot``, ``shard``.

    Without a ``current`` map every slot is placed anew (version 1).  With
    one, a shard keeps its slots, in slot order, up to an equal share of all
    bytes plus ``slack``; the rest, and slots of shards that no longer exist,
    go heaviest first to the lightest shard.  Slots without records are
    placed too, so later records find a shard; each slot weighs one byte more
    than its records, which spreads the empty ones.
    """
    spark = loads.sparkSession
    slots = (spark.range(n_slots).select(F.col("id").cast("int").alias("slot"))
             .join(loads.select("slot", "bytes"), "slot", "left")
             .select("slot", (F.coalesce("bytes", F.lit(0)) + 1).alias("bytes")))
    if current is None:
        placed = slots.withColumns({"kept": F.lit(None).cast("int"), "version": F.lit(0)})
    else:
        share = slots.agg(F.sum("bytes") / n_shards * (1 + slack)).scalar()
        running = F.sum("bytes").over(Window.partitionBy("shard").orderBy("slot"))
        stays = (F.col("shard") < n_shards) & (running <= share)
        placed = (slots.join(current.select("slot", "shard", "version"), "slot", "left")
                  .select("slot", "bytes", F.when(stays, F.col("shard")).alias("kept"), "version"))
    kept_load = F.array(*[F.coalesce(F.sum(F.when(F.col("kept") == s, F.col("bytes"))), F.lit(0)).cast("long")
                          for s in range(n_shards)])
    moving = F.sort_array(F.collect_list(F.when(F.col("kept").isNull(), F.struct("bytes", "slot"))), asc=False)
    # Fold over at most n_slots entries: each goes to the first of the lightest shards.
    start = F.struct(F.col("loads"), F.array().cast("array<int>").alias("shards"))

    def place(state: Column, item: Column) -> Column:
        target = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int")
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i + 1 == target, load + item["bytes"])
                        .otherwise(load)).alias("loads"),
            F.concat(state["shards"], F.array(target - 1)).alias("shards"))

    moved = (placed.agg(kept_load.alias("loads"), moving.alias("moving"))
             .select("moving", F.aggregate("moving", start, place, lambda s: s["shards"]).alias("shards"))
             .select(F.explode(F.arrays_zip(F.col("moving.slot").alias("slot"), F.col("shards").alias("shard"))))
             .select("col.slot", "col.shard"))
    version = placed.agg(F.max("version") + 1).scalar()
    stayed = placed.where(F.col("kept").isNotNull()).select("slot", F.col("kept").alias("shard"))
    return stayed.unionByName(moved).select(version.alias("version"), "slot", "shard")


def save_map(slot_map: DataFrame, path: str) -> DataFrame:
    """Add a version to the map stored at ``path``; earlier versions stay readable."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(path)
    return load_map(slot_map.sparkSession, path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The given version of a stored map, or the latest."""
    stored = spark.read.parquet(path)
    wanted = F.lit(version) if version is not None else stored.agg(F.max("version")).scalar()
    return stored.where(F.col("version") == wanted)


def place(records: DataFrame, slot_map: DataFrame, slot: str = "virtual_slot") -> DataFrame:
    """Add ``shard`` to records that carry their slot."""
    # one small row per slot: bounded by the number of slots
    mapping = F.broadcast(slot_map.select(F.col("slot").alias("_slot"), "shard"))
    return records.join(mapping, F.col(slot) == F.col("_slot")).drop("_slot")


def number_within_shard(records: DataFrame, order: list[str], slot: str = "virtual_slot") -> DataFrame:
    """Add ``slot``: the record's gapless place in its shard, counted from 0.

    Slots of a shard follow each other, so rows are ranked inside one slot
    (a small, even part of the data) and shifted by the rows of the slots before.
    """
    counts = records.groupBy("shard", F.col(slot).alias("_slot")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("shard").orderBy("_slot")) - F.col("_rows")
    starts = F.broadcast(counts.select("_slot", before.alias("_before")))
    rank = F.row_number().over(Window.partitionBy(slot).orderBy(*order)) - 1
    return (records.withColumn("_rank", rank).join(starts, F.col(slot) == F.col("_slot"))
            .withColumn("slot", F.col("_before") + F.col("_rank")).drop("_slot", "_before", "_rank"))


def write_shards(records: DataFrame, path: str, slot: str = "virtual_slot") -> None:
    """Write one folder per shard, each from many tasks."""
    records.repartition("shard", slot).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards 0 to 15 of all documents, nearly equal in bytes.

    ``size`` is the text's UTF-8 bytes plus one; a null text has none.  Null or
    repeated ids and texts are placed like any others.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    records = materialize(read_table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32"), slot_of("doc_id").alias("virtual_slot")))
    slot_map = save_map(edit_map(slot_loads(records), 16), new_work_dir(spark, "slot-map"))
    numbered = number_within_shard(place(records, slot_map), ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
