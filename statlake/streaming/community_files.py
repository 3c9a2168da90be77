"""Delivered community CSV files as a stream.

A file's lines may arrive in any number of batches and in any order.  Each
micro-batch parses the lines whose header is known, from this batch or from
the ``headers`` log.  Lines that arrive before their header wait in the
``pending`` log; the batch that brings the header takes them up.  Valid
records, quarantine and processed files go to batch-addressed folders.  The
merged communities table is the base table upserted with every valid record:
the greatest (file_name, line_no) wins per id, so the result does not depend
on the order in which lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.plans.community import COMMUNITY_SCHEMA
from statlake.sources.delimited import parse_with_headers, upsert_latest
from statlake.streaming import state

LINES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                             T.StructField("line_no", T.IntegerType()),
                             T.StructField("line", T.StringType())])
RECORD_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                              T.StructField("line_no", T.IntegerType())]
                             + list(COMMUNITY_SCHEMA.fields))


def apply_batch(root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select("file_name", "line_no", "line").persist()
        headers = lines.where(F.col("line_no") == 1)
        earlier = state.read_log(spark, root, "headers", LINES_SCHEMA, before_batch=batch_id) \
                       .drop(state.BATCH_COL) \
                       .join(lines.select("file_name").distinct(), "file_name", "left_semi") \
                       .join(headers.select("file_name"), "file_name", "left_anti")
        known = headers.unionByName(earlier).select("file_name").distinct()
        waiting = state.read_log(spark, root, "pending", LINES_SCHEMA, before_batch=batch_id) \
                       .drop(state.BATCH_COL).join(headers.select("file_name"), "file_name", "left_semi")
        ready = lines.join(known, "file_name", "left_semi").unionByName(earlier).unionByName(waiting)
        records, quarantine = parse_with_headers(ready, COMMUNITY_SCHEMA, key="community_id")
        state.write_batch(lines.join(known, "file_name", "left_anti"), root, "pending", batch_id)
        state.write_batch(headers, root, "headers", batch_id)
        state.write_batch(records, root, "records", batch_id)
        state.write_batch(quarantine, root, "quarantine", batch_id)
        state.write_batch(lines.groupBy("file_name").agg(F.count("*").alias("lines")),
                          root, "files", batch_id)
        lines.unpersist()
    return apply


def start(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True,
          file_glob: str = "*.parquet"):
    """Start the file stream; each source file should hold whole CSV files."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_dir).writeStream \
                   .foreachBatch(apply_batch(root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def merged_communities(spark: SparkSession, base: DataFrame, root: str) -> DataFrame:
    records = state.read_log(spark, root, "records", RECORD_SCHEMA).drop(state.BATCH_COL)
    return upsert_latest(base, records, "community_id")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bad lines with their reason, and those that still wait for their file's header."""
    schema = T.StructType([T.StructField("file_name", T.StringType()),
                           T.StructField("line_no", T.IntegerType()),
                           T.StructField("reason", T.StringType()),
                           T.StructField("line", T.StringType())])
    headers = state.read_log(spark, root, "headers", LINES_SCHEMA).select("file_name")
    waiting = state.read_log(spark, root, "pending", LINES_SCHEMA).join(headers, "file_name", "left_anti")
    return state.read_log(spark, root, "quarantine", schema).drop(state.BATCH_COL).unionByName(
        waiting.select("file_name", "line_no", F.lit("file has no header").alias("reason"), "line"))


def write_merged(spark: SparkSession, base: DataFrame, root: str, out_path: str) -> str:
    """Write the merged communities table as one Parquet table."""
    merged_communities(spark, base, root).write.parquet(out_path)
    return out_path
