"""Streaming jobs run to completion over a table folder.

Each call takes a fresh folder under the session's checkpoint root, runs
the stream with ``availableNow`` until the source is drained and returns
the maintained table.  A long-running deployment calls ``start`` of the
stream module with a fixed state folder and checkpoint instead, so a
restart resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from statlake.session import new_work_dir
from statlake.sources import read_table
from statlake.sources.tables import table_path
from statlake.streaming import community_files, deals


def _source(spark: SparkSession, data_dir: str, name: str) -> dict:
    """Where to stream a table from: its folder of part files, or, as a stream
    reads folders only, the parent of a single file with a filter on its name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return {"source_dir": table_path(data_dir, name)}
    return {"source_dir": data_dir, "file_glob": f"{name}.parquet"}


def _run_deals(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> str:
    work = new_work_dir(spark, "deal-stream")
    root = os.path.join(work, "state")
    query = deals.start(spark, root=root, checkpoint=os.path.join(work, "checkpoint"),
                        **_source(spark, data_dir, "commission_deals"))
    query.awaitTermination()
    deals.fold(spark, root, tables)
    return root


def deal_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded version of every deal, maintained from the feed stream."""
    return deals.deals_table(spark, _run_deals(spark, data_dir, deals.DEALS), deals.DEALS)


def deal_stream_rep_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission share per rep and year, corrections retracted, from the stream."""
    return deals.rep_year_totals(spark, _run_deals(spark, data_dir, deals.REP_TOTALS), deals.REP_TOTALS)


def deal_daily_commission_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily on-time deals and commission, with late rows set aside."""
    return deals.daily_totals(spark, _run_deals(spark, data_dir, deals.DAY_TOTALS), deals.DAY_TOTALS)


def community_csv_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities upserted with the delivered CSV files, read as a stream."""
    work = new_work_dir(spark, "community-csv-stream")
    root = os.path.join(work, "state")
    query = community_files.start(spark, root=root, checkpoint=os.path.join(work, "checkpoint"),
                                  **_source(spark, data_dir, "community_csv"))
    query.awaitTermination()
    return community_files.merged_communities(
        spark, read_table(spark, data_dir, "communities"), root)
