"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before has written and returns
what it keeps; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statlake.llm.decontaminate import remove_leaks
from statlake.llm.line_dedup import remove_similar_lines
from statlake.llm.packing import pack
from statlake.llm.quality_rules import judge_documents
from statlake.llm.simhash import keep_one_of_each
from statlake.session import new_work_dir
from statlake.sources.tables import read_table, write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    judged = judge_documents(docs, read_table(spark, data_dir, "labels"), out_col="_judged")
    return judged.where("_judged.kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier line."""
    return remove_similar_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing the result of each to the shared folder."""
    folder, docs = new_work_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = spark.read.parquet(write_table(stage(spark, docs, data_dir), f"{folder}/{number}"))
    return docs
