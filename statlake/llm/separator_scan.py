"""Count the tokens of every document in flat token files that have no index.

A token file holds ids of equal width and nothing else; an end-of-document id
closes each document.  Files are read in blocks by many tasks, and each block
is searched for the id with one vectorised comparison.  A prefix scan over
the blocks' summaries (separators found, last separator) then tells every
block where its first document began and which number it has, so documents
that span blocks come out whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.session import materialize


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path)) if ":/" in path else (fs.LocalFileSystem(), path)


def document_lengths(spark: SparkSession, path: str, *, separator: int, width: int = 2,
                     block_bytes: int = 32 << 20) -> DataFrame:
    """One row per document of the files at ``path`` (a file, folder or pattern).

    Columns: ``file``, ``document`` (its number in the file, from 0), ``start``
    (its first token's place), ``n_tokens`` (without the separator) and
    ``closed`` (false for tokens behind the last separator).  Separators in a
    row close empty documents; an empty file has none.  Ids are little-endian
    and ``width`` bytes wide; a length that is no multiple of it is an error.
    """
    block_bytes -= block_bytes % width
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    starts = F.explode(F.expr(f"sequence(0L, length - 1, {block_bytes}L)"))
    # one task per block: rows are tiny, the work behind them is not
    blocks = files.select("path", "length", starts.alias("first")).repartition("path", "first")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, length, first in zip(*(c.to_pylist() for c in batch.columns)):
                if length % width:
                    raise ValueError(f"{name}: {length} bytes are no whole number of {width}-byte ids")
                store, place = open_store(name)
                with store.open_input_file(place) as file:
                    ids = np.frombuffer(file.read_at(min(block_bytes, length - first), first), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + first // width
                total = length // width
                closes = bool(len(ends)) and int(ends[-1]) == total - 1
                tail = first + block_bytes >= length and not closes
                yield pa.RecordBatch.from_pydict({
                    "file": [name], "first": [first], "ends": [np.append(ends, total) if tail else ends], "open": [tail]})

    found = materialize(blocks.mapInArrow(search, "file string, first long, ends array<long>, open boolean"))
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("file", "first", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = summary.select("file", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
                             F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"))
    # every end with the end before it: the previous block's last one comes first
    befores = F.concat(F.array("previous"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    each = found.join(carried, ["file", "first"]).select(
        "file", "documents", "open", F.size("ends").alias("n"),
        F.posexplode(F.arrays_zip(befores.alias("before"), F.col("ends").alias("end"))).alias("k", "span"))
    return each.where("span.end is not null").select(
        "file", (F.col("documents") + F.col("k")).alias("document"), (F.col("span.before") + 1).alias("start"),
        (F.col("span.end") - F.col("span.before") - 1).alias("n_tokens"),
        (~F.col("open") | (F.col("k") < F.col("n") - 1)).alias("closed"))
