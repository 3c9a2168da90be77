"""Pack tokenised documents into training sequences of a fixed length.

Method: concatenate and cut.  Documents, each closed by an end token, form
one long row of tokens in table order, which is cut every ``length`` tokens.
A first pass writes the token ids and the running total inside each
partition; the partitions' totals, summed up in order, give every document
its place in the whole row; a second pass cuts at the multiples of
``length`` and leaves one record per piece.  Only the last sequence needs
padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.llm.tokens import encoder, rank_file, share_ranks, token_ids
from statlake.session import new_work_dir
from statlake.sources.tables import read_table

_BATCH_TEXTS = 256


def tokenize(docs: DataFrame, path: str, *, ranks: str, id_col: str = "doc_id", text_col: str = "text",
             end_id: int = 1) -> DataFrame:
    """Write the ids of every text, closed by ``end_id``, to ``path`` and read them back.

    Columns: ``part`` (writing task), ``before`` (tokens of that task before
    this text), the document's id, ``n_tokens`` and ``ids`` (little-endian,
    two bytes each where the vocabulary allows, else four).  A null or empty
    text has the end token only.
    """
    shared = share_ranks(docs.sparkSession, ranks)
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("before", T.LongType()),
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, tokenizer = TaskContext.get().partitionId(), 0, encoder(shared.value)
        kind = id_dtype(max(tokenizer.n_vocab, end_id + 1))
        for batch in batches:
            for first in range(0, batch.num_rows, _BATCH_TEXTS):
                piece = batch.slice(first, _BATCH_TEXTS)
                ids = [np.array(token_ids(tokenizer, text) + [end_id], kind).tobytes()
                       for text in piece.column(1).to_pylist()]
                counts = np.array([len(x) for x in ids], np.int64) // kind.itemsize
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), piece.column(0),
                     pa.array(counts), pa.array(ids, pa.binary())], schema.names)

    rows = docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(encode, schema)
    rows.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def id_dtype(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def cut(tokens: DataFrame, length: int, *, id_col: str = "doc_id", payload: str = "ids") -> DataFrame:
    """Cut the concatenated documents of ``tokenize`` every ``length`` tokens.

    One row per piece: the document's id, ``start`` (its tokens before the
    piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in
    the sequence) and, by ``payload``, the piece's ``ids`` (four bytes each,
    little-endian) or their checksum ``ids_crc32``.  The driver holds one
    number per written partition.
    """
    totals = dict(tokens.groupBy("part").agg(F.sum("n_tokens")).collect())
    parts = sorted(totals)
    base = dict(zip(parts, accumulate((totals[p] for p in parts), initial=0)))
    column = {"ids": ("ids", T.BinaryType()), "crc32": ("ids_crc32", T.LongType())}[payload]
    schema = T.StructType([
        T.StructField(id_col, tokens.schema[id_col].dataType),
        *(T.StructField(c, T.LongType()) for c in ("start", "length")), T.StructField(*column),
        *(T.StructField(c, T.LongType()) for c in ("doc_tokens", "sequence_id", "offset"))])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            part, before, doc_tokens = (batch.column(k).to_numpy() for k in (0, 1, 3))
            begin = before + np.array([base[p] for p in part.tolist()], np.int64)
            count = (begin + doc_tokens - 1) // length - begin // length + 1
            row = np.repeat(np.arange(batch.num_rows), count)
            sequence = begin[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at = np.maximum(begin[row], sequence * length)
            size = np.minimum(begin[row] + doc_tokens[row], (sequence + 1) * length) - at
            start, ids = at - begin[row], batch.column(4)
            width = len(ids[0].as_buffer()) // int(doc_tokens[0])
            held = [np.frombuffer(x.as_buffer(), f"<u{width}") for x in ids]
            words = (held[r][s:s + n].astype("<u4").tobytes()
                     for r, s, n in zip(row.tolist(), start.tolist(), size.tolist()))
            content = (pa.array(list(words), pa.binary()) if payload == "ids"
                       else pa.array([zlib.crc32(w) for w in words], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).take(pa.array(row)), pa.array(start), pa.array(size), content,
                 pa.array(doc_tokens[row]), pa.array(sequence), pa.array(at - sequence * length)], schema.names)

    return tokens.select("part", "before", id_col, "n_tokens", "ids").mapInArrow(pieces, schema)


def sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Put the pieces (with ``ids``) together: ``sequence_id`` and exactly ``length`` ids each."""
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))),
                                      lambda p: p["ids"]), "")
    padding = F.lit(int(pad_id).to_bytes(4, "little").hex().upper())
    return (pieces.groupBy("sequence_id").agg(joined.alias("ids"))
            .select("sequence_id", F.unhex(F.concat("ids", F.repeat(
                padding, (F.lit(length) - F.length("ids") / 8).cast("int")))).alias("ids")))


def pack(docs: DataFrame, *, length: int = 2048, ranks: str | None = None, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text", payload: str = "ids") -> DataFrame:
    """Tokenise documents and pack them into sequences of ``length`` tokens.

    Returns the pieces that ``cut`` describes.  Every row is packed, repeated
    and null ids or texts included; an empty table gives no pieces; other
    columns are ignored.
    """
    path = new_work_dir(docs.sparkSession, "packed-tokens")
    tokens = tokenize(docs, path, ranks=ranks or rank_file(), id_col=id_col, text_col=text_col, end_id=end_id)
    return cut(tokens, length, id_col=id_col, payload=payload)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens, with checksums of their ids."""
    return pack(read_table(spark, data_dir, "documents"), payload="crc32")
