"""Principal components of sparse rows with many columns.

The usual way builds the covariance matrix, whose size grows with the square
of the columns.  Here only its products with a few vectors are taken, one pass
over the rows each: every task multiplies its rows with the vectors and back,
and Spark adds up the results.  The driver holds a few vectors of one number
per column.

The vectors start at random.  Each pass adds the directions that the products
point to (a block Krylov method); within all directions so far the best
components are found exactly, and the passes end when these fit the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Columns whose sums travel in one row.
_SLICE = 4096


@dataclass(frozen=True)
class Components:
    """``loadings`` (columns x components), the ``variance`` of each component and the column ``means``."""

    loadings: np.ndarray
    variance: np.ndarray
    means: np.ndarray


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every entry of a batch of (indices, values)."""
    indices, values = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
    sizes = np.diff(np.asarray(indices.offsets))
    return np.repeat(np.arange(batch.num_rows), sizes), np.asarray(indices.flatten()), np.asarray(values.flatten())


def _sum_by(keys: np.ndarray, parts: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``parts`` added up by key."""
    out = np.zeros((size, parts.shape[1]))
    if len(keys):
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        out[keys[order[first]]] = np.add.reduceat(parts[order], first)
    return out


def _gram_times(rows: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """A'A v for the matrix A of all rows and each column v of ``vectors``."""
    shared = rows.sparkSession.sparkContext.broadcast(vectors)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        total = np.zeros(v.shape)
        for batch in batches:
            row, column, value = _entries(batch)
            product = _sum_by(row, value[:, None] * v[column], batch.num_rows)
            total += _sum_by(column, value[:, None] * product[row], len(v))
        starts = range(0, len(v), _SLICE)
        yield pa.RecordBatch.from_pydict({"start": pa.array(starts, pa.int64()),
                                          "sums": pa.array([total[s:s + _SLICE].tobytes() for s in starts], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(s, np.float64) for s in table["sums"].to_pylist()], axis=0)
        return pa.table({"start": table["start"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "start long, sums binary"
    parts = rows.select("indices", "values").mapInArrow(multiply, schema).groupBy("start").applyInArrow(add, schema)
    found = sorted((r.start, bytes(r.sums)) for r in parts.collect())  # one number per column and vector
    shared.destroy()
    if not found:
        return np.zeros(vectors.shape)
    return np.frombuffer(b"".join(s for _, s in found), np.float64).reshape(vectors.shape)


def sparse_components(rows: DataFrame, size: int, k: int, *, tolerance: float = 1e-6, max_passes: int = 60,
                      seed: int = 5) -> Components:
    """The ``k`` leading principal components (centred, not standardised) of sparse rows.

    ``rows`` has ``indices`` (0-based, below ``size``) and ``values``; what a row
    does not list is 0.  Pass a written table: it is read once per pass.  A
    component without variance, or beyond the number of columns, is all 0.
    """
    n = rows.count()
    sums = rows.select(F.explode(F.arrays_zip(F.col("indices").alias("i"), F.col("values").alias("v"))).alias("e")).groupBy(
        "e.i").agg(F.sum("e.v").alias("s")).collect()  # one number per column
    means = np.zeros(size)
    for r in sums:
        means[r.i] = r.s / n
    loadings, variance = np.zeros((size, k)), np.zeros(k)
    if n < 2 or not size:
        return Components(loadings, variance, means)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, k + 10))))[0]
    basis, images = np.empty((size, 0)), np.empty((size, 0))
    for _ in range(max_passes):
        image = (_gram_times(rows, block) - n * np.outer(means, means @ block)) / (n - 1)
        basis, images = np.hstack([basis, block]), np.hstack([images, image])
        inner = basis.T @ images
        values, mix = np.linalg.eigh((inner + inner.T) / 2)
        values, mix = values[::-1][:k], mix[:, ::-1][:, :k]
        best = basis @ mix
        off = np.linalg.norm(images @ mix - best * values, axis=0)
        if (off <= tolerance * np.maximum(values, 1e-9 * values[0])).all():
            break
        for _ in range(2):  # once more, as rounding leaves a trace of the known directions
            image = image - basis @ (basis.T @ image)
        block, sizes, _ = np.linalg.svd(image, full_matrices=False)
        block = block[:, sizes > 1e-12 * max(values[0], 1e-300)][:, :size - basis.shape[1]]
        if not block.shape[1]:
            break
        block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
    real = values > 1e-12 * max(values[0], 0)
    loadings[:, :len(values)], variance[:len(values)] = best * real, np.where(real, values, 0)
    return Components(loadings, variance, means)


def project_rows(rows: DataFrame, components: Components, keys: list[str]) -> DataFrame:
    """``keys`` and ``features``: the centred row times each component."""
    schema = T.StructType([*(rows.schema[c] for c in keys), T.StructField("features", T.ArrayType(T.DoubleType()))])
    shared = rows.sparkSession.sparkContext.broadcast((components.loadings, components.means @ components.loadings))
    arrow = to_arrow_schema(schema)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loadings, shift = shared.value
        for batch in batches:
            row, column, value = _entries(batch)
            features = _sum_by(row, value[:, None] * loadings[column], batch.num_rows) - shift
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keys)], pa.array(list(features), pa.list_(pa.float64()))],
                                             arrow.names)

    return rows.select(*keys, "indices", "values").mapInArrow(multiply, schema)
