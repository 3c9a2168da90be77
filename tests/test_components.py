"""Components of sparse rows and scores of wide rows against exact linear algebra."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statlake.operators.components import project_rows, sparse_components
from statlake.operators.outliers import mahalanobis_sq
from statlake.plans import libsvm, matrix
from statlake.session import materialize


def dense(rows, size):
    out = np.zeros((len(rows), size))
    for k, r in enumerate(rows):
        out[k, r["indices"]] = r["values"]
    return out


def assert_components(found, features, exact_rows, k):
    centred = exact_rows - exact_rows.mean(0)
    values, vectors = np.linalg.eigh(np.cov(exact_rows.T))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert np.allclose(found.variance, np.maximum(values[:k], 0), rtol=1e-6, atol=1e-9 * values[0])
    assert np.allclose(features.mean(0), 0, atol=1e-6 * np.sqrt(values[0]))
    for j in range(k):
        gaps = np.abs(np.delete(values, j) - values[j])
        if values[j] > 1e-9 * values[0] and gaps.min() > 0.05 * values[j]:
            exact = centred @ vectors[:, j]
            off = min(((features[:, j] - s * exact) ** 2).sum() for s in (1, -1))
            assert off <= 1e-6 * (exact ** 2).sum()


def test_components_of_sparse_lines_match_an_exact_solution(spark, sf001):
    rows = materialize(libsvm.libsvm_ingest(spark, sf001).select(
        "line_no", "file_name", F.col("feature_indices").alias("indices"), F.col("feature_values").alias("values")))
    found = sparse_components(rows, 400, 10)
    given = {(r.file_name, r.line_no): r for r in rows.collect()}
    features = {(r.file_name, r.line_no): r.features for r in project_rows(rows, found, ["file_name", "line_no"]).collect()}
    assert_components(found, np.array([features[k] for k in given]), dense(list(given.values()), 400), 10)


def test_matrix_features(spark, sf001, scratch_dir):
    given = matrix.matrix_entries_to_rows(spark, sf001).orderBy("row_index").collect()
    written = matrix.matrix_component_features_job(spark, sf001, scratch_dir)
    features = np.array([r.features for r in spark.read.parquet(written["features"]).orderBy("row_index").collect()])
    loadings = np.array([r.loadings for r in spark.read.parquet(written["components"]).orderBy("col_index").collect()])
    assert len(features) == len(given) and loadings.shape == (given[0]["size"], 10)
    assert np.allclose(loadings.T @ loadings, np.eye(10), atol=1e-8)
    assert np.allclose(features.mean(0), 0, atol=1e-6 * features.std())
    cov = np.cov(features.T)
    full = dense(given, given[0]["size"])
    # The rows are fewer than the columns, so the eigenvalues come from the smaller product.
    centred = full - full.mean(0)
    exact = np.linalg.svd(centred, compute_uv=False)[:10] ** 2 / (len(full) - 1)
    assert np.allclose(np.diag(cov), exact, rtol=1e-4) and np.abs(np.corrcoef(features.T) - np.eye(10)).max() < 0.01


@pytest.mark.parametrize("rows, size", [([], 3), ([(0, [1], [2.0])], 3), ([(k, [0], [1.0]) for k in range(5)], 2),
                                        ([(k, [0, 1], [float(k), 2.0 * k]) for k in range(5)], 2)])
def test_components_of_little_data(spark, rows, size):
    frame = spark.createDataFrame(rows, "id int, indices array<int>, values array<double>")
    found = sparse_components(frame, size, 4)
    assert (found.variance[1:] == 0).all() and (found.loadings[:, 1:] == 0).all()
    assert found.variance[0] == pytest.approx(12.5 if len(rows) == 5 and len(rows[0][1]) == 2 else 0)
    assert project_rows(frame, found, ["id"]).count() == len(rows)


def test_wide_rows_are_scored_as_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((900, 400)) @ rng.standard_normal((400, 400)) + 50
    x[:, 7], x[:, 9] = 3.0, x[:, 8] * 2
    names = [f"c{k}" for k in range(400)]
    cells = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(x)], "id int, x array<double>")
    scored = mahalanobis_sq(cells.select("id", *[F.col("x")[k].alias(n) for k, n in enumerate(names)]), names)
    got = np.array([r.mahalanobis_sq for r in scored.orderBy("id").select("mahalanobis_sq").collect()])
    vary = np.delete(x, 7, axis=1)
    z = (vary - vary.mean(0)) / vary.std(0, ddof=1)
    want = ((z @ np.linalg.pinv(np.corrcoef(vary.T), hermitian=True)) * z).sum(1)
    assert np.allclose(got, want, rtol=1e-5)
