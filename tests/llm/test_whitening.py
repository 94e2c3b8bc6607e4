"""Whitening against the eigenvectors that numpy finds for the whole table."""

import numpy as np
import pytest

from tidewire.llm.whitening import combined, embedding_whitening, extended, fit_whitening, identity_error, whitened, _nothing


def made_up_vectors(kind, size, count=400):
    draw = np.random.default_rng(size)
    vectors = draw.normal(size=(count, size)) * np.arange(1, size + 1) * 3
    if kind == "copies":
        vectors[: count // 2] = vectors[0]
    if kind == "flat":
        vectors[:, ::2] = 5
    return np.round(vectors).astype(np.int64) + 1_000_000


@pytest.mark.parametrize("kind", ["plain", "copies", "flat"])
@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_spectra_of_parts_make_the_whole(kind, size):
    vectors = made_up_vectors(kind, size).astype(float)
    parts = [extended(_nothing(size), part) for part in np.array_split(vectors, 7)]
    found = _nothing(size)
    for part in parts:
        found = combined(found, part)
    scatter = np.atleast_2d(np.cov(vectors.T, bias=True)) * len(vectors)
    assert found.count == len(vectors) and np.allclose(found.mean, vectors.mean(0), rtol=1e-14)
    assert np.allclose(found.basis * found.values @ found.basis.T, scatter, atol=1e-9 * max(1.0, scatter.max()))
    assert np.allclose(found.basis.T @ found.basis, np.eye(size), atol=1e-11)


@pytest.mark.parametrize("kind", ["plain", "copies", "flat"])
def test_whitened_vectors(spark, kind):
    vectors = made_up_vectors(kind, 8)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>").repartition(40)
    fitted = fit_whitening(rows, 5)
    found = {r.id: r for r in whitened(rows, fitted).collect()}
    values, basis = np.linalg.eigh(np.cov(vectors.T, bias=True))
    kept = np.flatnonzero(values > 1e-9)[::-1][:5]
    expected = (vectors - vectors.mean(0)) @ basis[:, kept] / np.sqrt(values[kept])
    own = np.array([found[i].whitened for i in range(len(vectors))])
    assert np.allclose(own * np.sign((own * expected).sum(0)), expected, atol=1e-9)
    apart = len(vectors) * vectors - vectors.sum(0)
    assert [found[i].deviation for i in range(len(vectors))] == (apart**2).sum(1).tolist()
    assert identity_error(rows, fitted) < 1e-9
    assert fitted.trace == pytest.approx(values.sum())


def test_odd_embeddings(spark, tmp_path):
    rows = [(1, [0.5, 1.0], "x"), (2, [1.5, -1.0], "x"), (2, [0.5, 3.0], "x"), (None, [0.1, 0.2], "x"), (3, None, "x"), (4, [None, 1.0], "x")]
    rows += [(5, [float("nan"), 1.0], "x"), (6, [float("inf"), 1.0], "x"), (7, [1.0], "x"), (8, [], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_whitening(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert {r.n for r in found} == {4} and found[0].identity_error < 1e-9
    assert sum({r.component: r.explained for r in found}.values()) == pytest.approx(1)
    frame.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert embedding_whitening(spark, f"{tmp_path}/none").count() == 0
    frame.limit(1).write.parquet(f"{tmp_path}/one/embeddings.parquet")
    assert embedding_whitening(spark, f"{tmp_path}/one").count() == 0
