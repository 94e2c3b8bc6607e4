"""Whitening of embeddings: components without correlation, each of variance one.

Every partition keeps the mean and the eigenvalues and eigenvectors of the vectors it
has read.  A batch of vectors is first turned into the few centred rows that have the
same scatter; each row then moves the eigenvalues to the roots of a secular equation,
and the eigenvectors with them.  Components that a row doesn't reach, or that share an
eigenvalue, are set aside first (deflation).  Spectra of partitions are put together in
the same way, in a tree.  At last all vectors are projected once on the basis found, and
the small covariance there, which is diagonal but for rounding, corrects it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.tables import corpus_table
from tidewire.llm.vector_search import whole_numbers
from tidewire.session import ship_package
from tidewire.tables import stored

#: Spectra put together by one task.
FAN = 16
_HALVINGS = 60


@dataclass
class Spectrum:
    """How many vectors were seen, their mean, and their scatter as ``basis @ diag(values) @ basis.T``."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray


def _roots(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``values[i] - root[j]`` for the roots of ``1 + sum(weights / (values - x)) = 0``.

    ``values`` rise and differ, and the weights are positive, so one root follows each
    value.  It is sought as the distance from the nearer value, which keeps it exact
    however close it lies.
    """
    count = len(values)
    gaps = np.append(np.diff(values), weights.sum())

    own = np.arange(count)
    apart = values[:, None] - values
    beyond = (1 + weights @ (1 / (apart - gaps / 2)) < 0) & (own < count - 1)
    apart = values[:, None] - values[own + beyond]
    low, high = np.where(beyond, -gaps / 2, 0.0), np.where(beyond, 0.0, np.where(own < count - 1, gaps / 2, gaps))
    for _ in range(_HALVINGS):
        half = (low + high) / 2
        with np.errstate(divide="ignore"):
            below = 1 + weights @ (1 / (apart - half)) < 0
        low, high = np.where(below, half, low), np.where(below, high, half)
    return apart - np.where(beyond, low, high)


def rank_one(values: np.ndarray, basis: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors after adding the outer product of ``row`` with itself."""
    reach = basis.T @ row
    size = max(float(np.abs(values).max()), float(reach @ reach))
    tiny = 1e-15 * size
    values, basis = values.copy(), basis.copy()
    last = None
    for i in np.flatnonzero(reach**2 > tiny):
        if last is not None and values[i] - values[last] <= tiny:
            length = np.hypot(reach[i], reach[last])
            cos, sin = reach[i] / length, reach[last] / length
            basis[:, [last, i]] = basis[:, [last, i]] @ np.array([[cos, sin], [-sin, cos]])
            reach[last], reach[i] = 0.0, length
        last = i
    active = np.flatnonzero(reach**2 > tiny)
    if len(active):
        old, part = values[active], reach[active]
        differences = _roots(old, part**2)
        # The row that has exactly these roots; its vectors are orthogonal to full precision.
        between = old[:, None] - old
        np.fill_diagonal(between, 1.0)
        exact = np.exp((np.log(np.abs(differences)).sum(1) - np.log(np.abs(between)).sum(1)) / 2)
        turned = np.copysign(exact, part)[:, None] / differences
        turned /= np.sqrt((turned**2).sum(0))
        values[active] = old - np.diagonal(differences)
        basis[:, active] = basis[:, active] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


def combined(one: Spectrum, other: Spectrum) -> Spectrum:
    """The spectrum of the vectors of both."""
    if not one.count or not other.count:
        return one if one.count else other
    count = one.count + other.count
    apart = other.mean - one.mean
    rows = [*(np.sqrt(np.maximum(other.values, 0)) * other.basis).T, np.sqrt(one.count * other.count / count) * apart]
    values, basis = one.values, one.basis
    for row in rows:
        if row.any():
            values, basis = rank_one(values, basis, row)
    return Spectrum(count, one.mean + apart * (other.count / count), values, basis)


def extended(known: Spectrum, vectors: np.ndarray) -> Spectrum:
    """``known`` after some more vectors."""
    mean = vectors.mean(0)
    rows = np.linalg.qr(vectors - mean, mode="r")
    between = np.sqrt(known.count * len(vectors) / (known.count + len(vectors))) * (mean - known.mean)
    values, basis = known.values, known.basis
    for row in [*rows, between]:
        if row.any():
            values, basis = rank_one(values, basis, row)
    count = known.count + len(vectors)
    return Spectrum(count, known.mean + (mean - known.mean) * (len(vectors) / count), values, basis)


def _nothing(size: int) -> Spectrum:
    return Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))


_SPECTRUM = "part long, count long, mean array<double>, values array<double>, basis array<double>"


def _row(part: int, found: Spectrum) -> pd.DataFrame:
    return pd.DataFrame(
        {"part": [part], "count": [found.count], "mean": [found.mean], "values": [found.values], "basis": [found.basis.ravel()]}
    )


def _read(row) -> Spectrum:
    size = len(row.mean)
    return Spectrum(row.count, np.asarray(row.mean), np.asarray(row.values), np.reshape(row.basis, (size, size)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all ``vectors`` (column ``vector``, ``size`` numbers each)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _nothing(size)
        for batch in batches:
            if batch.num_rows:
                found = extended(found, _matrix(batch.column("vector")).astype(np.float64))
        yield pa.RecordBatch.from_pandas(_row(TaskContext.get().partitionId(), found))

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        found = _nothing(size)
        for row in frame.sort_values("part").itertuples(index=False):
            found = combined(found, _read(row))
        return _row(int(frame["part"].min()) // FAN, found)

    parts = stored(vectors.select("vector").mapInArrow(read, _SPECTRUM), "spectra")
    while parts.count() > 1:
        parts = stored(parts.groupBy(F.floor(F.col("part") / FAN)).applyInPandas(merge, _SPECTRUM), "spectra")
    row = parts.first()
    return Spectrum(row["count"], np.array(row["mean"]), np.array(row["values"]), np.array(row["basis"]).reshape(size, size))


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(block)`` over all blocks of vectors, added up per partition and then on the cluster."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column("vector"))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

    sums = vectors.select("vector").mapInArrow(add, f"sums array<{kind}>").select(F.posexplode("sums"))
    return np.array([r[1] for r in sums.groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()])


@dataclass
class Whitening:
    """A fitted whitening: ``values`` fall, and ``basis`` has one column for each.

    ``count`` and ``sums`` are of the vectors it was fitted on, ``trace`` is their total variance.
    """

    count: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray
    trace: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.count * vectors - self.sums) / self.count

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.basis / np.sqrt(self.values))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """The ``components`` directions of most variance of all ``vectors`` (column ``vector``).

    Vectors are arrays of whole numbers of one length.  Directions without variance
    are left out.  None when there are no vectors.
    """
    ship_package(vectors.sparkSession)
    sums = _summed(vectors, lambda block: block.sum(0), "bigint")
    if not len(sums):
        return None
    found = spectrum(vectors, len(sums))
    rough = Whitening(found.count, sums, found.values, found.basis, 0.0)

    def scatter(block: np.ndarray) -> np.ndarray:
        there = rough.centred(block) @ rough.basis
        return there.T @ there

    small = _summed(vectors, scatter).reshape(len(sums), -1) / found.count
    values, turned = np.linalg.eigh(small)
    kept = np.flatnonzero(values > 1e-12 * values[-1])[::-1][:components]
    return Whitening(found.count, sums, values[kept], rough.basis @ turned[:, kept], float(np.trace(small)))


def whitened(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``id, whitened, deviation`` for every row of ``vectors`` (columns ``id``, ``vector``).

    ``whitened`` has one number per component.  ``deviation`` is the squared distance from
    the mean times the squared number of fitted vectors, which is exact; null beyond 63 bits.
    """
    ship_package(vectors.sparkSession)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _matrix(batch.column("vector")) if batch.num_rows else np.zeros((0, len(fitted.sums)), np.int64)
            apart = fitted.count * block - fitted.sums
            far = (apart.astype(np.float64) ** 2).sum(1) >= 2.0**63
            found = fitted.whiten(block)
            ends = np.arange(len(block) + 1) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel())),
                    pa.array((apart**2).sum(1), mask=far),
                ],
                ["id", "whitened", "deviation"],
            )

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(whiten, f"id {kind}, whitened array<double>, deviation bigint")


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest entry, without sign, of the covariance of the whitened ``vectors`` minus the identity."""

    def products(block: np.ndarray) -> np.ndarray:
        found = np.insert(fitted.whiten(block), 0, 1.0, axis=1)
        return found.T @ found

    size = len(fitted.values) + 1
    sums = _summed(vectors, products).reshape(size, size) / fitted.count
    covariance = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    return float(np.abs(covariance - np.eye(size - 1)).max(initial=0.0))


def raised_numbers(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * x) + offset`` of every component; null when any is null or not finite."""
    return F.transform(whole_numbers(vector, scale), lambda x: x + offset)


def embedding_whitening(spark: SparkSession, root: str, components: int = 32) -> DataFrame:
    """All embeddings whitened, a row for each component, with the share of variance it explains.

    Vectors that are null or hold null or infinite entries are left out, and so are
    those of another length than most.
    """
    rows = corpus_table(spark, root, "embeddings")
    vectors = stored(
        rows.select(F.col("vec_id").alias("id"), raised_numbers(F.col("embedding"), 64, 1_000_000).alias("vector")).where("vector is not null"),
        "vectors",
    )
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    vectors = vectors.where(F.size("vector") == (usual["size"] if usual else 0))
    fitted = fit_whitening(vectors, components)
    shape = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], shape)
    explained = F.array(*(F.lit(float(value / fitted.trace)) for value in fitted.values))
    return (
        whitened(vectors, fitted)
        .select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(fitted.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(identity_error(vectors, fitted)).alias("identity_error"),
        )
    )
