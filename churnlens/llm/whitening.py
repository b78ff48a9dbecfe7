"""Whitening of embeddings: centred, rotated to their main directions and scaled to unit variance.

Tasks add up the centred scatter matrix. Its pivoted Cholesky factor is then turned by one-sided
Jacobi rotations until its columns are orthogonal: their squared norms are the eigenvalues of the
scatter and their directions the components. Working on the factor keeps small eigenvalues as
exact as large ones, since the scatter's own condition number is never squared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks that add up the matrices of all others, one at a time.
ADDING_TASKS = 16
MAX_SWEEPS = 60


def usable(vector: Column | str) -> Column:
    """Whether a vector is there, has entries and holds only finite numbers."""
    v = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce((F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _added(work: DataFrame, size: int) -> np.ndarray:
    """The sum over all rows of a table of number arrays."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += _rows(batch.column(0)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    parts = work.repartition(ADDING_TASKS).mapInArrow(add, "part array<double>")
    return np.sum([np.array(r.part) for r in parts.collect()], axis=0)


def _sums(vectors: DataFrame, size: int) -> np.ndarray:
    """The number of vectors, followed by the sum of each dimension."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1)
        for batch in batches:
            if batch.num_rows:
                total += [batch.num_rows, *_rows(batch.column(0)).sum(axis=0)]
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])
    return _added(vectors.mapInArrow(part, "part array<double>"), size + 1)


def covariance(vectors: DataFrame, sums: np.ndarray) -> np.ndarray:
    """The covariance (divisor n) of a table of vectors with these ``_sums``, centred before multiplying."""
    n, size = sums[0], len(sums) - 1
    mean = sums[1:] / n

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter, rest = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                centred = _rows(batch.column(0)) - mean
                scatter += centred.T @ centred
                rest += centred.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([rest, scatter.ravel()])])], ["part"])

    total = _added(vectors.mapInArrow(part, "part array<double>"), size + size * size)
    # What rounding left of the mean is taken off again.
    rest, scatter = total[:size], total[size:].reshape(size, size)
    return (scatter - np.outer(rest, rest) / n) / n


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix``, one column per independent direction, largest pivot first."""
    size = len(matrix)
    left, factor = matrix.diagonal().copy(), np.zeros((size, size))
    enough = size * np.finfo(float).eps * max(left.max(initial=0), 0)
    for k in range(size):
        pivot = int(left.argmax())
        if left[pivot] <= enough:
            return factor[:, :k]
        factor[:, k] = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        left -= factor[:, k] ** 2
        left[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal (one-sided Jacobi).

    A sweep meets every pair of columns once, in rounds of pairs without a common column, which
    are rotated together.
    """
    columns = factor.copy()
    count = columns.shape[1]
    seats = list(range(count + count % 2))
    for _ in range(MAX_SWEEPS):
        turned = False
        for _ in range(len(seats) - 1):
            pairs = [p for p in zip(seats[:len(seats) // 2], reversed(seats[len(seats) // 2:])) if max(p) < count]
            seats = [seats[0], seats[-1], *seats[1:-1]]
            a, b = np.array(pairs, dtype=int).reshape(-1, 2).T
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            off = np.abs(xy) > 4 * np.finfo(float).eps * np.sqrt(xx * yy)
            if not off.any():
                continue
            turned = True
            slope = (yy - xx) / (2 * np.where(off, xy, 1))
            tan = np.where(off, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cos = 1 / np.hypot(1, tan)
            columns[:, a], columns[:, b] = cos * (x - tan * y), cos * (y + tan * x)
        if not turned:
            break
    return columns


@dataclass
class Whitening:
    """A fitted whitening: ``components`` are columns, by falling ``variances``."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vector: Column | str) -> Column:
        """The vector's place along each component, in standard deviations; an array of doubles."""
        mean, turn = self.sums / max(self.rows, 1), self.components / np.sqrt(self.variances)

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                places = (_rows(vectors) - mean) @ turn if len(vectors) else np.zeros((0, turn.shape[1]))
                ends = np.arange(len(vectors) + 1, dtype=np.int32) * turn.shape[1]
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(places.ravel()))

        return F.arrow_udf(run, "array<double>")(vector)


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int | None = None) -> Whitening:
    """Fit on all ``usable`` vectors of ``rows``, which must have one length.

    Directions without any variance have no component, so there may be fewer than asked for, and none for
    an empty table or equal vectors. The driver holds one matrix of the vector's length squared.
    """
    vectors = rows.where(usable(vector)).select(F.col(vector).cast("array<double>").alias("v"))
    sizes = vectors.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    if sizes[0] != sizes[1]:
        raise ValueError(f"vectors of {sizes[0]} to {sizes[1]} entries")
    if not sizes[0]:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = _sums(vectors, sizes[0])
    matrix = covariance(vectors, sums)
    turned = orthogonal_columns(pivoted_cholesky(matrix))
    variances = (turned * turned).sum(axis=0)
    order = np.argsort(-variances, kind="stable")[:components]
    return Whitening(int(sums[0]), sums[1:], turned[:, order] / np.sqrt(variances[order]), variances[order],
                     float(np.trace(matrix)))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity, at its worst entry."""
    vectors = whitened.select(column)
    first = vectors.first()
    if not first or not first[0]:
        return 0.0
    size = len(first[0])
    return float(np.abs(covariance(vectors, _sums(vectors, size)) - np.eye(size)).max())
