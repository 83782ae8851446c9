"""Whitening of embeddings by shifted CholeskyQR.

The principal axes of a table come from an orthogonal factor of its centred rows, not
from their covariance, whose rounding errors would square.  Each pass over the rows adds
up one small Gram matrix; its Cholesky factor, with a shift on the first pass that keeps
it positive definite, makes the rows more nearly orthogonal by a triangular solve.  The
product R of the factors has the singular values and right singular vectors of the rows,
so decomposing R, a matrix as wide as one vector, gives every axis.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.llm.store import saved
from lagcast.llm.vectors import add_up, embeddings, list_array, matrix, vector_length, whole_vectors

#: Entries are multiplied by this and rounded down.
SCALE = 256
#: Largest whole-number entry of a usable vector; it fits the 32 bits in which vectors travel.
LIMIT = 2**31 - 1
#: Gram passes: one shifted, and two that bring the rows to orthogonality in double precision.
PASSES = 3
#: An axis counts if its variance is at least this share of the largest; below lie rounding errors.
RANK_TOLERANCE = 1e-20


class Whitening(NamedTuple):
    """A fitted whitening: ``(x - sums / n) @ axes`` has variance 1 in every component."""
    length: int
    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular matrix ``upper``."""
    columns = np.array(rows.T, order="C")
    for k in range(len(upper)):
        columns[k] = (columns[k] - upper[:k, k] @ columns[:k]) / upper[k, k]
    return columns.T


def _gram(rows: DataFrame, mean: np.ndarray, change: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The products of all pairs of columns of ``change(x - mean)``."""
    def part(batch: pa.RecordBatch) -> np.ndarray:
        changed = change(matrix(batch.column(0)) - mean)
        return (changed.T @ changed).ravel()

    return add_up(rows, width * width, part, "double").reshape(width, width)


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 4) -> Whitening:
    """Fit a whitening to the distinct whole-number vectors of a table, each counted once.

    Null vectors, vectors with null or non-finite entries and vectors of another length are
    left out.  Axes come by falling variance; there are fewer than ``components`` if the
    vectors vary in fewer directions, and none for an empty table.
    """
    length = vector_length(vectors, vector)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_vectors(batch.column(0), length, SCALE, LIMIT)[1]
            yield pa.RecordBatch.from_arrays([list_array(x, pa.int32())], ["x"])

    distinct = saved(vectors.select(vector).mapInArrow(run, "x array<int>").distinct(), "whitening")
    counted = add_up(distinct, length + 1, _sums_and_count, "long")
    sums, n = counted[:-1], int(counted[-1])
    if n < 2:
        return Whitening(length, n, sums, np.empty((length, 0)), np.empty(0), 0.0)
    mean = sums / n

    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        for factor in factors:
            rows = solve_triangular(rows, factor)
        return rows

    product = np.eye(length)
    for turn in range(PASSES):
        gram = _gram(distinct, mean, orthogonalised, length)
        if turn == 0:
            variance = np.trace(gram)
            if variance == 0:
                return Whitening(length, n, sums, np.empty((length, 0)), np.empty(0), 0.0)
        factors.append(_cholesky(gram, n, always_shift=turn == 0))
        product = factors[-1] @ product
    _, singular, right = np.linalg.svd(product)
    found = min(components, int((singular**2 >= RANK_TOLERANCE * singular[0]**2).sum()))
    axes = right[:found].T / singular[:found] * np.sqrt(n)
    covariance = _gram(distinct, mean, lambda rows: rows @ axes, found) / n
    return Whitening(length, n, sums, axes, singular[:found]**2 / variance,
                     float(np.abs(covariance - np.eye(found)).max()))


def _sums_and_count(batch: pa.RecordBatch) -> np.ndarray:
    return np.append(matrix(batch.column(0)).sum(axis=0, dtype=np.int64), batch.num_rows)


def _cholesky(gram: np.ndarray, n: int, always_shift: bool) -> np.ndarray:
    """The upper Cholesky factor of ``gram``, shifted if it must be or is not positive definite.

    The shift exceeds the rounding errors of a Gram matrix of ``n`` rows; directions in
    which the rows do not vary at all get it as their only length.
    """
    width = len(gram)
    shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
    if not always_shift:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """The exact sum over all entries of ``(n * x - sums)`` squared; null if it exceeds 64 bits."""
    rough = ((x * float(model.n) - model.sums) ** 2).sum(axis=1)
    if not len(x) or rough.max() < 2.0**62:
        return pa.array(((x * model.n - model.sums) ** 2).sum(axis=1), pa.int64())
    exact = ((x.astype(object) * model.n - model.sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([v if v < 2**63 else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its whitened value and the fit's figures.

    Returns ``key``, ``component`` (from 1), ``n`` (vectors fitted to), ``deviation`` (squared
    distance from the mean times n squared, exact), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the fitted vectors'
    whitened covariance is from the identity).  Repeated rows are all returned.
    """
    found = model.axes.shape[1]
    mean = model.sums / max(model.n, 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_vectors(batch.column(1), model.length, SCALE, LIMIT)
            each = pa.array(np.repeat(np.arange(len(rows)), found))
            count = len(each)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)).take(each),
                 pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(rows))),
                 pa.array(np.full(count, model.n, np.int64)), _deviations(x, model).take(each),
                 pa.array(((x - mean) @ model.axes).ravel()), pa.array(np.tile(model.explained, len(rows))),
                 pa.array(np.full(count, model.identity_error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, vector).mapInArrow(
        run, f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    vectors = embeddings(spark, data_dir)
    return whiten(vectors, fit_whitening(vectors))
