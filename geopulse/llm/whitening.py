"""Whitening embeddings: uncorrelated components of equal spread, from exact sums.

Vectors become whole numbers, so that sums over any number of machines are exact.
The covariance comes from squares alone: the variance of the sum of two dimensions,
less their own variances, is twice their covariance. So one pass adds up the
squares of every dimension and of every sum of two, and the matrix is put together
from these. Its eigenvectors are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import stored

#: Steps of a vector's entries between two whole numbers.
SCALE = 256
#: Components whose share in the variance is smaller than this have no direction of their own.
LEAST_SHARE = 1e-12


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """The entries times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """A list column as rows of ``size`` numbers; missing ones at the end are 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(vectors), size), np.int64)
    found[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return found


def exact(values: np.ndarray, rows: int) -> np.ndarray:
    """``values`` as Python's unbounded numbers if squares of their sums over ``rows`` could exceed 64 bits."""
    most = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))
    return values.astype(object) if 4 * most**2 * max(rows, 1) >= 1 << 62 else values


def sums(fit: DataFrame, size: int) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(size, object)
        for batch in batches:
            x = matrix(batch["x"], size)
            count, total = count + len(x), total + exact(x, len(x)).sum(axis=0)
        yield sent(range(size + 1), [count, *total])

    found = dict(added(fit, add))
    return found[0], [found[i + 1] for i in range(size)]


def sent(places: range, totals: list) -> pa.RecordBatch:
    values = pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), values], ["place", "total"])


def added(fit: DataFrame, add) -> list[tuple[int, int]]:
    """The totals that ``add`` finds in each task, summed for each place."""
    found = fit.mapInArrow(add, "place int, total decimal(38, 0)").groupBy("place").agg(F.sum("total").alias("total"))
    return [(r["place"], int(r["total"])) for r in found.collect()]


def covariance(fit: DataFrame, n: int, total: list[int]) -> np.ndarray:
    """The covariance matrix of the vectors, divisor ``n``, from variances of dimensions and of their sums in pairs."""
    size = len(total)
    centre = [t // n for t in total]
    rest = [t - n * c for t, c in zip(total, centre)]  # what whole-numbered centres leave over
    pairs = [(i, j) for i in range(size) for j in range(i, size)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = [np.zeros(size - i, object) for i in range(size)]
        for batch in batches:
            y = matrix(batch["x"], size) - np.array(centre)
            y = exact(y, len(y))
            for i in range(size):
                both = y[:, i:] + y[:, i : i + 1]
                both[:, 0] = y[:, i]  # the dimension itself comes first
                squares[i] = squares[i] + (both * both).sum(axis=0)
        yield sent(range(len(pairs)), np.concatenate(squares).tolist())

    squares = dict(added(fit, add))
    variance = {}  # times n squared, exactly
    for place, (i, j) in enumerate(pairs):
        variance[i, j] = n * squares[place] - (rest[i] if i == j else rest[i] + rest[j]) ** 2
    result = np.zeros((size, size))
    for i, j in pairs:
        both = 2 * variance[i, i] if i == j else variance[i, j] - variance[i, i] - variance[j, j]
        result[i, j] = result[j, i] = both / (2 * n * n)
    return result


@dataclass
class Whitening:
    """What :func:`fit_whitening` learns; ``axes`` has a row for each component, already divided by its spread."""

    scale: int
    n: int
    total: list[int]
    axes: np.ndarray
    explained: list[float]
    identity_error: float = 0.0


def project(x: np.ndarray, fitted: Whitening) -> np.ndarray:
    centre = np.array([t // fitted.n for t in fitted.total])
    rest = np.array([t % fitted.n / fitted.n for t in fitted.total])
    return ((x - centre) - rest) @ fitted.axes.T


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = 4, scale: int = SCALE) -> Whitening | None:
    """Learn the ``components`` directions of largest variance from the distinct vectors of ``df``.

    Vectors that are null or hold null or non-finite entries don't count, and equal ones
    count once. Shorter vectors than the longest count as if zeros followed. There are fewer
    components if the vectors spread in fewer directions, and none (``explained`` is empty) if
    all are equal. Without any vector the result is None. ``identity_error`` is measured: the
    largest difference between the covariance of the whitened vectors and the identity.
    """
    fit = stored(df.where(usable(vector)).select(whole_numbers(vector, scale).alias("x")).distinct(), "distinct-vectors")
    size = fit.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return None
    n, total = sums(fit, size)
    matrix_ = covariance(fit, n, total)
    values, vectors = np.linalg.eigh(matrix_)
    trace = float(np.trace(matrix_))
    best = [i for i in np.argsort(values)[::-1][:components] if values[i] > LEAST_SHARE * trace]
    axes = (vectors[:, best] / np.sqrt(values[best])).T
    fitted = Whitening(scale, n, total, axes, [float(values[i] / trace) for i in best])
    k = len(best)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((k + 1, k + 1))
        for batch in batches:
            w = project(matrix(batch["x"], size), fitted)
            w = np.column_stack([w, np.ones(len(w))])
            found += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range((k + 1) ** 2), pa.int32()), pa.array(found.ravel())], ["place", "total"])

    if k:
        rows = fit.mapInArrow(moments, "place int, total double").groupBy("place").agg(F.sum("total").alias("t")).collect()
        found = np.array([r["t"] for r in sorted(rows)]).reshape(k + 1, k + 1) / n
        spread = found[:k, :k] - np.outer(found[k, :k], found[k, :k])
        fitted.identity_error = float(np.abs(spread - np.eye(k)).max())
    return fitted


def whiten(df: DataFrame, fitted: Whitening, vector: str = "embedding") -> DataFrame:
    """The rows of ``df`` with a usable vector, with ``whitened`` and ``deviation``.

    ``whitened`` holds the value of each component. ``deviation`` is the exact sum of
    ``(n * x - total) ** 2`` over all dimensions, null where it exceeds 64 bits. Columns of
    the input of these names are replaced.
    """
    size = len(fitted.total)

    @F.arrow_udf("struct<whitened: array<double>, deviation: bigint>")
    def values(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors, size)
        w = project(x, fitted)
        most = max([0, *(abs(fitted.n * int(e) - t) for e in (x.max(initial=0), x.min(initial=0)) for t in fitted.total)])
        small = most**2 * size < 1 << 62
        from_mean = (x if small else x.astype(object)) * fitted.n - np.array(fitted.total, None if small else object)
        squares = [d if d < 1 << 63 else None for d in (from_mean * from_mean).sum(axis=1).tolist()]
        ends = pa.array(np.arange(len(w) + 1) * w.shape[1], pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(w.ravel())), pa.array(squares, pa.int64())], ["whitened", "deviation"]
        )

    own = [F.col(c) for c in df.columns if c not in ("whitened", "deviation")]
    found = df.where(usable(vector)).select(*own, values(whole_numbers(vector, fitted.scale)).alias("__found"))
    return found.select(*own, "__found.whitened", "__found.deviation")
