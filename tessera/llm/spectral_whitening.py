"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without ever forming it. A block of a few dozen
columns Q goes through passes over the centred vectors, each of which returns ``X'XQ / n``. Between two
Rayleigh-Ritz steps these passes follow the recurrence of a Chebyshev polynomial, which stays small on the
unwanted part of the spectrum and grows fast above it. The iteration ends when the residuals certify every wanted pair.

Vectors are read on a grid of whole numbers, ``floor(scale * entry) + offset``. Equal vectors thus meet whatever
their rounding, and sums and distances are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

#: Grid values beyond this are held there.
GRID_LIMIT = 1 << 48
#: Most matrices that one sum sends to the driver.
MATRICES = 64
#: Bytes of vectors that one task multiplies in each pass.
TASK_BYTES = 1 << 23


def grid_vectors(column: pa.Array, scale: int, offset: int) -> list[bytes | None]:
    """The grid values of each vector as bytes; null for a null vector and for null or non-finite entries."""
    lists = column.cast(pa.list_(pa.float64()))
    lengths = np.asarray(lists.value_lengths().fill_null(0))
    entries = np.asarray(lists.flatten().fill_null(np.nan))
    ends = np.cumsum(lengths)
    with np.errstate(invalid="ignore"):
        values = np.clip(np.floor(entries * scale), -GRID_LIMIT, GRID_LIMIT)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
    good = np.asarray(lists.is_valid()) & (bad[ends] == bad[ends - lengths])
    grid = np.where(np.isfinite(values), values, 0).astype(np.int64) + offset
    return [grid[end - n:end].tobytes() if ok else None for ok, end, n in zip(good, ends.tolist(), lengths.tolist())]


def on_grid(rows: DataFrame, key: str, vector: str, scale: int, offset: int) -> DataFrame:
    """``key`` and ``grid`` (64-bit whole numbers as bytes) of every row with a usable vector."""
    key_type = rows.schema[key].dataType

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(grid_vectors(batch.column(1), scale, offset), pa.binary())], names=["key", "grid"])

    return (rows.select(F.col(key).alias("key"), F.col(vector).alias("grid"))
            .mapInArrow(scan, f"key {key_type.simpleString()}, grid binary").where("grid is not null"))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int64).reshape(-1, dims)


def summed(vectors: DataFrame, dims: int, tasks: int, of: Callable[[np.ndarray], np.ndarray], dtype: type = np.float64) -> np.ndarray:
    """The sum of ``of(batch of vectors)`` over all vectors, which lie in ``tasks`` partitions, flattened.

    Each task sends one matrix. Where there are many tasks, others add them up, and the driver gets 64 at most.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(matrix(batch.column(0), dims)) for batch in batches)
        if np.ndim(total):
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(row, dtype=dtype) for batch in batches for row in batch.column(0).to_pylist())
        if np.ndim(total):
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

    totals = vectors.mapInArrow(scan, "total binary")
    if tasks > MATRICES:
        totals = totals.repartition(MATRICES).mapInArrow(add, "total binary")
    return sum(np.frombuffer(row["total"], dtype=dtype) for row in totals.collect())


@dataclass(frozen=True)
class Whitening:
    """A fitted transform. ``components`` has one unit eigenvector per column, ``variances`` their eigenvalues."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    trace: float
    residual: float
    identity_error: float

    def from_centre(self, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole-number differences from the rounded mean, and n times what is left of the mean."""
        centre = np.array([s // self.n for s in self.sums], dtype=np.int64)
        return grid - centre, np.array([s % self.n for s in self.sums], dtype=np.int64)

    def centred(self, grid: np.ndarray) -> np.ndarray:
        whole, rest = self.from_centre(grid)
        return whole - rest / self.n

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ (self.components / np.sqrt(self.variances))

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Squared distances from the mean times n squared, exact; null where one passes 64 bits."""
        whole, rest = self.from_centre(grid)
        largest = int(np.abs(whole).max(initial=0))
        if max(largest, self.n) * largest * whole.shape[1] >= 1 << 62:
            whole = whole.astype(object)
        squares, mixed, constant = (whole * whole).sum(axis=1), (whole * rest).sum(axis=1), sum(int(r) ** 2 for r in rest)
        exact = [self.n ** 2 * a - 2 * self.n * b + constant for a, b in zip(squares.tolist(), mixed.tolist())]
        return [x if x < 1 << 63 else None for x in exact]


def leading_pairs(times: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, tolerance: float = 2e-14,
                  steps: int = 200) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``wanted`` largest eigenvalues of a covariance, their vectors, and the largest residual relative to its value.

    ``times(Q)`` multiplies the covariance with a block. The block is three times as wide as wanted, which moves the
    damped interval, from 0 to the block's smallest Ritz value, away from the wanted values. The degree is held so low
    that the first vector cannot swamp the others; a leading vector that is certified is taken out of the spectrum.
    The search ends when all residuals are within ``tolerance``, or when rounding stops all progress.
    """
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, min(dims, 3 * wanted))))[0]
    product, before = times(block), np.inf
    for _ in range(steps):
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = np.maximum(values[::-1], 0), turn[:, ::-1]
        block, product = block @ turn, product @ turn
        floor = max(1e-13 * values[0], np.finfo(float).tiny)
        residuals = (np.linalg.norm(product - block * values, axis=0) / np.maximum(values, floor))[:wanted]
        open_ones = np.flatnonzero((residuals > tolerance) & (values[:wanted] > floor))
        worst = residuals[open_ones].max(initial=0)
        if not len(open_ones) or (worst * values[open_ones[0]] < 1e-12 * values[0] and worst > 0.9 * before):
            break
        before, done = worst, open_ones[0]
        known, known_values, half = block[:, :done], values[:done], max(values[-1], floor) / 2

        def damped(x: np.ndarray) -> np.ndarray:
            return (times(x) - known * known_values @ (known.T @ x) - half * x) / half

        growth = np.arccosh(max(values[done] / half - 1, 1 + 1e-9))
        last, block = block, damped(block)
        for _ in range(int(np.clip(np.log(1e8) / growth, 1, 20)) - 1):
            last, block = block, 2 * damped(block) - last
        block = np.linalg.qr(np.hstack([known, block[:, done:]]))[0]
        product = times(block)
    return values[:wanted], block[:, :wanted], float(residuals[values[:wanted] > floor].max(initial=0))


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on each distinct ``grid`` vector once; without any variance there is nothing to fit.

    Vectors of another length than the most frequent one take no part. Directions without variance are no components.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    distinct = vectors.select("grid").distinct().checkpoint()
    usual = distinct.groupBy(F.length("grid").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    if usual is None or not usual["bytes"]:
        return None
    n, dims = usual["count"], usual["bytes"] // 8
    tasks = -(-n * usual["bytes"] // TASK_BYTES)
    total = partial(summed, distinct.where(F.length("grid") == usual["bytes"]).coalesce(tasks), dims, tasks)
    halves = total(lambda x: np.stack([(x >> 24).sum(axis=0), (x & 0xFFFFFF).sum(axis=0)]), np.int64)
    sums = [(high << 24) + low for high, low in zip(halves[:dims].tolist(), halves[dims:].tolist())]
    blank = Whitening(n, sums, np.zeros((dims, 0)), np.zeros(0), 0.0, 0.0, 0.0)
    trace = float(total(lambda x: np.square(blank.centred(x)).sum(keepdims=True))[0]) / n
    if not trace:
        return None

    def times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = blank.centred(x)
            return centred.T @ (centred @ block)

        return total(product).reshape(block.shape) / n

    values, vectors_found, residual = leading_pairs(times, dims, min(components, dims))
    real = values > 1e-12 * values[0]
    model = replace(blank, components=vectors_found[:, real], variances=values[real], trace=trace, residual=residual)
    covariance = total(lambda x: model.whitened(x).T @ model.whitened(x)).reshape(real.sum(), -1) / n
    return replace(model, identity_error=float(np.abs(covariance - np.eye(len(covariance))).max()))


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16, scale: int = 64,
           offset: int = 0) -> DataFrame:
    """``key``, ``whitened`` and the figures of the fit for every row with a usable vector.

    ``whitened`` has one value per component, of mean 0 and variance 1 over the distinct vectors, largest variance
    first. ``explained`` has each component's share of the whole variance. ``n`` is the number of distinct vectors,
    ``deviation`` the exact squared distance from their mean times n squared, ``identity_error`` how far the covariance
    of the whitened vectors is from the identity, and ``residual`` what certifies the components. Rows with a null
    vector, null or non-finite entries or an unusual length are left out; repeated rows and null keys stay. If all
    vectors are equal, or there are none, no rows return.
    """
    gridded = on_grid(rows, key, vector, scale, offset)
    model = fit_whitening(gridded, components)
    schema = (f"`{key}` {rows.schema[key].dataType.simpleString()}, n bigint, deviation bigint, whitened array<double>, "
              "explained array<double>, identity_error double, residual double")
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    dims = len(model.sums)
    explained = (model.variances / model.trace).tolist()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = matrix(batch.column(1), dims)
            yield pa.record_batch([batch.column(0), pa.array(model.deviations(grid), pa.int64()), pa.array(list(model.whitened(grid)), pa.list_(pa.float64()))],
                                  names=[key, "deviation", "whitened"])

    found = gridded.where(F.length("grid") == 8 * dims).mapInArrow(scan, f"`{key}` {rows.schema[key].dataType.simpleString()}, deviation bigint, whitened array<double>")
    return found.select(key, F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened", F.array(*map(F.lit, explained)).alias("explained"),
                        F.lit(model.identity_error).alias("identity_error"), F.lit(model.residual).alias("residual"))
