"""Whitened principal components of embeddings.

The covariance is summed up by Spark, centred before multiplying. Its eigenvectors are found by spectral
divide and conquer: the polar factor of the matrix less a shift has the eigenvalues 1 and -1, so it gives
the projectors on the directions above and below the shift, and each side is split again until single
directions are left. The polar factor comes from the Halley iteration with dynamic weights, which needs
QR factorisations only. These matrices have the size of one vector squared. The components then go to all
tasks, which whiten their rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicohort.llm.tables import saved

#: Entries are kept as whole numbers of this part of one.
SCALE = 256
#: Vectors that a task works on at a time.
ROWS = 2048
EPS = float(np.finfo(float).eps)


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the polar decomposition of a symmetric matrix that isn't singular."""
    x, low, unit = a / np.linalg.norm(a), EPS / 8, np.eye(len(a))
    for _ in range(30):
        # The weights that bring all singular values between low and 1 nearest to 1.
        d = np.cbrt(4 * (1 - low**2) / low**4)
        first = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.concatenate([np.sqrt(third) * x, unit]))
        after = second / third * x + (first - second / third) / np.sqrt(third) * q[: len(a)] @ q[len(a) :].T
        low, moved, x = min(1.0, low * (first + second * low**2) / (1 + third * low**2)), np.linalg.norm(after - x), (after + after.T) / 2
        if moved < np.cbrt(EPS) and 1 - low < 10 * EPS:
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bases of the directions with eigenvalues above and below a shift near the mean eigenvalue."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    pick = np.random.default_rng(size)
    for shift in mean + spread * np.concatenate([[0], pick.uniform(-0.5, 0.5, 50)]):
        above = (polar(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(above))
        # A shift that hits an eigenvalue gives no projector.
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
            basis, _ = np.linalg.qr(above @ pick.standard_normal((size, rank)))
            basis, _ = np.linalg.qr(above @ basis)
            return basis, np.linalg.qr(basis, mode="complete")[0][:, rank:]
    raise ArithmeticError("the matrix could not be split")


def components(a: np.ndarray, basis: np.ndarray | None = None, size: float | None = None) -> Iterator[tuple[float, np.ndarray]]:
    """Eigenvalues of a symmetric matrix and their unit eigenvectors, the largest first.

    Directions below those asked for are never split. Equal eigenvalues share their directions in any way.
    """
    basis, size = np.eye(len(a)) if basis is None else basis, np.linalg.norm(a) if size is None else size
    part = basis.T @ a @ basis
    part, mean = (part + part.T) / 2, np.trace(part) / len(part)
    if np.linalg.norm(part - mean * np.eye(len(part))) <= 4 * EPS * size * len(a):
        yield from ((float(v @ a @ v), v) for v in basis.T)
        return
    for half in _halves(part):
        yield from components(a, basis @ half, size)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS))


def _total(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray:
    """The sum of ``of`` over all rows, which it gets as matrices of ``x``; exact for whole numbers."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in _pieces(batches):
            total = total + of(_matrix(batch.column("x"))).ravel()
        if np.ndim(total):
            yield pa.record_batch({"at": np.arange(len(total)), "value": total})

    kind = "decimal(38,0)" if whole else "double"
    sums = rows.select("x").mapInArrow(add, f"at bigint, value {'bigint' if whole else 'double'}").groupBy("at").agg(F.sum(F.col("value").cast(kind)).alias("value"))
    return np.array([int(r.value) if whole else r.value for r in sums.orderBy("at").collect()])


def _squared(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum of (n * x - sums)^2 over each row."""
    most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if most * most * x.shape[1] < 1 << 63:
        away = n * x - sums.astype(np.int64)
        return pa.array(np.einsum("ij,ij->i", away, away)).cast(pa.decimal128(38, 0))
    return pa.array([sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x], type=pa.decimal128(38, 0))


def whitened_components(vectors: DataFrame, number: int = 4, key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Each vector's values on the ``number`` strongest components, with variance 1 each.

    Entries become whole numbers, 256ths rounded down. Components are fitted to the distinct vectors, each
    counted once. Returns a row for each vector and component: ``key``, ``component`` (from 1), ``n`` (distinct
    vectors), ``deviation`` (exact: the squared distance from the mean, times n squared), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the covariance of the
    whitened distinct vectors is from the identity, at most, the same in all rows).

    Vectors that are null, empty, or have null or non-finite entries are left out, and so are those whose
    length is not the most frequent one (the larger of equally frequent ones). Directions without variance
    have no component, so a single distinct vector gives no rows. Rows that repeat a key get rows each.
    """
    values = F.col(embedding).cast("array<double>")
    usable = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(usable & (F.size(values) > 0)).select(F.col(key).alias("key"), F.transform(values, lambda v: F.floor(v * SCALE).cast("bigint")).alias("x"))
    rows = saved(rows, "whole-vectors")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = f"key {rows.schema['key'].dataType.simpleString()}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    none = vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    if not length:
        return none
    rows = rows.where(F.size("x") == length["length"])
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    n, sums = distinct.count(), _total(distinct, lambda x: x.sum(axis=0), whole=True)
    mean = np.array([float(s) / n for s in sums])
    covariance = _total(distinct, lambda x: (x - mean).T @ (x - mean)).reshape(len(mean), -1) / n
    least = EPS * len(mean) * np.trace(covariance)
    found = [(e, v) for e, v in islice(components(covariance), number) if e > least]
    if not found:
        return none
    to_white = np.stack([v / np.sqrt(e) for e, v in found], axis=1)

    def second(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ to_white
        return np.concatenate([white.T @ white, white.sum(axis=0)[None]])

    moments = _total(distinct, second).reshape(-1, len(found)) / n
    error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(found))).max())
    explained = np.array([e for e, _ in found]) / np.trace(covariance)

    def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            x, each = _matrix(batch.column("x")), np.repeat(np.arange(batch.num_rows), len(found))
            size = len(each)
            yield pa.record_batch(
                [
                    batch.column("key").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, len(found) + 1, dtype=np.int32), batch.num_rows)),
                    pa.repeat(n, size),
                    _squared(x, n, sums).take(pa.array(each)),
                    pa.array(((x - mean) @ to_white).ravel()),
                    pa.array(np.tile(explained, batch.num_rows)),
                    pa.repeat(error, size),
                ],
                names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(whiten, schema).withColumnRenamed("key", key)
