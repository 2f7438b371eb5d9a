"""Whitening of embeddings: uncorrelated coordinates of unit variance.

Entries are read on an integer grid, so sums over any number of vectors are
exact and do not depend on how Spark deals out the rows.

1. Each distinct vector counts once.  Sums give the mean of every dimension.
2. Tasks multiply the centred vectors and Spark adds up the products: the
   scatter.  Only this table, a row for each pair of dimensions, leaves Spark.
3. A Cholesky factorisation that always takes the largest remaining variance
   next turns the scatter into a triangular factor and drops what is only
   rounding noise.
4. Jacobi rotations of the factor's columns make them orthogonal.  Their squared
   lengths are the eigenvalues, their directions the components.

Defined results: a vector that is null or holds a null or non-finite entry is
left out.  Shorter vectors are filled up with zeros.  Directions without any
variance give no component, so equal vectors alone, or none, give no rows.
Entries beyond the range of a long are taken as its ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import stored

STEPS_PER_UNIT = 256
MOST_SWEEPS = 60


@dataclass
class Whitening:
    """``components`` has a unit vector in each column, by falling eigenvalue."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    @property
    def centre(self) -> list[int]:
        """The mean of each dimension, to the nearest whole number."""
        return [round(Fraction(total, self.n)) for total in self.sums]

    def first(self, count: int) -> Whitening:
        return Whitening(self.n, self.sums, self.components[:, :count], self.eigenvalues[:count], self.variance)

    def project(self, moved: np.ndarray) -> np.ndarray:
        """Whitened coordinates of vectors from which ``centre`` is already taken."""
        rest = np.array([float(Fraction(total, self.n) - middle) for total, middle in zip(self.sums, self.centre)])
        return (moved - rest) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, moved: np.ndarray) -> list[int | None]:
        """The exact squared distance of each vector from the mean, times n squared; null beyond a long."""
        rest = [total - self.n * middle for total, middle in zip(self.sums, self.centre)]
        largest = self.n * int(np.abs(moved).max(initial=0)) + max(map(abs, rest), default=0)
        kind = np.int64 if len(rest) * largest**2 < 1 << 63 else object
        found = ((self.n * moved.astype(np.int64).astype(kind) - np.array(rest, dtype=kind))**2).sum(axis=1)
        return [int(value) if value < 1 << 63 else None for value in found]


def on_grid(vectors: DataFrame) -> DataFrame:
    """vec_id and ``x``, the vector in whole steps of 1/256, all of one length."""
    finite = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = vectors.select("vec_id", "embedding").filter(F.col("embedding").isNotNull() & finite)
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))
    return rows.select("vec_id", F.concat(steps, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding"))).alias("x"))


def _matrix(x: pa.ListArray, centre: list[int]) -> np.ndarray:
    """The vectors of a batch without the centre; whole numbers, exact up to 2**53."""
    values = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), len(centre))
    return (values - np.array(centre, dtype=np.int64)).astype(np.float64)


def _sum_of_products(points: DataFrame, centre: list[int], prepare: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The products of all pairs of columns of ``prepare(vectors)``, summed over all vectors."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for held in batches:
            values = prepare(_matrix(held.column("x"), centre))
            total += values.T @ values
        yield pa.RecordBatch.from_pydict({"cell": np.arange(width * width), "value": total.ravel()})

    summed = points.select("x").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(width * width)
    result[summed.column("cell").to_numpy()] = summed.column("value").to_numpy()
    return result.reshape(width, width)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T = matrix, triangular up to the order of its rows.

    Each column removes the largest remaining diagonal entry.  The factor ends
    where only rounding errors of the first one remain.
    """
    rest, columns = matrix.astype(np.float64), []
    noise = len(rest) * np.finfo(np.float64).eps * np.diag(rest).max(initial=0)
    open_ = np.ones(len(rest), dtype=bool)
    while open_.any():
        pivot = int(np.argmax(np.where(open_, np.diag(rest), -np.inf)))
        if rest[pivot, pivot] <= noise:
            break
        column = np.where(open_, rest[:, pivot], 0) / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        open_[pivot] = False
        columns.append(column)
    return np.array(columns).T.reshape(len(rest), len(columns))


def _rounds(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of columns once, in rounds in which no column occurs twice."""
    order = np.arange(count + count % 2)
    for _ in range(len(order) - 1):
        one, other = order[:len(order) // 2], order[len(order) // 2:][::-1]
        real = (one < count) & (other < count)
        yield one[real], other[real]
        order = np.concatenate([order[:1], order[-1:], order[1:-1]])


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate the columns of a matrix in pairs until all are orthogonal, the longest first."""
    columns = factor.T.copy()
    for _ in range(MOST_SWEEPS):
        turned = False
        for one, other in _rounds(len(columns)):
            a, b = columns[one], columns[other]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            slanted = np.abs(ab) > 4 * np.finfo(np.float64).eps * np.sqrt(aa * bb)
            if not slanted.any():
                continue
            turned = True
            ratio = (bb - aa) / (2 * np.where(slanted, ab, 1))
            tangent = np.where(slanted, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)[:, None]
            cosine = 1 / np.hypot(1, tangent)
            columns[one], columns[other] = cosine * (a - tangent * b), cosine * (tangent * a + b)
        if not turned:
            break
    return columns[np.argsort(-(columns**2).sum(axis=1), kind="stable")].T


def learn_whitening(points: DataFrame) -> Whitening:
    """All components of a table of distinct vectors ``x`` of one length."""
    n = points.count()
    found = points.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(19,0)")).alias("total")).orderBy("pos").collect()
    model = Whitening(n, [int(row["total"]) for row in found], np.zeros((len(found), 0)), np.zeros(0), 0.0)
    if not found:
        return model
    scatter = _sum_of_products(points, model.centre, lambda moved: moved, len(found))
    rest = [total - n * middle for total, middle in zip(model.sums, model.centre)]
    covariance = np.array([[(n * int(value) - a * b) / n**2 for value, b in zip(row, rest)] for row, a in zip(scatter, rest)])
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (columns**2).sum(axis=0)
    return Whitening(n, model.sums, columns / np.sqrt(eigenvalues), eigenvalues, float(np.trace(covariance)))


def identity_error(points: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    width = len(model.eigenvalues) + 1
    sums = _sum_of_products(points, model.centre, lambda moved: np.column_stack([np.ones(len(moved)), model.project(moved)]), width)
    means = sums[0, 1:] / model.n
    return float(np.abs(sums[1:, 1:] / model.n - np.outer(means, means) - np.eye(width - 1)).max(initial=0))


def whiten(vectors: DataFrame, count: int = 4) -> DataFrame:
    """A row for each vector and each of the first ``count`` components.

    ``whitened`` is the coordinate, ``explained`` the component's share of the
    variance, ``deviation`` the exact squared distance from the mean times the
    square of ``n``, the number of distinct vectors.
    """
    rows = on_grid(vectors)
    points = stored(rows.select("x").distinct())
    model = learn_whitening(points).first(count)
    error = identity_error(points, model) if len(model.eigenvalues) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in batches:
            moved = _matrix(held.column("x"), model.centre)
            width = len(model.eigenvalues)
            yield pa.RecordBatch.from_pydict({
                "vec_id": held.column("vec_id"), "deviation": pa.array(model.deviations(moved), pa.int64()),
                "whitened": pa.ListArray.from_arrays(np.arange(len(held) + 1, dtype=np.int32) * width, model.project(moved).ravel())})

    kind = rows.schema["vec_id"].dataType.simpleString()
    explained = F.array(*[F.lit(float(value / model.variance)) for value in model.eigenvalues]).cast("array<double>")
    return (rows.mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
