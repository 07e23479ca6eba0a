"""Whitened components of embeddings, with eigenvectors found by contour integration.

Vectors are read as integers (``SCALE`` steps a unit, rounded down), so that
counts, sums and products over the whole table are exact.  The mean and the
covariance are taken over the distinct vectors; Spark adds them up from one
small matrix per partition, centred before multiplying.

Only the covariance, whose size depends on the dimension alone, comes to the
driver.  Its leading eigenpairs are found by FEAST: a quadrature over a circle
in the complex plane, each point of which is one shifted solve, projects
random vectors onto the eigenvectors of an interval; Rayleigh-Ritz extracts
them; repeating this sharpens them.  The signs of the pivots of a shifted
factorisation count the eigenvalues above the shift, which places the interval
and proves that none in it was missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import share_package
from cadence.sources.snapshots import fresh_folder

SCALE = 256
#: Points of the quadrature on the upper half of the circle.
POINTS = 8
MAX_SWEEPS = 40
PIVOT_BLOCK = 32
#: Eigenvalues closer than this, as a share of the largest possible one, are extracted together.
CLOSE = 1e-4
_EPS = np.finfo(float).eps


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``shift``: the positive pivots of the shifted matrix.

    Pivots are taken a block at a time, as the eigenvalues of blocks on the diagonal.
    """
    tiny = (np.abs(matrix).max() or 1.0) * _EPS * len(matrix)
    left = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(left):
        pivots, turned = np.linalg.eigh(left[:PIVOT_BLOCK, :PIVOT_BLOCK])
        # A pivot of almost nothing stands for a shift moved by rounding.
        pivots = np.where(np.abs(pivots) < tiny, -tiny, pivots)
        positive += int((pivots > 0).sum())
        across = left[PIVOT_BLOCK:, :PIVOT_BLOCK] @ turned
        left = left[PIVOT_BLOCK:, PIVOT_BLOCK:] - (across / pivots) @ across.T
    return positive


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, expected: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``expected`` eigenvalues in ``(low, high]``, falling, and their unit eigenvectors in columns.

    ``expected`` is checked by counting.  Raises ``ArithmeticError`` unless just so many converge to ``tolerance``.
    """
    size = len(matrix)
    if count_above(matrix, low) - count_above(matrix, high) != expected:
        raise ArithmeticError(f"not {expected} eigenvalues between {low} and {high}")
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(0.5j * np.pi * (1 - nodes))
    centre, radius = (low + high) / 2, (high - low) / 2
    shifted = [(centre + radius * t) * np.eye(size) - matrix for t in turn]
    block = np.random.default_rng(0).standard_normal((size, min(size, expected + expected // 2 + 2)))
    best = np.inf
    for _ in range(MAX_SWEEPS):
        projected = sum(w * (t * np.linalg.solve(s, block)).real for w, t, s in zip(weights, turn, shifted))
        basis = np.linalg.qr(projected)[0]
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ mixed
        errors = np.abs(matrix @ block - block * values).max(axis=0)
        # The columns beyond those expected are noise, whose values may fall anywhere.
        inside = np.flatnonzero((values > low) & (values <= high))
        inside = np.sort(inside[np.argsort(errors[inside])][:expected])[::-1]
        error = errors[inside].max() if len(inside) == expected else np.inf
        if error <= tolerance and error >= best / 2:
            return values[inside], block[:, inside]
        best = min(best, error)
    raise ArithmeticError(f"{len(inside)} of {expected} eigenvalues between {low} and {high}, error {error}")


def eigenvalue_place(matrix: np.ndarray, number: int, high: float, width: float) -> float:
    """About where the eigenvalue ``number`` (from 1, falling) of a covariance is, to ``width``, by counting."""
    low = 0.0
    while high - low > width:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
    return (low + high) / 2


def leading_eigenpairs(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above rounding error, falling, and their unit eigenvectors in columns.

    Counting locates the largest eigenvalue and the next one.  Half of the way
    between them bounds the interval around the largest; those too close to part
    share an interval.  What was found is then taken out of the matrix, so that
    small eigenvalues are told apart as well as large ones.
    """
    size, left = len(covariance), covariance
    floor = 8 * size * _EPS * np.abs(covariance).sum(axis=1).max(initial=0)
    values, vectors = np.zeros(0), np.zeros((size, 0))
    while len(values) < count and (above := count_above(left, floor) if floor > 0 else 0):
        high = np.abs(left).sum(axis=1).max() * (1 + 1e-6)
        width = CLOSE * high
        together, top = 1, eigenvalue_place(left, 1, high, width / 16)
        bottom = top
        while together < above and bottom - (after := eigenvalue_place(left, together + 1, bottom + width, width / 16)) < width:
            together, bottom = together + 1, after
        room = (bottom - (after if together < above else 0.0)) / 2
        found, directions = eigenpairs_between(left, bottom - room, top + room, together, floor)
        # Rounding leaves a trace of the larger ones in small ones; a factorisation in order removes it.
        within, scale = np.linalg.qr(np.append(vectors, directions, axis=1))
        directions = (within * np.sign(np.diag(scale)))[:, len(values) :]
        values, vectors = np.append(values, found), np.append(vectors, directions, axis=1)
        left = left - (directions * found) @ directions.T
    values, vectors = values[:count], vectors[:, :count]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])


@dataclass(frozen=True)
class Whitening:
    """What whitening learned: ``n`` distinct vectors, their ``sums``, eigenvalues, projections, shares of variance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The whitened components (columns) of integer vectors (rows)."""
        near = np.rint(self.sums / self.n).astype(np.int64)
        rest = (self.sums - self.n * near) / self.n
        return ((x - near).astype(float) - rest) @ (self.vectors / np.sqrt(self.values))


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("x")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all partitions of the array that ``part`` makes of some rows; only that sum reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                here = part(_vectors(batch)).ravel()
                total = here if total is None else total + here
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    kind = "long" if part(np.zeros((1, 1), dtype=np.int64)).dtype == np.int64 else "double"
    cells = vectors.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toPandas().sort_values("cell")
    return found["value"].to_numpy()


def scaled(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` that have a vector of finite entries only, with it as integers in column ``x``."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(SCALE))).cast("long"))
    return rows.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0)).withColumn("x", whole)


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn the leading ``components`` from the distinct vectors ``x``, all of one length; None without any."""
    sums = _added_up(vectors, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]).astype(np.int64))
    if not len(sums):
        return None
    n, sums = int(sums[0]), sums[1:]
    near = np.rint(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        away = (x - near[: x.shape[1]]).astype(float)
        return away.T @ away

    rest = (sums - n * near) / n
    covariance = _added_up(vectors, products).reshape(len(sums), -1) / n - np.outer(rest, rest)
    values, directions = leading_eigenpairs(covariance, components)
    return Whitening(n, sums, values, directions, values / (np.trace(covariance) or 1.0))


def whiten(rows: DataFrame, components: int = 4) -> DataFrame:
    """The leading whitened components of every row of ``rows`` (``vec_id``, ``embedding``).

    Returns a row per vector and component: ``vec_id, component`` (from 1, by
    falling variance), ``n`` distinct vectors, ``deviation`` (squared distance
    of n times the vector from the sum of all, exact, null beyond a long),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``
    (how far the covariance of the whitened vectors is from the identity).

    Vectors that are null, empty, or hold a null or an entry that isn't finite
    are left out.  So are those of another length than most (of equally many,
    the longer).  Repeated rows are all returned, and count once in the fit.
    Directions without variance have no component: a table whose vectors are
    all equal gives no rows.
    """
    spark = rows.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = scaled(rows.select("vec_id", "embedding")).select("vec_id", "x")
    folder = fresh_folder(spark, "whitening")
    usable.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    of_length = F.size("x") == lengths["size"]
    distinct = distinct.where(of_length)
    model = fit(distinct, components)
    k = len(model.values)
    if k == 0:
        return spark.createDataFrame([], schema)

    def outer(x: np.ndarray) -> np.ndarray:
        white = model.apply(x) if x.shape[1] == len(model.sums) else np.zeros((1, k))
        return white.T @ white

    identity_error = float(np.abs(_added_up(distinct, outer).reshape(k, k) / model.n - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _vectors(batch)
            away = model.n * x - model.sums
            # Wraps around like a long does, so it is exact whenever the result fits.
            deviation = (away * away).sum(axis=1)
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * k, model.n)),
                    pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)),
                    pa.array(model.apply(x).ravel()),
                    pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(len(x) * k, identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return usable.where(of_length).mapInArrow(run, schema)


def whitened_query(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of all embeddings; see :func:`whiten`."""
    share_package(spark)
    return whiten(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
