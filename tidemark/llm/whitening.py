"""Whitening of embeddings: uncorrelated components of unit variance, by shifted CholeskyQR.

The rows, centred, form a matrix A that is far too tall for one machine.  A
distributed pass sums its Gram matrix, whose Cholesky factor R turns A into
nearly orthogonal rows Q through triangular solves; a shift of the Gram matrix
keeps the factorisation possible where dimensions depend on each other.  Further
passes over Q correct what rounding and the shift left.  All factors together
satisfy A = QR, so the singular vectors of the small R are the components, as
exact as if A had been decomposed itself, which its Gram matrix alone would not give.

Entries are laid on a grid of ``STEPS`` steps a unit, so that sums are exact and
the same in any order, and equal vectors count once in the fit: a vector stored a
million times would otherwise be its own component.

Left out are vectors that are null, hold a null, NaN or infinite entry or one
beyond 2**52 steps, or are not as long as most others.  Dimensions without
variance of their own give no components; neither do fewer than two different
vectors.  Rows with equal or null ids are whitened one by one.  An empty table
gives no rows, other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import written
from tidemark.tables import read_table

STEPS = 256
COMPONENTS = 4
# Singular values below this share of the largest are rounding, not variance.
LEAST_SHARE = 1e-10


@dataclass(frozen=True)
class Whitening:
    """What one pass over the vectors needs: small arrays, whatever the number of rows."""

    count: int              # different vectors in the fit
    sums: np.ndarray        # of each dimension over them, as Python integers
    directions: np.ndarray  # one unit vector a column, by falling variance
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return spread(vectors, self.count, self.sums).astype(np.float64) / self.count

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)


def spread(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count * vectors - sums``, exactly: as 64-bit integers where they fit, else as Python's."""
    largest = count * int(np.abs(vectors).max(initial=0)) + max(map(abs, sums.tolist()), default=0)
    return vectors * count - sums.astype(np.int64) if largest < 1 << 62 else vectors.astype(object) * count - sums


def squared_lengths(rows: np.ndarray) -> list[int]:
    """The sum of squares of each row of integers, exactly."""
    largest = int(np.abs(rows).max(initial=0))
    return (rows ** 2 if largest ** 2 * rows.shape[1] < 1 << 62 else rows.astype(object) ** 2).sum(axis=1).tolist()


def matrix(column: pa.Array) -> np.ndarray:
    """A batch's vectors, one a row."""
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def on_grid(embeddings: DataFrame, vector: str, *keep: str) -> DataFrame:
    """``keep`` and ``steps``, the vector on the grid, of all rows that can be whitened."""
    usable = F.forall(vector, lambda entry: F.coalesce(F.abs(entry) < (1 << 52) / STEPS, F.lit(False)))
    rows = embeddings.where(F.col(vector).isNotNull() & usable)
    usual = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size(vector) == (usual["length"] if usual else 0)).where(F.size(vector) > 0)
    return rows.select(*keep, F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS).cast("long")).alias("steps"))


def gram(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The Gram matrix of ``rows_of(vectors)``, summed in the executors; ``width`` squared numbers reach the driver."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                rows = rows_of(matrix(batch.column(0)))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["cells"])

    cells = vectors.mapInArrow(summed, "cells array<double>").select(F.posexplode("cells").alias("cell", "part"))
    found = cells.groupBy("cell").agg(F.sum("part").alias("whole")).orderBy("cell").collect()
    return np.array([row["whole"] for row in found]).reshape(width, width)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Find the ``components`` directions of largest variance of the different ``steps`` in ``vectors``, a written table."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                # Entries have 52 bits: summed in two halves, no batch is long enough to leave 64.
                rows = matrix(batch.column(0))
                sums = (rows >> 26).sum(axis=0).astype(object) * (1 << 26) + (rows & (1 << 26) - 1).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64()), pa.array([list(map(str, sums))], pa.list_(pa.string()))],
                                                 names=["n", "sums"])

    parts = vectors.mapInArrow(added, "n long, sums array<string>").select("n", F.posexplode("sums").alias("place", "part"))
    found = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("whole")).orderBy("place").collect()
    if not found or found[0]["n"] < 2:
        return None
    count, sums = found[0]["n"], np.array([int(row["whole"]) for row in found], dtype=object)
    size = len(sums)
    plain = Whitening(count, sums, np.eye(size), np.ones(size), float(size))

    factors: list[np.ndarray] = []

    def orthogonal(rows: np.ndarray) -> np.ndarray:
        rows = plain.centred(rows).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    whole, left = np.eye(size), np.inf
    while True:
        found = gram(vectors, orthogonal, size)
        # How far R'R still is from A'A.  Once a pass no longer halves it, only rounding is left.
        now = np.abs(whole.T @ (found - np.eye(size)) @ whole).max()
        if now == 0 or now > left / 2:
            break
        left = now if factors else np.inf
        factors.append(shifted_cholesky(found, count, first=not factors))
        whole = factors[-1] @ whole
    _, values, directions = np.linalg.svd(whole)
    kept = int((values[:components] > LEAST_SHARE * values[0]).sum()) if values[0] > 0 else 0
    # Either sign is right; the largest entry is made positive, so that reruns agree.
    directions = directions[:kept].T
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(kept)])
    return Whitening(count, sums, directions, values[:kept] ** 2 / count, float((values ** 2).sum()) / count) if kept else None


def shifted_cholesky(found: np.ndarray, count: int, first: bool) -> np.ndarray:
    """The upper factor of a Gram matrix, shifted by its rounding error on the first pass and wherever it is singular."""
    size = len(found)
    shift = 11 * (count * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.trace(found)
    shift = min(shift, 1e-3 * np.trace(found)) or 1.0
    if not first:
        try:
            return np.linalg.cholesky(found).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(found + shift * np.eye(size)).T


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity: zero but for rounding."""
    with_ones = lambda rows: np.column_stack([model.transform(rows), np.ones(len(rows))])
    moments = gram(vectors, with_ones, len(model.variances) + 1) / model.count
    means = moments[-1, :-1]
    return float(np.abs(moments[:-1, :-1] - np.outer(means, means) - np.eye(len(means))).max())


def whiten(rows: DataFrame, model: Whitening, key: str) -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` of every row of ``rows(key, steps)``.

    ``deviation`` is the squared distance from the mean times the squared number
    of vectors in the fit, which makes it a whole number.
    """
    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column(1))
                deviations = pa.array(map(str, squared_lengths(spread(vectors, model.count, model.sums))), pa.string())
                values = pa.array(list(model.transform(vectors)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), deviations, values], names=[key, "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    found = rows.select(key, "steps").mapInArrow(transformed, f"`{key}` {kind}, deviation string, whitened array<double>")
    return found.withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)"))


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every vector of the ``embeddings`` table, with how well they fit."""
    rows = on_grid(read_table(spark, folder, "embeddings"), "embedding", "vec_id")
    fitted = written(rows.select("steps").distinct(), "whitening-vectors")
    model = fit_whitening(fitted)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(value / model.total_variance)) for value in model.variances])
    return (whiten(rows, model, "vec_id")
            .select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(identity_error(fitted, model)).alias("identity_error")))
