"""Embeddings projected on their principal components, each with variance one.

The distinct vectors, centred, are orthogonalised by shifted Cholesky QR:
every pass adds up the rows' Gram matrix over all tasks, factors it, and the
next pass solves its rows against the factors so far.  The factors' product R
has the same singular values and right singular vectors as the centred rows,
so a small decomposition of R gives the components.  A covariance matrix alone
would lose half of the digits; the repeated passes keep them.

What the tasks send on is a few numbers for each pair of dimensions, however
many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sinks.storage import materialize, run_dir
from crashlens.sources.tables import read_table

#: Vector entries are rounded down to multiples of 1 / GRID, so that equal vectors are told exactly.
GRID = 256
PASSES = 3
EPS = np.finfo(float).eps
#: Exact deviations beyond it don't fit a long.
MOST = 2.0 ** 63


@dataclass
class Whitening:
    """n distinct vectors with these sums; components as columns, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / max(self.n, 1)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def on_grid(rows: DataFrame, name: str, vector: str) -> DataFrame:
    """name and x, the vector on the grid; only vectors without null, infinite or undefined entries.

    All vectors must have one length; of several lengths, the one that most
    rows have counts (the greater of two equally frequent), and the others go.
    """
    whole = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.select(F.col(name).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(whole & (F.size("v") > 0))
    length = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return rows.where(F.size("v") == (length["d"] if length else 0)).select(
        F.col("id").alias(name), F.transform("v", lambda c: F.floor(c * GRID)).alias("x"))


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def added_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of part(rows) over all blocks of rows; kind is the SQL type of its numbers."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in matrices(batches):
            total = part(x).ravel() if total is None else total + part(x).ravel()
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.select("x").mapInArrow(rows, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.orderBy("place").toArrow()["value"].to_numpy()


def solve(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Q with Q @ upper = rows, for an upper triangular matrix."""
    q = np.empty_like(rows)
    for j in range(rows.shape[1]):
        q[:, j] = (rows[:, j] - q[:, :j] @ upper[:j, j]) / upper[j, j]
    return q


def fit_whitening(vectors: DataFrame, most: int) -> Whitening:
    """The up to `most` leading components of the distinct vectors x, each counted once.

    Directions in which the vectors don't vary have no component.  Without
    vectors, or with a single one, there is none at all.
    """
    distinct = materialize(vectors.select("x").distinct(), run_dir(vectors.sparkSession, "distinct-vectors"))
    counted = added_up(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    n, sums = (int(counted[-1]), counted[:-1]) if len(counted) else (0, np.zeros(0, np.int64))
    d = len(sums)
    fitted = Whitening(n, sums, np.zeros((d, 0)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = fitted.centred(x)
        for factor in factors:
            q = solve(q, factor)
        return q.T @ q

    for step in range(PASSES if n > 1 else 0):
        matrix = added_up(distinct, gram, "double").reshape(d, d)
        # The first shift makes up for all rounding in the sum; later ones only keep directions without variance solvable.
        shift = 11 * (n * d + d * (d + 1)) * EPS / 2 if step == 0 else 100 * d * EPS
        factors.append(np.linalg.cholesky(matrix + shift * np.trace(matrix) / (1 if step == 0 else d) * np.eye(d)).T)
    if not factors:
        return fitted
    product = np.eye(d)
    for factor in factors:
        product = factor @ product
    _, scale, directions = np.linalg.svd(product)
    kept = min(most, int(np.count_nonzero(scale > scale[0] * d * EPS)))
    fitted = Whitening(n, sums, directions[:kept].T, scale[:kept] ** 2 / n, float((scale ** 2).sum() / n))

    def squares(x: np.ndarray) -> np.ndarray:
        z = fitted.whiten(x)
        return z.T @ z

    covariance = added_up(distinct, squares, "double").reshape(kept, kept) / n
    fitted.identity_error = float(np.abs(covariance - np.eye(kept)).max(initial=0))
    return fitted


def whitened_vectors(rows: DataFrame, name: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """One row per vector and leading component: its whitened coordinate there.

    rows needs the columns called name and vector; others are ignored.
    Vectors that are null or empty or hold null, infinite or undefined entries
    are left out.  Repeated rows are each returned, but an equal vector counts
    once for the components.  deviation is the exact sum over dimensions of
    (n * x - sum of all x) ** 2, null where it doesn't fit a long; explained is
    the component's share of the variance; identity_error tells how far the
    whitened coordinates' covariance is from the identity matrix.
    """
    vectors = on_grid(rows, name, vector)
    fitted = fit_whitening(vectors, components)
    kept = len(fitted.variances)
    share = fitted.variances / (fitted.total_variance or 1.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in matrices(batches):
            apart = fitted.n * x - fitted.sums
            fits = np.square(apart.astype(float)).sum(axis=1) < MOST
            m = len(x)
            yield pa.RecordBatch.from_arrays([
                batch[0].take(pa.array(np.repeat(np.arange(m), kept))), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), m)),
                pa.array(np.full(m * kept, fitted.n)), pa.array(np.repeat((apart * apart).sum(axis=1), kept), mask=np.repeat(~fits, kept)),
                pa.array(fitted.whiten(x).ravel()), pa.array(np.tile(share, m)), pa.array(np.full(m * kept, fitted.identity_error))],
                [name, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema[name].dataType.simpleString()
    return vectors.mapInArrow(project, f"`{name}` {kind}, component int, n long, deviation long, whitened double, explained double, "
                                       "identity_error double")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened coordinates of all embeddings on their four leading components."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings"))
