"""Whitening vectors with eigenvectors refined to double precision.

Spark sums the covariance; only a square matrix of the vectors' width reaches
the driver.  Its eigenvectors are first found in single precision and then
corrected by the matrix-multiplication iterations of Ogita and Aishima in the
highest precision of the platform.  Eigenvalues too close to be told apart by
an iteration form a cluster, whose eigenvectors a small eigenproblem within
their own subspace separates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.tables import stored
from parcelkit.llm.vectors import finite_vectors, matrix

WHITENED = ("id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")
#: Eigenvalues nearer than this, relative to the matrix, always count as a cluster: rounding
#: errors would outweigh their gap.
LEAST_GAP = 1e-9
#: A correction of up to this size leaves an error of its square.
SMALL_STEP = 1e-10
ROUNDS = 30


def _clusters(values: np.ndarray, limit: float) -> list[np.ndarray]:
    """Positions grouped so that each group's values form a chain with steps of up to limit."""
    order = np.argsort(values)
    return np.split(order, np.flatnonzero(np.diff(values[order]) > limit) + 1)


def refined_eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    a = symmetric.astype(np.longdouble)
    scale = float(np.abs(symmetric).max()) or 1.0
    x = np.linalg.eigh((symmetric / scale).astype(np.float32))[1].astype(np.longdouble)
    unit, size = np.eye(len(a), dtype=np.longdouble), np.linalg.norm(a)
    for _ in range(ROUNDS):
        skew = unit - x.T @ x
        product = x.T @ a @ x
        product = (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(skew))
        error = np.linalg.norm(product - np.diag(values)) + size * np.linalg.norm(skew)
        clusters = _clusters(values, max(2 * error, LEAST_GAP * size))
        cluster = np.empty(len(a), int)
        for number, members in enumerate(clusters):
            cluster[members] = number
        gaps = values[None, :] - values[:, None]
        apart = cluster[None, :] != cluster[:, None]
        step = np.where(apart, (product + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        x = x + x @ step
        for members in clusters:
            if len(members) == 1:
                continue
            part = x[:, members]
            inner = part.T @ (a @ part - values[members].mean() * part)
            x[:, members] = part @ np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1]
        if np.abs(step).max() <= SMALL_STEP:
            break
    values = np.diag(x.T @ a @ x) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(np.float64), (x / np.sqrt(np.diag(x.T @ x)))[:, order].astype(np.float64)


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of the column x, centred and then projected on the basis' columns.

    Every task sums its own products; Spark adds them up row by row of the matrix.
    """
    width, size = basis.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (matrix(batch.column(0), width) - mean) @ basis
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(size), pa.int32()), "sums": list(total)})

    sums = vectors.select("x").mapInArrow(products, "row int, sums array<double>").groupBy("row").agg(
        *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size)])
    return np.array([row[1:] for row in sorted(sums.collect())]) / n


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over dimensions of (n * x - sums)^2, exact however large."""
    away = n * x - sums
    if float(np.abs(away).max()) ** 2 * x.shape[1] < 2.0**62:
        return pa.array((away * away).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array((away.astype(object) ** 2).sum(axis=1).tolist(), pa.decimal128(38, 0))


def whiten(df: DataFrame, id_col: str, vector_col: str, components: int = 16, scale: int = 64) -> DataFrame:
    """Project every vector on the strongest components, each scaled to a variance of one.

    An entry c counts as the whole number x = floor(scale * c).  Mean and
    covariance are those of the distinct vectors, so that copies weigh nothing.
    Returns a row for every vector and component (numbered from 1 by falling
    variance): id, component, n (distinct vectors), deviation (squared distance
    from the mean, times n^2, exact), whitened, explained (the component's share
    of the variance) and identity_error (how far the covariance of the whitened
    vectors is from the identity at most, the same in every row).

    Vectors that are null, empty or hold null or non-finite entries are left
    out, as are those of another length than most.  Repeated rows each get their
    result.  A component without variance has a null for whitened.  Other
    columns of the table have no influence, and an empty table gives no rows.
    """
    whole = finite_vectors(df, id_col, vector_col).select(
        "id", F.transform("vector", lambda c: F.floor(scale * c).cast("long")).alias("x"))
    distinct = stored(whole.select("x").distinct(), "distinct_vectors")
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").head(1)
    if not lengths:
        return df.sparkSession.createDataFrame([], WHITENED)
    width, n = lengths[0]
    distinct, whole = (each.where(F.size("x") == width) for each in (distinct, whole))
    sums = np.array(distinct.agg(*[F.sum(F.col("x")[i]) for i in range(width)]).head(), dtype=np.int64)
    mean = sums / n
    values, vectors = refined_eigenvectors(covariance(distinct, n, mean, np.eye(width)))
    explained = values / (values.sum() or 1.0)
    varied = values > values[0] * width * np.finfo(np.float64).eps
    used = min(components, width)
    basis = np.where(varied, vectors / np.sqrt(np.where(varied, values, 1)), 0)[:, :used]
    apart = np.abs(covariance(distinct, n, mean, basis) - np.diag(varied[:used]))
    error = float(apart.max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1), width)
            rows = np.repeat(np.arange(len(x)), used)
            whitened = np.where(varied[:used], (x - mean) @ basis, np.nan).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)), _deviations(x, n, sums).take(pa.array(rows)),
                pa.array(whitened, from_pandas=True), pa.array(np.tile(explained[:used], len(x))),
                pa.array(np.full(len(rows), error)),
            ], names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(project, WHITENED)
