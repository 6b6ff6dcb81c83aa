"""Whitening of embeddings: components without correlation and with a variance of one.

Entries are rounded to 64ths, which makes equal vectors equal and sums exact.
Spark adds up sums and the covariance of all different vectors from one partial
result per task. Only that matrix, as wide as a vector, reaches the driver. Its
eigenvectors are first computed in float32 and then refined by Ogita and Aishima's
iteration, matrix products in extended precision that square the error each time.
Eigenvalues too close for it to tell apart are solved again as a small problem of
their own, shifted to their mean so that their differences count.

Vectors that are null, empty, or hold null or non-finite entries are left out; so
are those of another length than most. Repeated vectors count once in the fit, and
each still gets its row. Components without variance have no rows, and neither has an empty
table. Ids may be null or shared, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscape.llm.common import stored

#: Steps per unit and the shift that keeps usual entries positive.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Below this share of the largest eigenvalue a component has no variance but rounding.
LEAST_VARIANCE = 1e-12
ROWS = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def rounded(vector: str) -> Column:
    """A vector in whole 64ths, shifted."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * SCALE).cast("long") + SHIFT)


def usable(vector: str) -> Column:
    """Whether a vector has entries and all are finite numbers."""
    odd = F.exists(vector, lambda entry: entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _added(rows: DataFrame, partial, kind: str) -> np.ndarray:
    """Entrywise sum, as ``kind``, of the vectors that ``partial`` makes of the batches of ``x``."""

    def flat(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = partial(matrix(batch.column("x")))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["entry", "value"])

    sums = rows.mapInArrow(flat, f"entry int, value {kind}").groupBy("entry").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sums.orderBy("entry").collect()])


class Centre:
    """Mean of whole-number vectors, kept as whole numbers so that differences from it lose no digits."""

    def __init__(self, n: int, total: np.ndarray):
        self.n, self.near = n, total // n
        self.rest = total - n * self.near

    def apart(self, x: np.ndarray) -> np.ndarray:
        return (x - self.near) - self.rest / self.n


def covariance(rows: DataFrame, centre: Centre, turn: np.ndarray | None = None) -> np.ndarray:
    """Covariance of ``x``, or of ``x`` turned by a matrix, centred before multiplying; the divisor is the number of rows."""

    def products(x: np.ndarray) -> np.ndarray:
        centred = centre.apart(x) if turn is None else centre.apart(x) @ turn
        return (centred.T @ centred).ravel()

    width = len(centre.near) if turn is None else turn.shape[1]
    return _added(rows, products, "double").reshape(width, width) / centre.n


def clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Positions of falling ``values``, split wherever neighbours differ by more than ``gap``."""
    return np.split(np.arange(len(values)), np.flatnonzero(values[:-1] - values[1:] > gap) + 1)


def eigenvectors(symmetric: np.ndarray, most: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns, right to double precision.

    Each round measures how far the vectors X are from orthogonal (R) and from
    diagonalising the matrix (S) and corrects X by both. That divides errors by the gaps
    between eigenvalues, so vectors whose gaps are below the error's square root are
    turned among themselves by solving the small matrix between them.
    """
    size = len(symmetric)
    exact = symmetric.astype(np.longdouble)
    scale = float(np.abs(symmetric).max()) or 1.0
    exact = exact / scale
    vectors = np.linalg.eigh((symmetric / scale).astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    identity = np.eye(size, dtype=np.longdouble)
    for _ in range(most):
        off = identity - vectors.T @ vectors
        inside = vectors.T @ exact @ vectors
        values = np.diag(inside) / (1 - np.diag(off))
        order = np.argsort(-values, kind="stable")
        vectors, off, inside, values = vectors[:, order], off[np.ix_(order, order)], inside[np.ix_(order, order)], values[order]
        error = 2 * (np.linalg.norm((inside - np.diag(values)).astype(float)) + np.linalg.norm(off.astype(float)))
        close = clusters(values.astype(float), math.sqrt(error))
        if error < 1e-17 * size:
            break
        step = off / 2
        apart = np.ones((size, size), bool)
        for group in close:
            apart[np.ix_(group, group)] = False
        gaps = np.where(apart, values[None, :] - values[:, None], 1)
        step = np.where(apart, (inside + values[None, :] * off) / gaps, step)
        vectors = vectors + vectors @ step
        for group in close:
            if len(group) > 1:
                vectors[:, group] = _solved_alone(exact, vectors[:, group], values[group].mean())
    return values.astype(float) * scale, (vectors / np.sqrt((vectors**2).sum(axis=0))).astype(float)


def _solved_alone(exact: np.ndarray, part: np.ndarray, middle: np.longdouble) -> np.ndarray:
    """Vectors of close eigenvalues, turned among themselves so that each belongs to one eigenvalue."""
    small = part.T @ (exact @ part - middle * part)
    size = float(np.abs(small).max())
    if not size:
        return part
    turned = np.linalg.eigh(((small + small.T) / (2 * size)).astype(float))[1][:, ::-1]
    part = part @ turned.astype(np.longdouble)
    return part + part @ (np.eye(len(small)) - part.T @ part) / 2


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every usable vector's value on each component, one row per vector and component.

    Adds the number ``n`` of different vectors, the exact squared distance of n times the vector from
    their sum (``deviation``; null if a long can't hold it), the component's share of all variance
    (``explained``) and ``identity_error``, the largest entry by which the covariance of the whitened
    vectors misses the identity.
    """
    spark = embeddings.sparkSession
    usual = embeddings.filter(usable(vector))
    widths = usual.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], f"{ROWS}, identity_error double")
    rows = usual.filter(F.size(vector) == widths.width).select("vec_id", rounded(vector).alias("x"))
    fit = stored(rows.select("x").distinct(), "different-vectors")
    *total, n = _added(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long").tolist()
    centre = Centre(n, np.array(total))
    values, vectors = eigenvectors(covariance(fit, centre))
    kept = int((values[:components] > LEAST_VARIANCE * abs(values[0])).sum())
    turn, explained = vectors[:, :kept] / np.sqrt(values[:kept]), values[:kept] / values.sum()
    error = float(np.abs(covariance(fit, centre, turn) - np.eye(kept)).max()) if kept else 0.0

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x")) if batch.num_rows else np.zeros((0, len(centre.near)), np.int64)
            far = ((n * centre.apart(x)) ** 2).sum(axis=1) >= 2.0**63 * (1 - 1e-9)
            apart = np.where(far[:, None], 0, n * (x - centre.near) - centre.rest)
            columns = [
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), kept))),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * kept, n)),
                pa.array(np.repeat((apart**2).sum(axis=1), kept), mask=np.repeat(far, kept)),
                pa.array((centre.apart(x) @ turn).ravel()),
                pa.array(np.tile(explained, len(x))),
            ]
            yield pa.record_batch(columns, names=[part.strip().split(" ")[0] for part in ROWS.split(",")])

    return rows.mapInArrow(project, ROWS).withColumn("identity_error", F.lit(error))
