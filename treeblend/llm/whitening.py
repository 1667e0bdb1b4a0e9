"""Whitens vectors with an eigendecomposition that is updated instead of computed anew.

Each task keeps the spectrum of the vectors it has read. A centred vector changes a
covariance by a matrix of rank one, and the new eigenvalues are the roots of a
secular equation between the old ones; directions that the vector does not touch,
and all but one of those with equal eigenvalues, are left out of it (deflation). The
tasks' spectra are combined in a tree by the same updates. What rounding leaves
behind goes in a last pass over all vectors, which solves the covariance within the
basis found (Rayleigh-Ritz).

Vectors hold whole numbers, so sums and distances from the mean are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeblend.session import Workspace
from treeblend.sources.tables import read_table

STEPS, SHIFT = 64, 1_000_000
FAR = 2.0**40
COMPONENTS = 16
FAN_IN = 32
ROOT_STEPS, MOST_HALVINGS = 60, 140.0
LEAST_SHARE = 1e-12
SPECTRUM = "part int, n long, sums binary, matrix binary"
WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every usable stored embedding, in steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whole_numbers("embedding").alias("vector"))
    return whitened_vectors(vectors, COMPONENTS).withColumn("deviation", F.col("deviation").try_cast("long"))


def whole_numbers(vector: str) -> Column:
    """A vector in whole steps; null if it is null or holds a null, a non-finite or an immensely large entry."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < FAR, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT))


def whitened_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """One row for each row of ``vectors`` (vec_id, vector array<long>) and each of at most ``most`` components.

    The components are fitted to the different vectors, each counted once: n is
    their number, explained a component's share of their variance, and
    identity_error how far the covariance of their whitened forms is from the
    identity. deviation is the squared distance from their mean, times n squared.
    Components in which all vectors are equal cannot be whitened and are left out,
    so a single vector, or none, has no rows. Null vectors are dropped, and so are
    those of another length than most have (the longer one, if two are as common).
    """
    space = Workspace(vectors.sparkSession, "whitening")
    usable = vectors.where("size(vector) > 0")
    size = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    same = usable.where(F.size("vector") == size["size"])
    fitted = space.store(same.select("vector").distinct(), "distinct")
    whitener = fit_whitener(fitted, size["size"], most, space)
    space.clear()
    shared = vectors.sparkSession.sparkContext.broadcast(whitener)
    return same.select("vec_id", "vector").mapInArrow(lambda b: shared.value.rows(b), WHITENED)


def fit_whitener(fitted: DataFrame, size: int, most: int, space: Workspace) -> Whitener:
    """The whitener of different vectors of one size; only matrices of that size reach the driver."""
    n, sums, factor = combined(fitted.mapInArrow(lambda b: spectrum(b, size), SPECTRUM), merged_spectra, size, space)
    basis = np.linalg.qr(np.linalg.svd(factor)[2].T)[0] if n else np.eye(size)
    whitener = Whitener(n, sums, basis, np.ones(size))
    inside = combined(fitted.mapInArrow(lambda b: products(b, whitener), SPECTRUM), added, size, space)[2] / max(1, n)
    values, turns = np.linalg.eigh(inside)
    kept = np.flatnonzero(values > LEAST_SHARE * values.sum())[::-1][:most]
    vectors = basis @ turns[:, kept]
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(kept))])
    whitener = Whitener(n, sums, vectors, values[kept], values[kept] / max(values.sum(), np.finfo(float).tiny))
    if len(kept):
        found = combined(fitted.mapInArrow(lambda b: products(b, whitener), SPECTRUM), added, len(kept), space)[2] / n
        whitener.identity_error = float(np.abs(found - np.eye(len(kept))).max())
    return whitener


class Whitener:
    """Mean, directions and variances of n vectors."""

    def __init__(self, n: int, sums: np.ndarray, vectors: np.ndarray, values: np.ndarray, shares: np.ndarray | None = None):
        self.n, self.sums, self.vectors, self.values, self.shares = n, sums, vectors, values, shares
        self.identity_error = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exact."""
        return self.n * rows - self.sums

    def projected(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) / self.n @ self.vectors / np.sqrt(self.values)

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, names = len(self.values), [part.split()[0] for part in WHITENED.split(", ")]
        for batch in batches:
            rows = matrix_of(batch.column(1), len(self.sums))
            far, total = self.centred(rows), len(rows) * count
            exact = float(np.abs(far).max(initial=0)) ** 2 * len(self.sums) < 2**62
            squares = (far**2 if exact else far.astype(object) ** 2).sum(axis=1).tolist()
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), count))), pa.array(np.tile(np.arange(1, count + 1), len(rows)), pa.int32()),
                pa.array(np.full(total, self.n)), pa.array([d for s in squares for d in [Decimal(s)] * count], pa.decimal128(38, 0)),
                pa.array(self.projected(rows).ravel()), pa.array(np.tile(self.shares, len(rows))), pa.array(np.full(total, self.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)


def matrix_of(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def combined(parts: DataFrame, merge: Callable[[list], tuple], size: int, space: Workspace) -> tuple[int, np.ndarray, np.ndarray]:
    """Merges one row for each task into one, FAN_IN rows at a time."""

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0]) // FAN_IN
        return pd.DataFrame([packed(part, *merge([unpacked(r, size) for r in rows.itertuples()]))], columns=["part", "n", "sums", "matrix"])

    parts = space.store(parts, "parts")
    while (last := parts.agg(F.max("part")).first()[0] or 0) > 0:
        parts = space.store(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(merged, SPECTRUM), "parts")
    rows = [unpacked(r, size) for r in parts.collect()]
    return merge(rows) if rows else (0, np.zeros(size, np.int64), np.zeros((size, size)))


def packed(part: int, n: int, sums: np.ndarray, matrix: np.ndarray) -> tuple:
    return part, n, sums.astype(np.int64).tobytes(), matrix.astype(np.float64).tobytes()


def unpacked(row, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    return row.n, np.frombuffer(row.sums, np.int64), np.frombuffer(row.matrix, np.float64).reshape(-1, size)


def one_row(n: int, sums: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    row = packed(TaskContext.get().partitionId(), n, sums, matrix)
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], ["part", "n", "sums", "matrix"])


def products(batches: Iterator[pa.RecordBatch], whitener: Whitener) -> Iterator[pa.RecordBatch]:
    """The sum of this task's products of projected coordinates."""
    count = whitener.vectors.shape[1]
    total = np.zeros((count, count))
    for batch in batches:
        rows = whitener.projected(matrix_of(batch.column(0), len(whitener.sums)))
        total += rows.T @ rows
    yield one_row(0, np.zeros(0), total)


def added(parts: list) -> tuple[int, np.ndarray, np.ndarray]:
    return 0, np.zeros(0), sum(matrix for _, _, matrix in parts)


def spectrum(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The spectrum of this task's vectors: directions, each as long as the root of its eigenvalue.

    A batch is first reduced to the triangular factor of its centred vectors, which
    has the same products in at most ``size`` rows; each of these is one update.
    """
    found = Spectrum(size)
    for batch in batches:
        rows = matrix_of(batch.column(0), size)
        if len(rows):
            sums = rows.sum(axis=0)
            found.add(len(rows), sums, np.linalg.qr((len(rows) * rows - sums) / len(rows), mode="r"))
    if found.n:
        yield one_row(found.n, found.sums, found.factor())


def merged_spectra(parts: list) -> tuple[int, np.ndarray, np.ndarray]:
    found = Spectrum(len(parts[0][1]))
    for n, sums, factor in parts:
        found.add(n, sums, factor)
    return found.n, found.sums, found.factor()


class Spectrum:
    """Eigenvalues, ascending, and eigenvectors of the summed products of centred vectors."""

    def __init__(self, size: int):
        self.n, self.sums = 0, np.zeros(size, np.int64)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def factor(self) -> np.ndarray:
        return np.sqrt(np.maximum(self.values, 0))[:, None] * self.vectors.T

    def add(self, n: int, sums: np.ndarray, factor: np.ndarray) -> None:
        """Adds n more vectors, given their sums and rows with the products of their centred forms."""
        if self.n:
            between = sums / n - self.sums / self.n
            self.update(between * np.sqrt(n * (self.n / (self.n + n))))
        for row in factor:
            self.update(row)
        self.n, self.sums = self.n + n, self.sums + sums

    def update(self, row: np.ndarray) -> None:
        """Adds the products of one row."""
        parts = self.vectors.T @ row
        length = np.linalg.norm(parts)
        tiny = 8 * np.finfo(float).eps * max(self.values[-1], length**2)
        if not length:
            return
        borders = [0, *(np.flatnonzero(np.diff(self.values) > tiny) + 1).tolist(), len(parts)]
        for begin, end in zip(borders[:-1], borders[1:]):
            if end - begin > 1 and (norm := np.linalg.norm(parts[begin:end])) > 0:
                # Equal eigenvalues leave their directions free: one of them takes the row's whole part.
                mirror = parts[begin:end].copy()
                mirror[-1] += np.copysign(norm, mirror[-1])
                span = self.vectors[:, begin:end]
                span -= np.outer(span @ mirror, mirror) * (2 / (mirror @ mirror))
                parts[end - 1], parts[begin : end - 1] = -np.copysign(norm, parts[end - 1]), 0
        touched = np.flatnonzero(np.abs(parts) * length > tiny)
        self.values[touched], turns = secular_roots(self.values[touched], parts[touched])
        self.vectors[:, touched] = self.vectors[:, touched] @ turns
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]


def secular_roots(poles: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(poles) plus the products of ``parts``.

    ``poles`` ascend and no part is zero, so one root lies above each pole and below
    the next. Roots are kept as distances from the closest pole, and the eigenvectors
    belong to the parts for which these roots are exact, so they stay orthogonal.
    """
    squares = parts**2
    gaps = np.append(np.diff(poles), squares.sum())
    apart = poles - poles[:, None]
    middle = 1 + (squares / (apart - gaps[:, None] / 2)).sum(axis=1)
    upper = (middle < 0) & (np.arange(len(poles)) < len(poles) - 1)
    nearest = np.arange(len(poles)) + upper
    reach = np.where(upper, -gaps / 2, np.where(middle < 0, gaps, gaps / 2))
    apart = poles - poles[nearest][:, None]
    # A root may be next to its pole, so its distance is halved in its exponent.
    low, high = np.zeros(len(poles)), np.full(len(poles), MOST_HALVINGS)
    for _ in range(ROOT_STEPS):
        halvings = (low + high) / 2
        root = reach * np.exp2(-halvings)
        closer = (1 + (squares / (apart - root[:, None])).sum(axis=1) < 0) == upper
        low, high = np.where(closer, halvings, low), np.where(closer, high, halvings)
    apart -= root[:, None]
    between = np.abs(poles - poles[:, None]) + np.eye(len(poles))
    exact = np.copysign(np.exp((np.log(np.abs(apart)).sum(axis=0) - np.log(between).sum(axis=0)) / 2), parts)
    turns = (exact / apart).T
    return poles[nearest] + root, turns / np.linalg.norm(turns, axis=0)
