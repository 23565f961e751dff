"""Whiten embeddings with a covariance recovered from sums of two dimensions.

Entries are scaled to whole numbers, so every sum is exact and no result depends on how
rows are dealt out. After a first pass has counted the sums of all dimensions, a second
one squares the centred values of every dimension, and of the sum of every two
dimensions. The variance of such a sum exceeds the two variances by twice their
covariance, which gives the whole matrix; its eigenvectors are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000
LARGEST = 2.0 ** 55
EXACT = pa.decimal128(38, 0)
ROWS_AT_ONCE = 1 << 12


@dataclass(frozen=True)
class Whitening:
    """``sums`` of each dimension over ``n`` vectors; ``components`` are columns, largest eigenvalue first."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float

    @property
    def usable(self) -> np.ndarray:
        """Components in which the vectors differ at all, beyond rounding."""
        return self.eigenvalues > 1e-12 * max(self.trace, 0.0)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of scaled vectors; NaN where no two vectors differ."""
        whole, rest = zip(*(divmod(total, self.n) for total in self.sums))
        centred = (x - np.array(whole, dtype=np.int64)).astype(np.float64) - np.array(rest, dtype=np.float64) / self.n
        with np.errstate(divide="ignore", invalid="ignore"):
            return centred @ self.components / np.sqrt(np.where(self.usable, self.eigenvalues, np.nan))


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (vec_id, vector) of the commonest length, without nulls, NaN, infinities and entries too large to scale."""
    good = F.forall("vector", lambda entry: entry.isNotNull() & (F.abs(entry) < LARGEST))
    whole = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")) \
        .where((F.size("vector") > 0) & good)
    size = F.size("vector")
    commonest = whole.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(size == (commonest.size if commonest else 0))


def scaled(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Scaled vectors, a bounded number at a time, with the place of the first in the batch."""
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        own = batch.column("vector").slice(at, ROWS_AT_ONCE)
        entries = own.flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)
        yield at, np.floor(SCALE * entries).astype(np.int64) + SHIFT


def exact(values: np.ndarray, times: int) -> np.ndarray:
    """The values in a type in which ``times`` their largest square does not overflow."""
    largest = max(int(values.max()), -int(values.min()), 1)
    return values if largest ** 2 * times < 1 << 62 else values.astype(object)


def partial_sums(keys: dict[str, np.ndarray], values: np.ndarray) -> pa.RecordBatch:
    names = {name: pa.array(own, pa.int32()) for name, own in keys.items()}
    return pa.RecordBatch.from_pydict({**names, "value": pa.array([Decimal(int(value)) for value in values], EXACT)})


def dimension_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Count of the vectors, and the sum of each dimension."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in scaled(batch):
                yield partial_sums({"dimension": np.arange(-1, x.shape[1])}, np.concatenate([[len(x)], exact(x, len(x)).sum(axis=0)]))

    sums = vectors.select("vector").mapInArrow(summed, "dimension int, value decimal(38,0)").groupBy("dimension").agg(F.sum("value"))
    found = {dimension: int(value) for dimension, value in sums.collect()}
    return found.pop(-1, 0), [found[dimension] for dimension in sorted(found)]


def squared_sums(vectors: DataFrame, n: int, sums: list[int]) -> dict[tuple[int, int], int]:
    """For each dimension (i, i), and each two (i, j), the sum of squares of n times their centred sum.

    Tasks centre on the whole part of the mean, which keeps numbers small; what the
    fraction adds follows exactly from the sums.
    """
    size, centre = len(sums), np.array([total // n for total in sums], dtype=np.int64)

    def squared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = np.triu_indices(size)
        for batch in batches:
            for _, x in scaled(batch):
                centred = np.ascontiguousarray(exact(x - centre, 4 * len(x)).T)
                rows = [centred[i] + centred[i:] for i in range(size)]
                for i, own in enumerate(rows):
                    own[0] = centred[i]
                yield partial_sums({"i": first, "j": second}, np.concatenate([(own * own).sum(axis=1) for own in rows]))

    totals = vectors.select("vector").mapInArrow(squared, "i int, j int, value decimal(38,0)") \
        .groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    rest = [total % n for total in sums]
    out = {}
    for i, j, value in totals:
        beyond = rest[i] if i == j else rest[i] + rest[j]
        out[i, j] = n * (n * int(value) - beyond ** 2)
    return out


def covariance(n: int, squares: dict[tuple[int, int], int], size: int) -> np.ndarray:
    """Covariances with divisor n; each is one division of exact whole numbers."""
    out = np.zeros((size, size))
    for (i, j), value in squares.items():
        twice = 2 * value if i == j else value - squares[i, i] - squares[j, j]
        out[i, j] = out[j, i] = twice / (2 * n ** 3)
    return out


def fit(vectors: DataFrame) -> Whitening | None:
    """Components of all (whole) vectors; None if there is none."""
    n, sums = dimension_sums(vectors)
    if not n:
        return None
    matrix = covariance(n, squared_sums(vectors, n, sums), len(sums))
    eigenvalues, components = np.linalg.eigh(matrix)
    return Whitening(n, sums, eigenvalues[::-1].copy(), components[:, ::-1].copy(), float(np.trace(matrix)))


def identity_error(vectors: DataFrame, model: Whitening, count: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    chosen = np.flatnonzero(model.usable[:count])
    if not len(chosen):
        return 0.0

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(chosen), len(chosen)))
        for batch in batches:
            for _, x in scaled(batch):
                own = model.project(x)[:, chosen]
                total += own.T @ own
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.select("vector").mapInArrow(multiplied, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    found = np.zeros(len(chosen) ** 2)
    for cell, value in cells:
        found[cell] = value / model.n
    return float(np.abs(found.reshape(len(chosen), -1) - np.eye(len(chosen))).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 32) -> DataFrame:
    """One row per vector and component, of the ``count`` components that explain most.

    Columns: vec_id, component (from 1), n (vectors fitted on), deviation (sum of squares
    of n * x - S over all dimensions, S being their sums; NULL beyond 64 bits), whitened,
    explained (share of the variance) and identity_error (the same in all rows).
    Vectors that are null or empty, or hold nulls, NaN, infinities or entries of 2 ** 55
    and more, are left out, and so are those of another length than most. In a component
    in which all vectors agree, whitened is NULL. Repeated rows and null ids stay.
    """
    usable = whole_vectors(vectors, id_col, vector_col)
    id_type = usable.schema["vec_id"].dataType.simpleString()
    ddl = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(usable)
    if model is None:
        return vectors.sparkSession.createDataFrame([], ddl)
    error, size = identity_error(usable, model, count), len(model.sums)
    shown = min(count, size)
    explained = model.eigenvalues[:shown] / model.trace if model.trace > 0 else np.zeros(shown)
    whole, rest = (np.array(part, dtype=np.int64) for part in zip(*(divmod(total, model.n) for total in model.sums)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in scaled(batch):
                apart = exact(x - whole, 4 * model.n ** 2 * size) * model.n - rest
                deviation = [value if value < 1 << 63 else None for value in (apart * apart).sum(axis=1).tolist()]
                whitened = model.project(x)[:, :shown].ravel()
                owner = np.repeat(np.arange(len(x)), shown)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(pa.array(at + owner)),
                    "component": pa.array(np.tile(np.arange(1, shown + 1), len(x)), pa.int32()), "n": np.full(len(owner), model.n),
                    "deviation": pa.array(deviation, pa.int64()).take(pa.array(owner)), "whitened": pa.array(whitened, mask=np.isnan(whitened)),
                    "explained": np.tile(explained, len(x)), "identity_error": np.full(len(owner), error)})

    return usable.mapInArrow(rows, ddl)
