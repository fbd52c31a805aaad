"""Whitens embedding vectors: uncorrelated components of variance 1, from exact integer sums.

Covariances come from variances alone: var(a + b) = var(a) + var(b) + 2 cov(a, b). Every task adds up
the squares of its centred entries and of the sums of each two entries; only these d (d + 1) / 2
totals leave the executors. The small covariance matrix is decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from creditlab.functions.bounded import collect_bounded
from creditlab.llm.batches import importable

# Entries become whole numbers of this fraction's steps, rounded down; larger ones than LARGEST count as it.
STEPS, LARGEST = 64, 1 << 31

# Vectors taken at once.
ROWS = 4_096


def whole_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of `width` entries, and their entries as integers."""
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(lengths == width)
    entries = column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(places), width)
    usable = np.isfinite(entries).all(axis=1)
    return places[usable], np.clip(np.floor(STEPS * entries[usable]), -LARGEST, LARGEST).astype(np.int64)


def _pieces(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (part.slice(at, ROWS) for part in parts for at in range(0, part.num_rows, ROWS))


def _exact(totals: Iterable[int]) -> pa.Array:
    return pa.array([Decimal(int(total)) for total in totals], pa.decimal128(38, 0))


def totals(vectors: DataFrame, vector: str) -> tuple[int, list[int]]:
    """The number of usable vectors and the sum of each entry.

    If lengths differ, the most frequent one holds, and the longest of equally frequent ones. Vectors of
    other lengths are not usable, so a few broken ones cost none of the others.
    """

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for part in _pieces(parts):
            for width in pc.unique(pc.list_value_length(part.column(0)).drop_null()).to_pylist():
                _, entries = whole_vectors(part.column(0), width)
                if width and len(entries):
                    sums[width] = sums.get(width, 0) + np.r_[len(entries), entries.sum(axis=0)]
        for width, each in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([width] * len(each), pa.int32()), pa.array(range(len(each)), pa.int32()), _exact(each)],
                names=["width", "entry", "total"],
            )

    summed = importable(vectors.select(vector)).mapInArrow(run, "width int, entry int, total decimal(38,0)")
    rows = collect_bounded(summed.groupBy("width", "entry").agg(F.sum("total").alias("total")), what="sums of entries")
    _, usual = max(((row.total, row.width) for row in rows if not row.entry), default=(0, 0))
    count, *sums = [int(row.total) for row in sorted(rows, key=lambda row: row.entry) if row.width == usual] or [0]
    return count, sums


def pair_squares(entries: np.ndarray) -> list[int]:
    """The sum of squares of each entry, and of each entry's sums with those after it, in order."""
    largest = int(np.abs(entries).max(initial=0))
    if (2 * largest) ** 2 * len(entries) >> 62:
        entries = entries.astype(object)  # exact at any size
    squares: list[int] = []
    for i in range(entries.shape[1]):
        sums = entries[:, i:] + entries[:, i : i + 1]
        sums[:, 0] = entries[:, i]
        squares += (sums * sums).sum(axis=0).tolist()
    return squares


def covariance(vectors: DataFrame, vector: str, count: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix of the entries, divided by `count`: exact but for the last rounding."""
    width = len(sums)
    centre = np.array([total // count for total in sums])

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = [0] * (width * (width + 1) // 2)
        for part in _pieces(parts):
            _, entries = whole_vectors(part.column(0), width)
            squares = [a + b for a, b in zip(squares, pair_squares(entries - centre))]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(squares)), pa.int32()), _exact(squares)], names=["pair", "total"])

    summed = importable(vectors.select(vector)).mapInArrow(run, "pair int, total decimal(38,0)")
    rows = summed.groupBy("pair").agg(F.sum("total").alias("total")).collect()  # as many as the matrix has entries
    squares = iter([int(row.total) for row in sorted(rows)])
    # The centre is a whole number; what is left of the mean is taken off here, times count ** 2.
    rest = [total % count for total in sums]
    spread = {}
    for i in range(width):
        for j in range(i, width):
            left = rest[i] if i == j else rest[i] + rest[j]
            spread[i, j] = count * next(squares) - left * left
    matrix = np.empty((width, width))
    for i, j in spread:
        crossed = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        matrix[i, j] = matrix[j, i] = crossed / (2 * count * count)
    return matrix


@dataclass
class Whitening:
    """Centres vectors, turns them onto their principal axes and divides by each axis's deviation."""

    count: int
    sums: list[int]
    axes: np.ndarray  # a column per component
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, entries: np.ndarray) -> np.ndarray:
        centre = np.array([total // self.count for total in self.sums])
        return entries - centre - np.array([total % self.count / self.count for total in self.sums])

    def apply(self, entries: np.ndarray) -> np.ndarray:
        return self.centred(entries) @ self.axes / np.sqrt(self.variances)

    def deviations(self, entries: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times count ** 2, exact; none if it exceeds 64 bits."""
        centre = np.array([total // self.count for total in self.sums])
        moved = entries - centre
        if (self.count * (int(np.abs(moved).max(initial=0)) + 1)) ** 2 * len(self.sums) >> 62:
            moved = moved.astype(object)
        moved = moved * self.count - np.array([total % self.count for total in self.sums])
        return [total if total < 1 << 63 else None for total in (moved * moved).sum(axis=1).tolist()]


def fit(vectors: DataFrame, components: int = 32, vector: str = "embedding") -> Whitening | None:
    """The whitening of all usable vectors, by falling variance; None if there are none.

    Components without variance, such as those of constant or repeated entries, are left out.
    """
    count, sums = totals(vectors, vector)
    if not count or not sums:
        return None
    matrix = covariance(vectors, vector, count, sums)
    variances, axes = np.linalg.eigh(matrix)
    kept = np.argsort(-variances)[:components]
    kept = kept[variances[kept] > variances.max() * len(sums) * 1e-14]
    return Whitening(count, sums, axes[:, kept], variances[kept], variances[kept] / max(np.trace(matrix), 1e-300))


def identity_error(vectors: DataFrame, whitening: Whitening, vector: str = "embedding") -> float:
    """How far the whitened vectors' covariance matrix is from the identity, at its worst entry."""
    size = len(whitening.variances)

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for part in _pieces(parts):
            white = whitening.apply(whole_vectors(part.column(0), len(whitening.sums))[1])
            total += np.r_[white.T @ white, [white.sum(axis=0)]]
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["at", "total"])

    summed = importable(vectors.select(vector)).mapInArrow(run, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    total = np.array([row.total for row in sorted(summed.collect())]).reshape(size + 1, size) / whitening.count
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 32, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per vector and component: `whitened`, the vector's value on it, with mean 0 and variance 1 over all.

    Also the component's number from 1 and its share of all variance (`explained`), the number `n` of
    vectors fitted, each vector's `deviation` (see Whitening.deviations) and the `identity_error` of the
    whole. Vectors that are null, have another length than most, or hold null, NaN or infinite entries are
    left out; repeated rows and null keys are kept. Without variance there are no components, hence no rows.
    """
    kind = vectors.select(key).schema[0].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    whitening = fit(vectors, components, vector)
    if whitening is None or not len(whitening.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    size, error = len(whitening.variances), identity_error(vectors, whitening, vector)
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _pieces(parts):
            places, entries = whole_vectors(part.column(1), len(whitening.sums))
            each = np.repeat(np.arange(len(places)), size)
            columns = [
                part.column(0).take(pa.array(places[each])),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(places))),
                pa.array(np.full(len(each), whitening.count)),
                pa.array(whitening.deviations(entries), pa.int64()).take(pa.array(each)),
                pa.array(whitening.apply(entries).ravel()),
                pa.array(np.tile(whitening.explained, len(places))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return importable(vectors.select(key, vector)).mapInArrow(run, schema)
