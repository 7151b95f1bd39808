"""Whiten embeddings: put them on the main axes of their spread and scale each axis to unit variance.

The axes come from an incremental eigendecomposition. Every task takes its
distinct vectors one by one; a vector, centred on the mean so far, changes the
spread by a matrix of rank one, whose effect on the eigenvalues is given by the
roots of a secular equation. Directions that it does not touch are deflated:
they stay as they are. Two tasks' spectra are joined by such updates too, in a
tree of small groups. A last pass over all vectors measures the exact spread on
the axes found, and its small eigenproblem (Rayleigh-Ritz) sets them right to
double precision.

A task holds one matrix of ``dims x dims`` numbers besides a batch of rows, and
so does Spark's driver; neither grows with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordo.llm.common import settled

#: Spectra that one task joins.
FAN_IN = 16

EPS = np.finfo(float).eps
_SPECTRUM = pa.schema([
    ("part", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.decimal128(38, 0))),
    ("mean", pa.list_(pa.float64())), ("spread", pa.list_(pa.float64())), ("axes", pa.list_(pa.float64())),
])
_SPECTRUM_DDL = "part long, n long, sums array<decimal(38,0)>, mean array<double>, spread array<double>, axes array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve ``1 + sum(weights / (poles - t)) = 0`` for rising poles and positive weights.

    There is one root above each pole. Returned are the roots and the matrix of
    ``poles[i] - root[j]``, which keeps its relative accuracy next to a pole. Each
    root is sought from its nearest pole by fitting the terms of the poles on
    either side, and by halving its bracket where that leads outside.
    """
    width = np.append(poles[1:] - poles[:-1], weights.sum())
    gaps = poles[:, None] - poles
    higher = gaps > 0  # the poles above each root
    low, high, near, far = np.zeros(len(poles)), width, 0.0, width
    at, first = width / 2, True
    for _ in range(60):
        parts = 1 / (gaps - at)
        parts_above = parts * higher
        total, above = weights @ parts, weights @ parts_above
        value = 1 + total
        if (np.abs(value) < 1e-13 * (1 + 2 * above - total)).all():
            break
        under = value < 0
        low, high = np.where(under, at, low), np.where(under, high, at)
        if first:  # From here on places are measured from the nearer pole.
            under[-1] = first = False
            shift = width * under
            gaps, at, low, high, near, far = gaps - shift, at - shift, low - shift, high - shift, near - shift, far - shift
        slope_above = weights @ (parts * parts_above)
        slope_below = weights @ (parts * parts) - slope_above
        left, right = near - at, far - at
        a = (left + right) * value - left * right * (slope_below + slope_above)
        b = left * right * value
        c = value - left * slope_below - right * slope_above
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
        tried = at + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        at = np.where((tried > low) & (tried < high), tried, np.where(tried == at, at, (low + high) / 2))
    return poles + (at - near), gaps - at


class Spectrum:
    """Mean and spread of the vectors seen so far; the spread as eigenvalues, rising, and axes in columns."""

    def __init__(self, dims: int):
        self.n, self.mean = 0, np.zeros(dims)
        self.spread, self.axes = np.zeros(dims), np.eye(dims)

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        off = vector - self.mean
        self.update(off, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + off / self.n

    def join(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum, one update per axis and one for the distance of the means."""
        for size, axis in zip(other.spread, other.axes.T):
            self.update(axis, size)
        off, n = other.mean - self.mean, self.n + other.n
        if n:
            self.update(off, self.n * other.n / n)
            self.mean = self.mean + off * (other.n / n)
        self.n = n

    def update(self, vector: np.ndarray, weight: float) -> None:
        """Add ``weight * outer(vector, vector)`` to the spread."""
        z = vector @ self.axes
        size = weight * (z @ z)
        if not size > 0:
            return
        z = z / np.sqrt(z @ z)
        least = 8 * EPS * max(self.spread[-1], size)
        live = self._rotate_equals(z, np.flatnonzero(size * np.abs(z) > least), least)
        poles = self.spread[live]
        with np.errstate(divide="ignore", invalid="ignore"):
            roots, distance = secular_roots(poles, size * z[live] ** 2)
        # The vector for which the roots are exact makes the new axes orthogonal.
        between = poles[:, None] - poles
        np.fill_diagonal(between, -1.0)
        exact = np.sqrt(np.abs((distance / between).prod(axis=1)))
        turn = np.copysign(exact, z[live])[:, None] / distance
        turn /= np.sqrt((turn * turn).sum(axis=0))
        self.axes[:, live] = self.axes[:, live] @ turn
        self.spread[live] = roots
        if (np.diff(self.spread) < 0).any():
            order = np.argsort(self.spread, kind="stable")
            self.spread, self.axes = self.spread[order], self.axes[:, order]

    def _rotate_equals(self, z: np.ndarray, live: np.ndarray, least: float) -> np.ndarray:
        """Turn axes of equal eigenvalues so that only one of them meets ``z``; return the axes still concerned."""
        if len(live) < 2 or (np.diff(self.spread[live]) > 2 * least).all():
            return live
        kept = [live[0]]
        for j in live[1:]:
            i = kept[-1]
            length = np.hypot(z[i], z[j])
            cos, sin = z[j] / length, -z[i] / length
            if abs((self.spread[j] - self.spread[i]) * cos * sin) > least:
                kept.append(j)
                continue
            z[i], z[j] = 0.0, length
            self.axes[:, [i, j]] = self.axes[:, [i, j]] @ np.array([[cos, -sin], [sin, cos]])
            low, high = self.spread[i], self.spread[j]
            self.spread[i], self.spread[j] = low * cos**2 + high * sin**2, low * sin**2 + high * cos**2
            kept[-1] = j
        return np.array(kept)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _exact_sums(points: np.ndarray) -> list[int]:
    """Column sums as Python integers, whatever their size."""
    small = np.abs(points.astype(float)).max(initial=0) * len(points) < 2**62
    return [int(s) for s in points.sum(axis=0, dtype=None if small else object)]


def _spectrum_row(part: int, sums: list[int], found: Spectrum) -> pa.RecordBatch:
    row = {
        "part": part, "n": found.n, "sums": [Decimal(s) for s in sums], "mean": found.mean.tolist(),
        "spread": found.spread.tolist(), "axes": found.axes.ravel().tolist(),
    }
    return pa.RecordBatch.from_pylist([row], schema=_SPECTRUM)


def find_spectrum(points: DataFrame, dims: int) -> tuple[int, list[int], np.ndarray]:
    """Number, exact sums and axes of all rows of ``points``, whose column ``x`` holds whole numbers."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sums = Spectrum(dims), [0] * dims
        for batch in batches:
            block = _matrix(batch.column("x"), dims)
            sums = [a + b for a, b in zip(sums, _exact_sums(block))]
            for vector in block.astype(float):
                found.add(vector)
        if found.n:
            yield _spectrum_row(TaskContext.get().partitionId(), sums, found)

    def join(table: pa.Table) -> pa.Table:
        whole, sums = None, [0] * dims
        for row in table.sort_by("part").to_pylist():
            other = Spectrum(dims)
            other.n, other.mean, other.spread = row["n"], np.array(row["mean"]), np.array(row["spread"])
            other.axes = np.array(row["axes"]).reshape(dims, dims)
            sums = [a + int(b) for a, b in zip(sums, row["sums"])]
            if whole is None:
                whole = other
            else:
                whole.join(other)
        return pa.Table.from_batches([_spectrum_row(table["part"][0].as_py() // FAN_IN, sums, whole)])

    spectra, parts = points.mapInArrow(follow, _SPECTRUM_DDL), points.rdd.getNumPartitions()
    while parts > 1:
        spectra, parts = spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(join, _SPECTRUM_DDL), -(-parts // FAN_IN)
    row = spectra.first()
    return row["n"], [int(s) for s in row["sums"]], np.array(row["axes"]).reshape(dims, dims)


def _second_moments(points: DataFrame, centre: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums, and sums of products, of all points' coordinates on ``axes`` around ``centre``."""
    width = axes.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width))
        for batch in batches:
            placed = (_matrix(batch.column("x"), len(centre)) - centre) @ axes
            sums += np.r_[placed.T @ placed, placed.sum(axis=0)[None]]
        yield pa.RecordBatch.from_pydict({"entry": pa.array(range(sums.size), pa.int32()), "value": sums.ravel()})

    total = points.mapInArrow(measure, "entry int, value double").groupBy("entry").agg(F.sum("value").alias("value"))
    sums = np.array([r["value"] for r in total.orderBy("entry").collect()]).reshape(width + 1, width)
    return sums[-1], sums[:-1]


RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(df: DataFrame, identity: str, vector: str, components: int = 4, steps: int = 256) -> DataFrame:
    """Each vector on its table's ``components`` main axes, in standard deviations from the mean.

    Vectors are first put on a grid of ``steps`` to the unit, rounded down.
    Mean and spread count each distinct grid vector once, so copies do not pull
    the axes. One row per vector and axis: ``identity``, ``component`` (1 for the
    widest spread), ``n`` (distinct vectors), ``deviation`` (squared distance from
    the mean times ``n`` squared, in grid steps; exact, null beyond a long),
    ``whitened``, ``explained`` (the axis' share of all variance) and
    ``identity_error``, how far the covariance of the result is from the identity.

    Left out are vectors that are null, of another length than most, or hold
    null or non-finite numbers. Null and repeated ids stay. Axes without any
    spread are not returned, so equal vectors, a single one or an empty table
    give no rows. Other columns of ``df`` play no part.
    """
    spark: SparkSession = df.sparkSession
    value = F.col(vector).cast("array<double>")
    sound = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    grid = F.transform(value, lambda c: F.floor(c * steps).cast("long"))
    rows = df.where(sound).select(F.col(identity), grid.alias("x"))
    name = df.schema[identity]
    schema = f"`{identity}` {name.dataType.simpleString()}, {RESULT}"
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None or not lengths["dims"]:
        return spark.createDataFrame([], schema)
    dims = lengths["dims"]
    rows = rows.where(F.size("x") == dims)
    points = rows.select("x").distinct().transform(settled)

    n, sums, axes = find_spectrum(points, dims)
    centre = np.array([s / n for s in sums])
    _, products = _second_moments(points, centre, axes)
    variances, turn = np.linalg.eigh(products / n)
    spread = variances > 16 * dims * EPS * variances[-1]
    chosen = np.flatnonzero(spread)[::-1][:components]
    if not len(chosen):
        return spark.createDataFrame([], schema)
    main = (axes @ turn)[:, chosen]
    main *= np.sign(main[np.abs(main).argmax(axis=0), np.arange(len(chosen))])
    scaled = main / np.sqrt(variances[chosen])
    explained = variances[chosen] / variances.sum()
    means, squares = _second_moments(points, centre, scaled)
    error = float(np.abs(squares / n - np.outer(means, means) / n**2 - np.eye(len(chosen))).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.array([s % 2**64 for s in sums], dtype=np.uint64)
        for batch in batches:
            block = _matrix(batch.column("x"), dims)
            placed = (block - centre) @ scaled
            # Modulo 2**64 the sum of squares is exact; the estimate tells whether it fits.
            off = np.uint64(n) * block.astype(np.uint64) - total
            deviation = (off * off).sum(axis=1, dtype=np.uint64)
            fits = ((block - centre) ** 2).sum(axis=1) * float(n) ** 2 < 2.0**63 * (1 - 1e-9)
            times = len(chosen)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(identity).take(pa.array(np.repeat(np.arange(len(block)), times))),
                    pa.array(np.tile(np.arange(1, times + 1, dtype=np.int32), len(block))),
                    pa.array(np.full(placed.size, n, dtype=np.int64)),
                    pa.array(np.repeat(deviation.astype(np.int64), times), mask=np.repeat(~fits, times)),
                    pa.array(placed.ravel()),
                    pa.array(np.tile(explained, len(block))),
                    pa.array(np.full(placed.size, error)),
                ],
                names=[identity, *(field.split()[0] for field in RESULT.split(", "))],
            )

    return rows.mapInArrow(place, schema)
