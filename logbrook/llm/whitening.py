"""Whitening embeddings: principal components scaled to unit variance, from one pass of blockwise QR.

Tasks fold their rows into a small summary each: the count, exact sums and the triangle R of the centred rows.  Two
summaries join by a QR of both triangles and one row for the distance of their means, so no covariance is formed and
nothing but triangles is shuffled.  The singular values and vectors of the last R give the directions.

Rows whose vector is null, empty, or holds null or non-finite entries take no part.  Where lengths differ, the most
frequent one counts (of equally frequent ones the longest) and other rows are left out.  Repeated rows and repeated or
null ids each count and each get their values.  An empty table, or one whose vectors are all equal, has no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbrook.llm.singular import right_singular

#: Components returned at most.
MOST_COMPONENTS = 32
#: An entry c counts as the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Summaries that one task joins at a time.
FAN_IN = 32
_SUMMARY = "part bigint, n bigint, sums array<bigint>, triangle binary"


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` found: rows, their sums by dimension, and for each component its direction, variance and share."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whitened(self, whole: np.ndarray) -> np.ndarray:
        """The components of rows of whole numbers."""
        base = self.sums // self.n
        centred = (whole - base) - (self.sums - self.n * base) / self.n
        return centred @ self.directions / np.sqrt(self.variances)


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector takes part."""
    whole = ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(whole)
    length = F.size(vector).alias("length")
    common = rows.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector) == common.length) if common else rows


def _whole(column: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(entries * SCALE).astype(np.int64).reshape(len(column), -1) + SHIFT


def _joined(one: tuple | None, other: tuple) -> tuple:
    """The summary of the rows of both summaries."""
    if one is None:
        return other
    (n, sums, r), (m, more, t) = one, other
    apart = np.array([float(x) for x in sums * m - more * n]) / (n * m) if n * m < 1 << 40 else sums / n - more / m
    between = np.sqrt(n / (n + m) * m) * apart
    return n + m, sums + more, np.linalg.qr(np.vstack([r, t, between]), mode="r")


def _summary(whole: np.ndarray) -> tuple:
    n, sums = len(whole), whole.sum(axis=0)
    base = sums // n
    centred = (whole - base) - (sums - n * base) / n
    r = np.linalg.qr(np.vstack([centred, np.zeros((whole.shape[1], whole.shape[1]))]), mode="r")
    return n, sums, r


def _as_batch(part: int, summary: tuple) -> pa.RecordBatch:
    n, sums, r = summary
    return pa.RecordBatch.from_pydict(
        {"part": [part], "n": [n], "sums": pa.array([sums.tolist()], pa.list_(pa.int64())), "triangle": [r.tobytes()]}
    )


def _summaries(vectors: DataFrame) -> DataFrame:
    """One row for each task with rows: the summary of its rows."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        found = None
        for batch in batches:
            if batch.num_rows:
                found = _joined(found, _summary(_whole(batch.column(0))))
        if found:
            yield _as_batch(TaskContext.get().partitionId(), found)

    return vectors.mapInArrow(fold, _SUMMARY)


def _fewer(summaries: DataFrame, groups: int) -> DataFrame:
    """The summaries joined to one for each remainder of their part by ``groups``."""

    def join(key: tuple, table: pa.Table) -> pa.Table:
        found = None
        size = len(table.column("sums")[0])
        for row in table.sort_by("part").to_pylist():
            triangle = np.frombuffer(row["triangle"]).reshape(-1, size)
            found = _joined(found, (row["n"], np.array(row["sums"]), triangle))
        return pa.Table.from_batches([_as_batch(key[0].as_py(), found)])

    return summaries.groupBy(F.pmod("part", F.lit(groups)).alias("group")).applyInArrow(join, _SUMMARY)


def fit(rows: DataFrame, vector: str = "embedding", most: int = MOST_COMPONENTS) -> Whitening | None:
    """Directions that whiten the vectors of ``rows``, which are all usable; None without rows or variance."""
    summaries = _summaries(rows.select(vector))
    for groups in (FAN_IN**2, FAN_IN, 1):
        summaries = _fewer(summaries, groups)
    found = summaries.first()
    if found is None:
        return None
    sums = np.array(found.sums)
    triangle = np.frombuffer(found.triangle).reshape(-1, len(sums))
    values, directions = right_singular(triangle, most)
    if not len(values):
        return None
    model = Whitening(found.n, sums, directions, values / found.n, values / (triangle**2).sum())
    return Whitening(**{**vars(model), "identity_error": _identity_error(rows.select(vector), model)})


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened rows' covariance, less the identity, measured on all rows."""
    size = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                rows = np.column_stack([model.whitened(_whole(batch.column(0))), np.ones(batch.num_rows)])
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "product": total.ravel()})

    sums = vectors.mapInArrow(products, "place bigint, product double").groupBy("place").agg(F.sum("product"))
    total = np.zeros((size + 1) ** 2)
    for place, product in sums.collect():
        total[place] = product
    total = total.reshape(size + 1, -1) / model.n
    return float(np.abs(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) - np.eye(size)).max())


def _deviations(whole: np.ndarray, model: Whitening) -> list[int]:
    """The sum of (n * entry - the dimension's sum) ** 2 of each row, exactly."""
    n = model.n
    base = model.sums // n
    rest = (model.sums - n * base).tolist()
    near = whole - base
    squares = (near * near).sum(axis=1).tolist()
    # The remainders reach n, so their products with entries are summed in halves that cannot overflow.
    low, high = np.array([r & 0xFFFFFF for r in rest]), np.array([r >> 24 for r in rest])
    cross = [a + (b << 24) for a, b in zip((near @ low).tolist(), (near @ high).tolist())]
    fixed = sum(r * r for r in rest)
    return [n * (n * s - 2 * c) + fixed for s, c in zip(squares, cross)]


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = MOST_COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, the component with the largest variance being number 1.

    Columns: the key, ``component``, ``n`` (rows of the fit), ``deviation`` (decimal: the row's squared distance from the
    mean times n squared, in whole numbers), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened rows' covariance is from the identity).
    """
    kind = rows.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, "
        "identity_error double"
    )
    part = usable(rows.select(key, vector), vector)
    model = fit(part, vector, most)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    size = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for start in range(0, big.num_rows, 2000):
                batch = big.slice(start, 2000)
                whole = _whole(batch.column(1))
                at = np.repeat(np.arange(len(whole)), size)
                deviations = pa.array(_deviations(whole, model), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(at), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(whole))),
                        pa.array(np.full(len(at), model.n)), deviations.take(at), pa.array(model.whitened(whole).ravel()),
                        pa.array(np.tile(model.explained, len(whole))), pa.array(np.full(len(at), model.identity_error)),
                    ],
                    names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return part.mapInArrow(project, schema)


def deviation_as_long() -> Column:
    """The deviation as a long; an error where it does not fit one."""
    return F.col("deviation").cast("bigint").alias("deviation")
