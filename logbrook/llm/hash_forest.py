"""Approximate nearest neighbours by inner product, with a forest of hash strings.

Every tree writes each vector as a string of characters: a character names the axis, and its side, that a random rotation
of the vector lies nearest to.  Near vectors share long prefixes.  A search starts at the longest prefixes that many
vectors of a table this size share and looks at all that share the query's prefix in any tree.  All trees then ascend together to the
next shorter prefix for those queries whose result is not good enough yet, at last to the empty prefix, which all vectors
share.  A result is good enough when a vector as similar as its last one would have been met with the wanted probability;
how often two vectors of a given similarity get the same character is measured on random pairs.

Vectors of different lengths count by their directions after one more entry makes them all equally long, so that the
largest inner product is the smallest angle.

Rows whose vector is null, empty, zero or holds null or non-finite entries take no part, nor do rows with a null key or
with fewer or more entries than most.  Repeated rows count once.  With fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbrook.llm.texts import written
from logbrook.llm.whitening import usable

TREES = 48
#: The probability with which the least similar result must have been met.
TARGET = 0.9
#: Rows of one prefix that one task compares with at most as many queries; larger groups are split.
BLOCK = 20_000
#: A search starts at prefixes that this many vectors share on average: to look at fewer costs no less.
SHARED = 100


@dataclass(frozen=True)
class Forest:
    """Random rotations for vectors of ``entries`` numbers of type ``number``, none longer than ``longest``."""

    entries: int
    number: str
    longest: float
    depth: int
    trees: int = TREES
    seed: int = 7

    @cached_property
    def rotations(self) -> np.ndarray:
        """By tree and place in the string."""
        random = np.random.default_rng(self.seed).normal(size=(self.trees, self.depth, self.entries + 1, self.entries + 1))
        return np.linalg.qr(random)[0].astype(np.float32)

    def prefixes(self, vectors: np.ndarray, stored: bool, depth: int) -> np.ndarray:
        """The first ``depth`` characters of each vector, by tree; ``stored`` ones get the entry that makes up for their length."""
        scaled = vectors / self.longest if stored else vectors / np.linalg.norm(vectors, axis=1)[:, None]
        rest = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)) if stored else np.zeros(len(scaled))
        full = np.column_stack([scaled, np.where(rest < 1e-4, 0, rest)]).astype(np.float32)
        out = np.empty((len(full), self.trees, depth), np.int32)
        for tree, place in np.ndindex(self.trees, depth):
            out[:, tree, place] = _characters(full @ self.rotations[tree, place])
        return out

    @cached_property
    def same(self) -> tuple[np.ndarray, np.ndarray]:
        """(similarities, how often two vectors that similar get the same character)."""
        random = np.random.default_rng(self.seed)
        one, other = random.normal(size=(2, 20_000, self.entries))
        grid = np.linspace(-1, 1, 81)
        left = _characters(one)
        return grid, np.array([(left == _characters(s * one + np.sqrt(1 - s * s) * other)).mean() for s in grid])

    def recall(self, similarity: np.ndarray, depth: int) -> np.ndarray:
        """The probability that vectors of this similarity share a prefix of this length in some tree."""
        return 1 - (1 - np.interp(similarity, *self.same) ** depth) ** self.trees


def _characters(rotated: np.ndarray) -> np.ndarray:
    axis = np.abs(rotated).argmax(axis=1)
    return 2 * axis + (rotated[np.arange(len(rotated)), axis] > 0)


def _matrix(column: pa.Array, number: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), number).reshape(len(column), -1).astype(float)


def _keyed(vectors: DataFrame, forest: Forest, depth: int, stored: bool) -> DataFrame:
    """A row for each vector and tree: ``id``, ``vector`` and ``prefix``, the tree and the string's first characters."""
    base = 2 * (forest.entries + 1)
    trees = forest.trees if depth else 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                strings = forest.prefixes(_matrix(batch.column(1), forest.number), stored, depth)
                at = np.repeat(np.arange(batch.num_rows), trees)
                prefix = np.tile(np.arange(trees, dtype=np.int64), batch.num_rows).reshape(-1, trees)
                for place in range(depth):
                    prefix = prefix * base + strings[:, :, place]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(prefix.ravel())],
                    names=["id", "vector", "prefix"],
                )

    return vectors.mapInArrow(split, f"id {vectors.schema['id'].dataType.simpleString()}, vector binary, prefix bigint")


def _cells(rows: DataFrame, own: str, other: str, splits: DataFrame) -> DataFrame:
    """Deal the rows of a large prefix over a grid of cells: each row has one place along its side and all of the other."""
    place = F.pmod(F.xxhash64("id"), F.coalesce(own, F.lit(1)))
    across = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, F.lit(1)) - 1)).alias("across")
    dealt = rows.join(splits, "prefix", "left").select("id", "vector", "prefix", place.alias("along"), across)
    cell = ("along", "across") if own == "row_parts" else ("across", "along")
    return dealt.select("id", "vector", "prefix", F.col(cell[0]).alias("i"), F.col(cell[1]).alias("j"))


def _nearest_in_cells(rows: DataFrame, queries: DataFrame, number: str, count: int) -> DataFrame:
    """The best ``count`` rows of each query in each cell: query_id, vec_id and score."""
    kind = rows.schema["id"].dataType.simpleString()
    parts = []
    for part, is_query in ((queries, True), (rows, False)):
        parts.append(part.withColumn("is_query", F.lit(is_query)))
    cells = parts[0].unionByName(parts[1])
    # Queries come first in each cell, so that only they are kept while the rows pass.
    ordered = cells.repartition("prefix", "i", "j").sortWithinPartitions("prefix", "i", "j", F.desc("is_query"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, vectors = None, [], []
        for batch in batches:
            places = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3, 4, 5)]).astype(np.int64)
            new = np.flatnonzero((np.diff(places, axis=0) != 0).any(axis=1)) + 1
            for start, end in zip([0, *new], [*new, len(places)]):
                if start == end:
                    continue
                here, some = tuple(places[start, :3]), batch.slice(start, end - start)
                if here != cell:
                    cell, ids, vectors = here, [], []
                if places[start, 3]:
                    ids += some.column(0).to_pylist()
                    vectors.append(_matrix(some.column(1), number))
                elif ids:
                    vectors = [np.concatenate(vectors)]
                    yield from _best(ids, vectors[0], some, number, count)

    return ordered.mapInArrow(search, f"query_id {kind}, vec_id {kind}, score double")


def _best(ids: list, queries: np.ndarray, rows: pa.RecordBatch, number: str, count: int) -> Iterator[pa.RecordBatch]:
    """The best rows of one batch for each query, with equal scores for equal vectors."""
    vectors, own = _matrix(rows.column(1), number), np.array(rows.column(0).to_pylist())
    ids = np.array(ids)
    order = np.argsort(own, kind="stable")
    vectors, own = vectors[order], own[order]
    for start in range(0, len(ids), 500):
        some, names = queries[start : start + 500], ids[start : start + 500]
        # Products of blocks differ in the last bits; rounded, copies tie, and the smaller id stays first.
        near = np.round(some @ vectors.T / np.linalg.norm(some, axis=1)[:, None], 12)
        near[names[:, None] == own] = -np.inf
        if len(own) > count + 1:
            bound = -np.partition(-near, count, axis=1)[:, count]
            query, row = np.nonzero(near >= bound[:, None])
        else:
            query, row = np.nonzero(near > -np.inf)
        order = np.lexsort((row, -near[query, row], query))
        query, row = query[order], row[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) <= count
        query, row = query[first], row[first]
        keep = names[query] != own[row]
        query, row = query[keep], row[keep]
        scores = np.ascontiguousarray(some[query] * vectors[row]).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[query]), pa.array(own[row]), pa.array(scores)], names=["query_id", "vec_id", "score"]
        )


def _search(rows: DataFrame, queries: DataFrame, forest: Forest, depth: int, count: int) -> DataFrame:
    """The best ``count`` rows of each query among those that share a prefix of this length with it in any tree."""
    stored, asked = _keyed(rows, forest, depth, True), _keyed(queries, forest, depth, False)
    sizes = stored.groupBy("prefix").count().where(F.col("count") > BLOCK)
    wanted = asked.groupBy("prefix").count().where(F.col("count") > BLOCK)
    splits = sizes.withColumnRenamed("count", "rows").join(wanted.withColumnRenamed("count", "queries"), "prefix", "full")
    parts = lambda c: F.ceil(F.coalesce(c, F.lit(1)) / BLOCK).cast("bigint")
    splits = written(splits.select("prefix", parts("rows").alias("row_parts"), parts("queries").alias("query_parts")), "prefixes")
    found = _nearest_in_cells(
        _cells(stored, "row_parts", "query_parts", splits), _cells(asked, "query_parts", "row_parts", splits),
        forest.number, count,
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def nearest(
    rows: DataFrame, is_query: Column, count: int = 20, key: str = "vec_id", vector: str = "embedding", target: float = TARGET
) -> DataFrame:
    """The ``count`` rows with the largest inner product with each row that ``is_query`` picks, itself left out.

    Columns: query_id, rank (from 1), vec_id and score.  Equal scores are ordered by key.
    """
    part = usable(rows.where(F.col(key).isNotNull()), vector).where(F.exists(vector, lambda c: c != 0))
    kind = rows.schema[key].dataType.simpleString()
    number = "<f4" if rows.schema[vector].dataType.elementType.simpleString() == "float" else "<f8"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
                packed = pa.array([v.tobytes() for v in vectors.astype(number)], pa.binary())
                lengths = pa.array(np.sqrt((vectors**2).sum(axis=1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), packed, lengths, batch.column(2)], names=["id", "vector", "length", "is_query"]
                )

    part = part.select(key, vector, is_query.alias("is_query")).dropDuplicates([key])
    packed = written(part.mapInArrow(pack, f"id {kind}, vector binary, length double, is_query boolean"), "vectors")
    size = packed.agg(F.count("*"), F.max("length"), F.max(F.octet_length("vector"))).first()
    schema = f"query_id {kind}, rank int, vec_id {kind}, score double"
    if not size[0]:
        return rows.sparkSession.createDataFrame([], schema)
    entries = size[2] // int(number[-1])
    depth = max(1, int(np.log(size[0] / SHARED) / np.log(2 * entries + 2)))
    forest = Forest(entries, number, size[1] * (1 + 1e-12), depth)
    vectors, pending = packed.select("id", "vector"), packed.where("is_query").select("id", "vector", "length")
    done = []
    while True:
        found = written(_search(vectors, pending.select("id", "vector"), forest, depth, count), "neighbours")
        if not depth:
            done.append(found)
            break
        # A result is final if vectors as near as its last one are met often enough.
        last = found.where(F.col("rank") == count).select(F.col("query_id").alias("id"), "score")
        grid = np.linspace(0, 1, 2001)
        least = float(grid[np.argmax(forest.recall(grid, depth) >= target)])
        enough = last.join(pending, "id").where(F.col("score") >= least * F.col("length") * forest.longest).select("id")
        enough = written(enough, "answered")
        done.append(found.join(enough.withColumnRenamed("id", "query_id"), "query_id", "left_semi"))
        pending = pending.join(enough, "id", "left_anti")
        if pending.isEmpty():
            break
        depth -= 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("query_id", "rank", "vec_id", "score")
