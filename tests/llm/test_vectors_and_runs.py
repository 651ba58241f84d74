"""Nearest neighbours, whitening and periodic runs against plain versions, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logbrook.llm import hash_forest, periodic_runs, whitening
from logbrook.llm.queries import run_report
from logbrook.llm.singular import right_singular

VECTORS = "vec_id bigint, embedding array<float>, label int, n bigint"


def made_up_vectors(count: int, entries: int = 16) -> list[tuple]:
    """Clustered vectors of different lengths, forty equal ones, and rows that take no part."""
    random = np.random.default_rng(2)
    middles = random.normal(size=(12, entries))
    found = middles[random.integers(0, 12, count)] + random.normal(size=(count, entries)) * 0.6
    found[10:50] = found[10]
    rows = [(i, v.astype(np.float32).tolist(), i % 3, 1) for i, v in enumerate(found)]
    odd = [None, [], [None] * entries, [float("nan")] * entries, [float("inf")] + [0.0] * (entries - 1), [1.0, 2.0]]
    return rows + [(count + i, v, None, None) for i, v in enumerate(odd)]


@pytest.mark.parametrize(("count", "block"), [(12, 20_000), (3000, 20_000), (3000, 100)])
def test_neighbours_are_the_nearest(spark, monkeypatch, count, block):
    monkeypatch.setattr(hash_forest, "BLOCK", block)
    rows = made_up_vectors(count)
    rows.append((count + 50, [0.0] * 16, 0, 0))
    found = hash_forest.nearest(spark.createDataFrame(rows + rows[:3], VECTORS), F.col("vec_id") % 20 == 0).collect()
    vectors = np.array([r[1] for r in rows[:count]], dtype=float)
    kept = wanted = 0
    for query in range(0, count, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [int(i) for i in np.lexsort((np.arange(count), -scores)) if i != query][:20]
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, len(order) + 1))
        assert [(-r.score, r.vec_id) for r in got] == sorted((-r.score, r.vec_id) for r in got)
        assert np.allclose([r.score for r in got], scores[[r.vec_id for r in got]], rtol=1e-14)
        kept, wanted = kept + len({r.vec_id for r in got} & set(order)), wanted + len(order)
    assert kept >= 0.9 * wanted
    assert {r.query_id for r in found} == set(range(0, count, 20))


def test_equal_vectors_come_in_order_of_their_keys(spark):
    found = hash_forest.nearest(spark.createDataFrame(made_up_vectors(3000), VECTORS), F.col("vec_id") == 20)
    copies = [r.vec_id for r in found.orderBy("rank").collect() if 10 <= r.vec_id < 50]
    assert copies and copies == [i for i in range(10, 50) if i != 20][: len(copies)]


def test_tables_without_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([(1, None, 1, 1)], VECTORS)
    assert hash_forest.nearest(empty, F.lit(True)).count() == 0
    assert whitening.whiten(empty).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, 1)] * 2, VECTORS)).count() == 0


def test_whitened_vectors_equal_those_of_the_covariance(spark):
    rows = made_up_vectors(500)
    table = whitening.whiten(spark.createDataFrame(rows + rows[:3], VECTORS).repartition(40)).toPandas()
    whole = np.floor(64 * np.array([r[1] for r in rows[:500] + rows[:3]], dtype=float)).astype(int) + whitening.SHIFT
    n, sums = len(whole), whole.sum(axis=0)
    centred = whole - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert set(table.n) == {n} and table.identity_error.max() < 1e-9
    for component in range(1, 17):
        got = table[table.component == component].sort_values("vec_id")
        order = np.argsort([r[0] for r in rows[:500] + rows[:3]], kind="stable")
        assert got.deviation.astype(int).tolist() == ((n * whole - sums) ** 2).sum(axis=1)[order].tolist()
        wanted = (centred @ directions[:, -component] / np.sqrt(values[-component]))[order]
        assert np.allclose(got.whitened * np.sign(got.whitened.iloc[0] * wanted[0]), wanted, atol=1e-8)
        assert np.allclose(got.explained, values[-component] / values.sum())


@pytest.mark.parametrize("values", [[1.0] * 9, [3, 3, 2, 2, 2, 1, 0, 0], [10.0**-k for k in range(8)], [0.0] * 4, [5.0]])
def test_singular_vectors_also_of_equal_values(values):
    random = np.random.default_rng(1)
    turned = np.linalg.qr(random.normal(size=(len(values), len(values))))[0]
    for matrix in (np.diag(values).astype(float), np.linalg.qr(np.diag(values) @ turned)[1]):
        found, vectors = right_singular(matrix, 99)
        assert np.allclose(np.sqrt(found), [v for v in values if v], rtol=1e-7)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
        assert np.allclose(np.linalg.norm(matrix @ vectors, axis=0), np.sqrt(found), atol=1e-9)


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and least period of every run, by comparing all words for each period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_those_found_word_by_word(spark, odd_docs):
    random = np.random.default_rng(4)
    texts = []
    for _ in range(60):
        parts = [
            " ".join(np.tile(random.choice(list("abcé"), random.integers(1, 15)), random.integers(1, 9)))
            for _ in range(random.integers(1, 6))
        ]
        texts.append("\n\n".join(parts))
    rows = [(100 + i, t, None, None, None) for i, t in enumerate(texts)]
    docs = odd_docs.where("doc_id NOT IN (5, 6)").unionByName(spark.createDataFrame(rows, odd_docs.schema))
    found = {r.doc_id: r for r in run_report(docs).collect()}
    for doc in docs.collect():
        words = [w.decode() for w in (doc.text or "").encode().split()]
        runs, got = plain_runs(words), found[doc.doc_id]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (got.n_runs, got.start, got.length, got.period) == (len(runs), *best)
        assert got.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert got.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_runs_of_long_texts(spark):
    rows = [(1, "tick tock " * 40_000), (2, " ".join(map(str, range(80_000))))]
    found = periodic_runs.with_runs(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(r.n_runs, r.length, r.period) for r in found] == [(1, 80_000, 2), (0, None, None)]
    assert found[0].collapsed == "tick tock"
    assert periodic_runs.with_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
