"""Compaction, change logs and look-backs on a small keyed log."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from logbrook import schemas
from logbrook.operators import logs, sequences

# A made-up keyed log in one partition: (offset, key, value); None is a tombstone.
KEYED_LOG = [
    (0, "one", "one"),
    (1, "two", "two"),
    (2, "three", "three"),
    (3, "three", None),
    (4, "four", "four"),
    (5, "three", "3")
]


def _log(spark, entries):
    base = dt.datetime(2026, 3, 2)
    rows = [
        (k.encode(), None if v is None else v.encode(), "t", 0, o, base + dt.timedelta(seconds=o), 0)
        for o, k, v in entries
    ]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def test_compaction(spark):
    assert sorted(r.offset for r in logs.compact(_log(spark, KEYED_LOG)).collect()) == [0, 1, 4, 5]
    assert sorted(r.offset for r in logs.compact(_log(spark, KEYED_LOG[:4])).collect()) == [0, 1]


def test_compaction_ignores_arrival_order_and_copies(spark):
    shuffled = list(reversed(KEYED_LOG)) + KEYED_LOG[:2]
    assert sorted(r.offset for r in logs.compact(_log(spark, shuffled)).collect()) == [0, 1, 4, 5]


def test_changelog_replays_to_the_compacted_state(spark):
    rows = logs.changelog(_log(spark, KEYED_LOG), bucket_width=2).orderBy("offset").collect()
    assert [r.op for r in rows] == ["insert", "insert", "insert", "delete", "insert", "insert"]
    state = {}
    for r in rows:
        if r.op == "delete":
            state.pop(r.key, None)
        else:
            assert (r.op == "insert") == (r.key not in state)
            state[r.key] = r.value
    assert state == {r.key: r.value for r in logs.compact(_log(spark, KEYED_LOG)).collect()}


def test_bucketed_lookbacks_match_a_plain_scan(spark):
    # Made-up timestamps that go back and forth, spread over several offset buckets.
    stamps = [5, 3, 9, 1, 9, 2, 10, 4, 11, 0]
    df = spark.createDataFrame([(0, i * 3, s) for i, s in enumerate(stamps)], "k int, o long, s long")
    for width in (1, 2, 7, 100):
        out = sequences.max_before(df, ["k"], ["o"], "s", F.floor(F.col("o") / width), "m").orderBy("o").collect()
        assert [r.m for r in out] == [None] + [max(stamps[:i]) for i in range(1, len(stamps))]
        prev = sequences.previous_row(df, ["k"], ["o"], ["s"], F.floor(F.col("o") / width)).orderBy("o").collect()
        assert [r.previous.s if r.previous else None for r in prev] == [None] + stamps[:-1]


def test_run_ends_match_sorting(spark):
    rng = random.Random(7)
    # Made-up offsets with gaps and repeats in three keys, one of them short.
    data = {0: rng.sample(range(0, 5000), 900), 1: rng.sample(range(100, 400), 120), 2: list(range(10))}
    rows = [(k, v) for k, vs in data.items() for v in vs + vs[:5]]
    df = spark.createDataFrame(rows, "k int, offset long")
    for n in (1, 7, 100, 500):
        for width in (3, 50, 10_000):
            got = sorted(tuple(r) for r in sequences.run_ends(df, ["k"], "offset", n, width).collect())
            runs = {k: [sorted(set(vs))[i : i + n] for i in range(0, len(set(vs)), n)] for k, vs in data.items()}
            assert got == [(k, i, run[-1]) for k in data for i, run in enumerate(runs[k])], (n, width)


def test_medians_match_sorting(spark):
    rng = random.Random(8)
    data = {k: [rng.randrange(-20, 20) ** 3 for _ in range(n)] for k, n in enumerate((1, 2, 3, 50, 51, 400))}
    df = spark.createDataFrame([(k, v) for k, vs in data.items() for v in vs], "k int, v long")
    for width in (1, 30, 1e6):
        got = {r.k: (r.n, r.median) for r in sequences.medians(df, ["k"], "v", width).collect()}
        assert got == {k: (len(vs), statistics.median(vs)) for k, vs in data.items()}


def test_consumer_lag_without_broadcast_matches(spark, odd_dir):
    from logbrook.operators import offsets
    from logbrook.sources.tables import read_all_topics, read_table

    commits, messages = read_table(spark, odd_dir, "consumer_offsets"), read_all_topics(spark, odd_dir)
    broadcast = {tuple(r) for r in offsets.consumer_lag(commits, messages).collect()}
    for width in (7, 1000, 10_000_000):
        bucketed = {tuple(r) for r in offsets.consumer_lag(commits, messages, bucket_width=width).collect()}
        assert bucketed == broadcast, width
