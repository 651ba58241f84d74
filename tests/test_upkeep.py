"""Upkeep of catalog tables on small made-up rows: results, what is rewritten, and reruns."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logbrook.operators import logs
from logbrook.plans import landed, measurements, upkeep
from logbrook.sinks import tables

MESSAGES = "offset bigint, key binary, value binary, partition int"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def files_of(spark, name, partition):
    found = spark.table(name).select(partition, F.col("_metadata.file_path").alias("file")).distinct().collect()
    files = defaultdict(set)
    for value, file in found:
        files[value].add(file)
    return files


def test_compacted_files_hold_bounded_ranges_of_offsets(spark, scratch_dir):
    rng = random.Random(3)
    offsets = {0: range(0, 400), 1: sorted(rng.sample(range(5000), 333)), 2: [7]}
    rows = [(o, None if o % 5 else b"\xff", b"", p) for p, held in offsets.items() for o in held]
    for number in range(4):  # four commits
        part = spark.createDataFrame(rows[number::4], MESSAGES)
        tables.append(part.repartition(6), f"{scratch_dir}/small", partition_by=["partition"])
    tables.partition_table(spark, "many_files", spark.createDataFrame([], MESSAGES), "partition", f"{scratch_dir}/small")

    packed = upkeep.compact_files(spark, "many_files", f"{scratch_dir}/packed", most_rows=40)
    assert rows_of(packed.drop("file")) == sorted(((o, k and bytearray(k), bytearray(v), p) for o, k, v, p in rows), key=str)
    ranges = defaultdict(list)
    for r in packed.groupBy("partition", "file").agg(F.min("offset"), F.max("offset"), F.count("*")).collect():
        ranges[r.partition].append(tuple(r)[2:])
    assert packed.select("file").distinct().count() == sum(map(len, ranges.values()))
    for p, held in ranges.items():
        held.sort()
        assert max(n for _, _, n in held) <= 40 and len(held) <= 1 + len(offsets[p]) / 20
        assert all(a[1] < b[0] for a, b in zip(held, held[1:]))
    assert spark.read.parquet(f"{scratch_dir}/small").count() == len(rows)  # for readers that began before

    again = upkeep.compact_files(spark, "many_files", f"{scratch_dir}/packed_again", most_rows=40)
    assert rows_of(again.drop("file")) == rows_of(packed.drop("file"))


def test_an_empty_table_is_compacted_to_an_empty_one(spark, scratch_dir):
    tables.partition_table(spark, "no_files", spark.createDataFrame([], MESSAGES), "partition", f"{scratch_dir}/none")
    assert upkeep.compact_files(spark, "no_files", f"{scratch_dir}/packed").count() == 0


def test_views_of_deleted_pages_go(spark, scratch_dir):
    sent = [
        (1, b"gone", b"{}", 0), (2, b"gone", None, 0), (2, b"gone", None, 0), (1, b"back", None, 0), (2, b"back", b"", 0),
        (5, b"both", b"{}", 0), (5, b"both", None, 1), (9, None, None, 0),
    ]
    pages = upkeep.deleted_pages(spark.createDataFrame(sent, MESSAGES))
    assert rows_of(pages) == [("both",), ("gone",)]

    views = [("gone", 1, 0), ("back", 2, 0), ("back", 2, 0), ("never", None, 0), ("gone", 1, 1), ("Gone", 3, 2), (None, 4, 2)]
    source = spark.createDataFrame(views, "pageid string, duration_ms int, src_partition int")
    tables.partition_table(spark, "purged", source, "src_partition", f"{scratch_dir}/views")
    before = files_of(spark, "purged", "src_partition")
    left = sorted((v for v in views if v[0] != "gone"), key=str)
    assert rows_of(upkeep.purge_pages(spark, "purged", pages, f"{scratch_dir}/once")) == left
    after = files_of(spark, "purged", "src_partition")
    assert after[2] == before[2] and not after[0] & before[0] and 1 not in after
    assert rows_of(upkeep.purge_pages(spark, "purged", pages, f"{scratch_dir}/twice")) == left
    assert files_of(spark, "purged", "src_partition") == after


def test_only_days_with_new_views_are_counted_again(spark, scratch_dir):
    day = 86_400_000
    schema = "userid string, pageid string, viewtime bigint"
    old = [("a", "p", 0), ("b", "p", 5), ("a", "p", day), ("a", "q", -1), ("a", "q", 1 << 62)]
    new = [("a", "p", day + 1), ("b", "p", day + 2), ("b", "q", day), ("c", "r", 9 * day), ("b", "q", 1 << 62)]
    landed_views, new_views = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    rollup = upkeep.page_days(upkeep.with_day(landed_views, False))
    tables.partition_table(spark, "rollup", rollup, "day_number", f"{scratch_dir}/landed")
    before = files_of(spark, "rollup", "day_number")
    refreshed = upkeep.refresh_page_days_in(spark, "rollup", landed_views, new_views, f"{scratch_dir}/once")
    wanted = [
        ("1969-12-31", "q", 1, 1, 0), ("1970-01-01", "p", 2, 2, 0), ("1970-01-02", "p", 3, 2, 2), ("1970-01-02", "q", 1, 1, 1),
        ("1970-01-10", "r", 1, 1, 1), (None, "q", 2, 2, 1),
    ]
    text = refreshed.withColumn("day", F.col("day").cast("string"))
    assert rows_of(text) == sorted(wanted, key=str)
    after = files_of(spark, "rollup", "day_number")
    assert {d for d in before if after[d] == before[d]} == {-1, 0}
    again = upkeep.refresh_page_days_in(spark, "rollup", landed_views, new_views, f"{scratch_dir}/twice")
    assert rows_of(again.withColumn("day", F.col("day").cast("string"))) == sorted(wanted, key=str)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_the_refreshed_rollup_equals_one_made_at_once(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ends = {r[0]: r[1] for r in landed.landed(spark, data_dir).groupBy("src_partition").agg(F.max("src_offset")).collect()}
    views, new = defaultdict(set), defaultdict(set)
    at_once = landed.unique_landed(landed.landed(spark, data_dir)).collect()
    sent = [r for r in landed.topic_rows(spark, data_dir).collect() if r.src_offset > ends.get(r.src_partition, -1)]
    for r in [*at_once, *sent]:
        key = (r.viewtime // 86_400_000, r.pageid)
        views[key].add((r.src_partition, r.src_offset, r.userid))
        if r.src_offset > ends.get(r.src_partition, -1):
            new[key].add((r.src_partition, r.src_offset))
    wanted = {k: (len(v), len({u for _, _, u in v}), len(new[k])) for k, v in views.items()}
    found = upkeep.refresh_page_days(spark, data_dir).withColumn("day", F.unix_date("day")).collect()
    assert {(r.day, r.pageid): (r.views, r.users, r.new_views) for r in found} == wanted and len(found) == len(wanted)


def test_a_merge_rewrites_only_files_that_hold_incoming_positions(spark, scratch_dir):
    rows = spark.range(1000).select(
        F.col("id").alias("viewtime"), F.lit("u").alias("userid"), F.lit("p").alias("pageid"), F.lit(None).cast("string").alias("referrer"),
        F.lit(1).alias("duration_ms"), F.timestamp_millis("id").alias("ts"), (F.col("id") % 2).cast("int").alias("src_partition"),
        (F.col("id") * 100).alias("src_offset"),
    )
    path = f"{scratch_dir}/landed"
    for start in range(0, 1000, 250):
        rows.where(F.col("viewtime").between(start, start + 249)).coalesce(1).write.mode("append").partitionBy("src_partition").parquet(path)
    incoming = rows.where("viewtime IN (10, 20, 600)").withColumn("userid", F.lit("new"))
    incoming = incoming.union(incoming.limit(1).withColumns({"src_offset": F.lit(5000).cast("bigint"), "src_partition": F.lit(7)}))
    files = landed.files_with_positions(spark.read.parquet(path), incoming)
    assert len(files) == 2 and all("src_partition=0" in f for f in files)
    merged = landed.merge_into_landed(spark, path, incoming, f"{scratch_dir}/merged")
    assert merged.count() == 1001 and merged.where("userid = 'new'").count() == 4
    assert spark.read.parquet(f"{scratch_dir}/merged").count() == 251


def test_users_who_leave_after_a_view(spark):
    rng, pause = random.Random(4), measurements.PAUSE_MS
    views = [(rng.choice("ab"), rng.randrange(-40, 40) * pause // 2 + rng.randrange(-2, 3)) for _ in range(60)]
    measured = views[:30] + [("a", t + rng.randrange(-pause, pause)) for _, t in views] + [("nobody", 0), ("a", (1 << 63) - 1), ("a", -(1 << 63))]
    schema = "userid string, viewtime bigint"
    found = measurements.left_after(spark.createDataFrame(measured, schema), spark.createDataFrame(views, schema))
    wanted = [(u, t, not any(v == u and 0 < at - t < pause for v, at in views)) for u, t in measured]
    assert rows_of(found) == sorted(wanted, key=str) and len({w[2] for w in wanted}) == 2


def test_continued_compaction_equals_a_full_one(spark, scratch_dir):
    rng = random.Random(5)
    sent = [
        (o, rng.choice([None, b"a", b"b", b"\xff", b"c"]), rng.choice([None, b"", b"1", b"2"]), p)
        for p in range(3) for o in range(0, 90, 1 + p)
    ]
    log = spark.createDataFrame(sent, MESSAGES).withColumn("timestamp", F.timestamp_seconds("offset"))
    path = f"{scratch_dir}/state"
    for end in (0, 31, 60, 60, 100):
        so_far = log.where((F.col("offset") < end) & (F.col("partition") * 30 < end))  # partitions appear one by one
        assert rows_of(upkeep.compact_further(spark, so_far, path)) == rows_of(logs.compact(so_far))
    assert len(tables.finished_folders(spark, path)) == 4  # the run without new messages wrote none
    # Only offsets past the state count: what came before may be gone from the topic by now.
    late = log.where("offset >= 88").withColumn("offset", F.col("offset") + 100)
    assert rows_of(upkeep.compact_further(spark, late, path)) == rows_of(logs.compact(log.unionByName(late)))
