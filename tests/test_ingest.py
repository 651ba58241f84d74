"""Loading jobs: reruns land nothing twice, bounded runs add up to one unbounded run, merges are idempotent."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from logbrook import schemas
from logbrook.plans import ingest, landed
from logbrook.sources.tables import read_registry, read_table, read_topic


def _copy_landed(spark, data_dir, folder, partition_by=None):
    target = os.path.join(folder, "landed")
    writer = read_table(spark, data_dir, "landed_pageviews").write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def _rows(df):
    return Counter(tuple(r) for r in df.select(sorted(df.columns)).collect())


def test_incremental_reruns_and_catch_up(spark, odd_dir, scratch_dir):
    topic, registry = read_topic(spark, "pageviews", odd_dir), read_registry(spark, odd_dir)
    one = _copy_landed(spark, odd_dir, os.path.join(scratch_dir, "one"))
    first = _rows(ingest.ingest_incremental_into(spark, topic, registry, one, one + "_q"))
    assert sum(first.values()) > 0
    assert _rows(ingest.ingest_incremental_into(spark, topic, registry, one, one + "_q")) == Counter()

    many = _copy_landed(spark, odd_dir, os.path.join(scratch_dir, "many"))
    caught = ingest.catch_up_into(spark, topic, registry, many, many + "_q", many + "_progress", max_offsets=700)
    assert _rows(caught) == first
    runs = [d for d in os.listdir(many + "_progress") if d.startswith("run=")]
    assert len(runs) > 1


def test_catch_up_decodes_what_waits_once_and_bounds_each_run(spark, small_dir, scratch_dir, monkeypatch):
    topic, registry = read_topic(spark, "pageviews", small_dir), read_registry(spark, small_dir)
    decoded, decode_framed = [], ingest.decode.decode_framed
    monkeypatch.setattr(ingest.decode, "decode_framed", lambda *a, **k: decoded.append(1) or decode_framed(*a, **k))
    target, progress = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "progress")
    ingest.catch_up_into(spark, topic, registry, target, target + "_q", progress, max_offsets=150)
    assert len(decoded) == 1

    sent, reached = {}, {}
    for partition, offset in topic.select("partition", "offset").distinct().collect():
        sent.setdefault(partition, []).append(offset)
    runs = len([d for d in os.listdir(progress) if d.startswith("run=")])
    assert runs == max(-(-len(offsets) // 150) for offsets in sent.values()) > 1
    for run in range(runs):
        for partition, end in spark.read.parquet(f"{progress}/run={run}").select("partition", "offset").collect():
            taken = [o for o in sent[partition] if reached.get(partition, -1) < o <= end]
            assert 0 < len(taken) <= 150
            reached[partition] = end
    assert reached == {partition: max(offsets) for partition, offsets in sent.items()}


def test_pageviews_table_lands_each_position_once(spark, small_dir, scratch_dir):
    topic, registry = read_topic(spark, "pageviews", small_dir), read_registry(spark, small_dir)
    table = os.path.join(scratch_dir, "pageviews")
    loaded = ingest.load_pageviews_into(spark, topic, registry, table, table + "_q")
    wanted = _rows(landed.topic_rows(spark, small_dir).select("viewtime", "userid", "pageid", "ts"))
    assert _rows(loaded) == wanted
    assert _rows(ingest.load_pageviews_into(spark, topic, registry, table, table + "_q")) == wanted


def test_pageviews_table_keeps_page_ids_that_folders_cannot_be_named_after(spark, small_dir, scratch_dir):
    pages = ["", "a/b=c", "__HIVE_DEFAULT_PARTITION__", "007", " "]
    ts = dt.datetime(2026, 3, 2)
    sent = []  # made-up views of oddly named pages
    for i, page in enumerate(pages):
        body = bytes([2 * i, 2, ord("u"), 2 * len(page)]) + page.encode()
        sent.append((b"u", b"\0\0\0\0\1" + body, "pageviews", 0, i, ts, 0))
    topic, table = spark.createDataFrame(sent, schemas.ENVELOPE), os.path.join(scratch_dir, "pageviews")
    loaded = ingest.load_pageviews_into(spark, topic, read_registry(spark, small_dir), table, table + "_q")
    assert [r.pageid for r in loaded.orderBy("viewtime").collect()] == pages


def test_merge_and_dedupe_are_idempotent(spark, odd_dir, scratch_dir):
    target = _copy_landed(spark, odd_dir, scratch_dir, partition_by=["src_partition"])
    before = _rows(spark.read.parquet(target))
    incoming = landed.topic_rows(spark, odd_dir)
    merged_df = landed.merge_into_landed(spark, target, incoming, os.path.join(scratch_dir, "v2"))
    merged = _rows(merged_df)
    assert merged_df.count() == merged_df.select("src_partition", "src_offset").distinct().count()
    assert _rows(spark.read.parquet(target)) == before  # the old version is untouched
    # Merging the same rows into the merged version changes nothing.
    merged_df.write.partitionBy("src_partition").parquet(os.path.join(scratch_dir, "merged"))
    again = landed.merge_into_landed(
        spark, os.path.join(scratch_dir, "merged"), incoming, os.path.join(scratch_dir, "v3")
    )
    assert _rows(again) == merged
    deduped = landed.rewrite_without_repeats(spark, target, os.path.join(scratch_dir, "deduped"))
    assert deduped.count() == deduped.select("src_partition", "src_offset").distinct().count()
    assert _rows(deduped) == Counter(set(before.elements()))


def test_pageviews_table_is_not_listed_before_it_is_read(spark, small_dir):
    sc, group = spark.sparkContext, "load-pageviews-table"
    sc.setJobGroup(group, "load the pageviews table")
    table = ingest.load_pageviews_table(spark, small_dir)
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    names = [info.name for info in map(tracker.getStageInfo, stages) if info]
    assert names and not any(name.startswith("load at") for name in names)
    assert _rows(table) == _rows(landed.topic_rows(spark, small_dir).select("viewtime", "userid", "pageid", "ts"))
