"""Queries that follow a topic's order: page records at view time, and copying a topic to more partitions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from logbrook.plans import messages, pageviews


def _topic(spark, data_dir, topic):
    rows = spark.read.parquet(f"{data_dir}/topic_messages.parquet").where(f"topic = '{topic}'").collect()
    return list({(r.partition, r.offset): r for r in rows}.values())


def test_views_take_the_page_record_of_their_time(spark, small_dir):
    pages = defaultdict(list)
    for m in _topic(spark, small_dir, "pageviews-compacted"):
        if m.key is not None:
            pages[m.key.decode()].append(m)
    found = pageviews.views_with_page_record(spark, small_dir).collect()
    assert len(found) == sum(r["count"] for r in pageviews.topic_page_counts(spark, small_dir).collect())
    for v in found:
        earlier = [m for m in pages[v.pageid] if m.timestamp < v.timestamp]
        last = max(earlier, key=lambda m: (m.offset, m.partition), default=None)
        record = json.loads(last.value) if last and last.value else {}
        assert (v.title, v.owner, v.rev) == tuple(record.get(f) for f in ("title", "owner", "rev"))


def test_copied_topic_keeps_keys_together_and_in_order(spark, small_dir):
    source = {(m.partition, m.offset): m for m in _topic(spark, small_dir, "pageviews")}
    copy = messages.repartition_topic(spark, small_dir, bucket_width=50).collect()
    assert len(copy) == len(source)
    offsets, homes, last = defaultdict(list), {}, {}
    for m in sorted(copy, key=lambda m: (m.new_partition, m.new_offset)):
        old = source[m.src_partition, m.src_offset]
        assert (m.key, m.value, m.timestamp) == (old.key, old.value, old.timestamp)
        offsets[m.new_partition].append(m.new_offset)
        if m.key is not None:
            assert homes.setdefault(bytes(m.key), m.new_partition) == m.new_partition
            assert last.get((bytes(m.key), m.src_partition), -1) < m.src_offset
            last[bytes(m.key), m.src_partition] = m.src_offset
    assert all(o == list(range(len(o))) for o in offsets.values())


def test_users_who_come_back(spark, small_dir):
    days = {}
    for r in pageviews.views(spark, small_dir, "userid", "viewtime").collect():
        days.setdefault(r.userid, set()).add(dt.date(1970, 1, 1) + dt.timedelta(milliseconds=r.viewtime))
    counts = Counter((min(on), (day - min(on)).days) for on in days.values() for day in on)
    found = pageviews.user_retention(spark, small_dir).collect()
    assert {(r.first_day, r.days_later): (r.users, r.share) for r in found} == {
        (first, later): (n, n / counts[first, 0]) for (first, later), n in counts.items()
    }
    assert len(found) == len(counts)
