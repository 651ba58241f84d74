"""More decoded-pageview queries and jobs against a brute-force reading of the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from logbrook.plans import landed, messages, pageviews
from logbrook.streaming import queries as streams

import avro_oracle


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data(request):
    data_dir = request.getfixturevalue(request.param)
    registry = pq.read_table(os.path.join(data_dir, "schema_registry.parquet")).to_pylist()
    by_id = {r["schema_id"]: r["schema"] for r in registry}
    latest = max((r for r in registry if r["subject"] == "pageviews-value"), key=lambda r: r["version"])
    rows = [
        r for r in pq.read_table(
            os.path.join(data_dir, "topic_messages.parquet")
        ).to_pylist() if r["topic"] == "pageviews"
    ]
    decoded = [(r, *avro_oracle.decode_framed(r["value"], by_id, latest["schema"])) for r in rows]
    return data_dir, by_id, latest, decoded


def _unique(decoded):
    seen, out = set(), []
    for item in decoded:
        pos = (item[0]["partition"], item[0]["offset"])
        if pos not in seen:
            seen.add(pos)
            out.append(item)
    return out


def test_bad_frame_quarantine(spark, data):
    data_dir, _, _, decoded = data
    want = {(r["partition"], r["offset"]): err for r, _, _, err in _unique(decoded) if r["value"] is not None and err}
    got = {(r.partition, r.offset): r.error for r in messages.bad_frame_quarantine(spark, data_dir).collect()}
    assert got == want


def test_resolve_schemas(spark, data):
    data_dir, by_id, latest, decoded = data
    want = {}
    for r, _, _, _ in _unique(decoded):
        v = r["value"]
        if v is not None and len(v) >= 5 and v[0] == 0:
            sid = int.from_bytes(v[1:5], "big", signed=True)
            want[(r["partition"], r["offset"])] = (sid, by_id.get(sid), latest["schema_id"], latest["schema"])
    got = {
        (r.partition, r.offset): (r.schema_id, r.writer_schema, r.reader_schema_id, r.reader_schema)
        for r in messages.resolve_schemas(spark, data_dir).collect()
    }
    assert got == want


def test_running_windowed_and_published_counts(spark, data):
    data_dir, _, _, decoded = data
    every = collections.Counter(rec["pageid"] for _, _, rec, err in decoded if rec and not err)
    got = {r.pageid: r["count"] for r in streams.stream_page_counts(spark, data_dir).collect()}
    assert got == dict(every)

    windows = collections.Counter()
    for r, _, rec, err in _unique(decoded):
        if rec and not err:
            t = _utc(r["timestamp"]).replace(second=0, microsecond=0)
            windows[(t, rec["pageid"])] += 1
    got_w = {}
    for r in streams.windowed_page_counts(spark, data_dir).collect():
        assert r.window_end - r.window_start == dt.timedelta(minutes=1)
        got_w[(r.window_start, r.pageid)] = r.views
    assert got_w == dict(windows)

    once = collections.Counter(rec["pageid"] for _, _, rec, err in _unique(decoded) if rec and not err)
    published = {r.key: json.loads(r.value) for r in pageviews.publish_page_counts(spark, data_dir).collect()}
    assert published == {p: {"pageid": p, "count": n} for p, n in once.items()}


def test_keyed_stream_keeps_one_decodable_message_per_timestamp(spark, data):
    data_dir, _, _, decoded = data
    by_ts = collections.defaultdict(set)
    for r, _, rec, err in decoded:
        if rec and not err:
            by_ts[_utc(r["timestamp"])].add(json.dumps(rec, sort_keys=True))
    rows = streams.ingest_stream_keyed(spark, data_dir).collect()
    assert len(rows) == len({r.timestamp for r in rows}) == len(by_ts)
    for r in rows:
        assert json.dumps(json.loads(r.value), sort_keys=True) in by_ts[r.timestamp]


def test_duration_quantiles(spark, data):
    data_dir = data[0]
    rows = {
        (r["src_partition"], r["src_offset"]): r for r in pq.read_table(
            os.path.join(data_dir, "landed_pageviews.parquet")
        ).to_pylist()
    }
    per_page = collections.defaultdict(list)
    for r in rows.values():
        if r["duration_ms"] is not None:
            per_page[r["pageid"]].append(r["duration_ms"])
    got = {r.pageid: r for r in landed.approx_duration_quantiles(spark, data_dir).collect()}
    assert set(got) == set(per_page)
    for page, values in per_page.items():
        values.sort()
        n, row = len(values), got[page]
        assert row.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_reconcile(spark, data):
    data_dir, _, _, decoded = data
    land = {
        (r["src_partition"], r["src_offset"]): r for r in pq.read_table(
            os.path.join(data_dir, "landed_pageviews.parquet")
        ).to_pylist()
    }
    ends = collections.defaultdict(lambda: -1)
    for p, o in land:
        ends[p] = max(ends[p], o)
    topic = {
        (r["partition"], r["offset"]): rec
        for r, _, rec, err in _unique(decoded)
        if rec and not err and r["partition"] in ends and r["offset"] <= ends[r["partition"]]
    }
    want = {}
    for pos in set(land) | set(topic):
        if pos not in land:
            want[pos] = "missing"
        elif pos not in topic:
            want[pos] = "orphan"
        elif any(land[pos][f] != topic[pos][f] for f in ("viewtime", "userid", "pageid")):
            want[pos] = "mismatch"
    got = {
        (r.src_partition, r.src_offset): r.status for r in landed.reconcile_landed_with_topic(spark, data_dir).collect()
    }
    assert got == want


def test_misencoded_views_are_recovered(spark, data):
    data_dir, by_id, latest, _ = data
    registry = pq.read_table(os.path.join(data_dir, "schema_registry.parquet")).to_pylist()
    by_id = {r["schema_id"]: r["schema"] for r in registry if r["subject"] == "pageviews-value"}
    wanted = set()
    for r in pq.read_table(os.path.join(data_dir, "topic_messages.parquet")).to_pylist():
        view = None
        if r["topic"] == "pageviews" and r["value"]:
            try:
                view = json.loads(r["value"])
            except ValueError:
                continue
            kinds = [type(view.get(f)) for f in ("viewtime", "userid", "pageid")] if isinstance(view, dict) else []
            view = view if kinds == [int, str, str] else None
        elif r["topic"] == "pageviews-processed":
            view = avro_oracle.decode_framed(r["value"], by_id, latest["schema"])[1]
        if view:
            encoding = "json" if r["topic"] == "pageviews" else "framed"
            wanted.add((r["topic"], r["partition"], r["offset"], encoding, view["viewtime"], view["userid"], view["pageid"]))
    found = [tuple(r) for r in messages.recover_misencoded(spark, data_dir).collect()]
    assert wanted and len(found) == len(wanted) and set(found) == wanted


def test_only_whole_json_views_are_recovered(spark, small_dir, scratch_dir):
    good = '{"viewtime": 5, "userid": "é", "pageid": "", "x": [1]}'
    values = [
        good, " \n" + good, '{"viewtime": "5", "userid": "a", "pageid": "b"}', '{"viewtime": 5.5, "userid": "a", "pageid": "b"}',
        '{"viewtime": 5, "userid": 1, "pageid": "b"}', '{"viewtime": 5, "userid": "a"}', '{"viewtime": 5, "userid": null, "pageid": "b"}',
        f"[{good}]", good[:-1], "{}", "",
    ]  # made-up messages
    rows = [(bytearray(v.encode()), "pageviews", 0, i) for i, v in enumerate(values)]
    body = bytes.fromhex("020c557365725f310e506167655f3130")  # viewtime 1, User_1, Page_10
    frames = [b"\0\0\0\0\1" + body, body, b"\0\0\0\0\3" + body, b"\0\0\0\0\1" + body + b"\0", b"\0\0\0\0\1" + body[:-1]]
    rows += [(bytearray(v), "pageviews-processed", 0, 100 + i) for i, v in enumerate([*frames, good.encode()])]
    spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint").write.parquet(
        f"{scratch_dir}/topic_messages.parquet"
    )
    spark.read.parquet(f"{small_dir}/schema_registry.parquet").write.parquet(f"{scratch_dir}/schema_registry.parquet")
    found = messages.recover_misencoded(spark, scratch_dir).collect()
    assert sorted((r.offset, r.viewtime, r.userid, r.pageid) for r in found) == [
        (0, 5, "é", ""), (1, 5, "é", ""), (100, 1, "User_1", "Page_10")
    ]
