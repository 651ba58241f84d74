"""Decoded-pageview queries against a brute-force reading of the same tables in plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from logbrook.plans import messages, pageviews

import avro_oracle


def _load(data_dir):
    registry = pq.read_table(os.path.join(data_dir, "schema_registry.parquet")).to_pylist()
    by_id = {r["schema_id"]: r["schema"] for r in registry}
    reader = max((r for r in registry if r["subject"] == "pageviews-value"), key=lambda r: r["version"])["schema"]
    rows = pq.read_table(os.path.join(data_dir, "topic_messages.parquet")).to_pylist()
    return by_id, reader, rows


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def expected(request):
    data_dir = request.getfixturevalue(request.param)
    by_id, reader, rows = _load(data_dir)
    decoded, seen = {}, set()
    for r in rows:
        if r["topic"] != "pageviews" or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        decoded[(r["partition"], r["offset"])] = (r, *avro_oracle.decode_framed(r["value"], by_id, reader))
    return data_dir, by_id, decoded


def test_decode_framed(spark, expected):
    data_dir, _, decoded = expected
    got = {(r.partition, r.offset): r for r in messages.decode_framed(spark, data_dir).collect()}
    assert set(got) == set(decoded)
    for pos, (_, sid, rec, err) in decoded.items():
        row = got[pos]
        assert row.error == err, pos
        if err is None and rec is not None:
            assert row.schema_id == sid
            assert (row.viewtime, row.userid, row.pageid, row.referrer, row.duration_ms) == tuple(rec.values())


def test_topic_page_counts(spark, expected):
    data_dir, _, decoded = expected
    want = collections.Counter(rec["pageid"] for _, _, rec, err in decoded.values() if rec and err is None)
    got = {r.pageid: r["count"] for r in pageviews.topic_page_counts(spark, data_dir).collect()}
    assert got == dict(want)


def test_daily_and_hourly(spark, expected):
    data_dir, _, decoded = expected
    day_users, day_views = collections.defaultdict(set), collections.Counter()
    hour = collections.defaultdict(lambda: [0, set()])
    for _, _, rec, err in decoded.values():
        if not rec or err:
            continue
        t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=rec["viewtime"])
        day_users[t.date()].add(rec["userid"])
        day_views[t.date()] += 1
        h = hour[(t.replace(minute=0, second=0, microsecond=0), rec["pageid"])]
        h[0] += 1
        h[1].add(rec["userid"])
    got = {r.day: (r.users, r.views) for r in pageviews.daily_active_users(spark, data_dir).collect()}
    assert got == {d: (len(day_users[d]), day_views[d]) for d in day_views}
    got_h = {(r.hour, r.pageid): (r.views, r.users) for r in pageviews.hourly_page_views(spark, data_dir).collect()}
    assert got_h == {k: (v[0], len(v[1])) for k, v in hour.items()}


def test_top_pages_per_day(spark, expected):
    data_dir, _, decoded = expected
    counts = collections.Counter()
    for _, _, rec, err in decoded.values():
        if rec and not err:
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=rec["viewtime"])).date()
            counts[(day, rec["pageid"])] += 1
    want = set()
    for day in {d for d, _ in counts}:
        pages = sorted(((-n, p.encode()) for (d, p), n in counts.items() if d == day))[:10]
        want |= {(day, i + 1, p.decode(), -n) for i, (n, p) in enumerate(pages)}
    got = {tuple(r) for r in pageviews.top_pages_per_day(spark, data_dir).collect()}
    assert got == want


def test_referrer_mix_and_latest_view(spark, expected):
    data_dir, _, decoded = expected
    mix = collections.Counter()
    latest = {}
    for (part, off), (env, sid, rec, err) in decoded.items():
        if not rec or err:
            continue
        ref = rec["referrer"]
        if ref == "direct":
            src = "direct"
        elif ref == "":
            src = "empty"
        elif "://" in ref:
            rest = ref.split("://", 1)[1]
            src = rest.split("/")[0].split("?")[0].lower()
        else:
            src = "other"
        mix[(sid, src)] += 1
        key = (env["timestamp"], off, part)
        if rec["userid"] not in latest or key > latest[rec["userid"]][0]:
            latest[rec["userid"]] = (key, rec["pageid"])
    got = {(r.schema_id, r.source): r.views for r in pageviews.referrer_mix(spark, data_dir).collect()}
    assert got == dict(mix)
    got_latest = {r.userid: r.pageid for r in pageviews.latest_view_per_user(spark, data_dir).collect()}
    assert got_latest == {u: v[1] for u, v in latest.items()}


def test_approximate_and_heavy_hitters(spark, expected):
    data_dir, _, decoded = expected
    users, views, per_user = collections.defaultdict(set), collections.Counter(), collections.Counter()
    for _, _, rec, err in decoded.values():
        if rec and not err:
            users[rec["pageid"]].add(rec["userid"])
            views[rec["pageid"]] += 1
            per_user[rec["userid"]] += 1
    for r in pageviews.approx_distinct_users_per_page(spark, data_dir).collect():
        exact = len(users[r.pageid])
        assert abs(r.users - exact) <= max(1, 0.05 * exact)
        assert r.views == views[r.pageid]
    total = sum(per_user.values())
    got = {r.userid: r.views for r in pageviews.heavy_hitter_users(spark, data_dir).collect()}
    assert {u for u, n in per_user.items() if n >= 0.01 * total} <= set(got)
    assert all(per_user[u] >= 0.005 * total and abs(n - per_user[u]) <= 0.001 * total for u, n in got.items())


def test_republish_round_trip(spark, expected):
    data_dir, by_id, decoded = expected
    for r in pageviews.republish_processed(spark, data_dir).collect():
        _, _, rec, _ = decoded[(r.src_partition, r.src_offset)]
        assert avro_oracle.read_record(bytes(r.value), by_id[1]) == {
            k: rec[k] for k in ("viewtime", "userid", "pageid")
        }
        assert r.key == rec["userid"]


def test_decode_plain_and_text(spark, expected):
    data_dir, by_id, _ = expected
    rows = pq.read_table(os.path.join(data_dir, "topic_messages.parquet")).to_pylist()
    want = {}
    for r in rows:
        if r["topic"] != "pageviews-processed":
            continue
        if r["value"] is None:
            want[(r["partition"], r["offset"])] = (None, None)
            continue
        try:
            want[(r["partition"], r["offset"])] = (avro_oracle.read_record(r["value"], by_id[1])["userid"], None)
        except avro_oracle.BadBody:
            want[(r["partition"], r["offset"])] = (None, "bad_body")
    got = {(r.partition, r.offset): (r.userid, r.error) for r in messages.decode_avro_plain(spark, data_dir).collect()}
    assert got == want
    for r in messages.decode_framed_to_text(spark, data_dir).collect():
        if r.error is None and r.text:
            assert set(json.loads(r.text)) >= {"viewtime", "userid", "pageid"}


def test_decode_errors_per_hour(spark, expected):
    data_dir, _, decoded = expected
    want = collections.Counter()
    for env, _, _, err in decoded.values():
        if env["value"] is not None and err is not None:
            hour = env["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None, minute=0, second=0, microsecond=0)
            want[(hour, err)] += 1
    got = {(r.hour, r.error): r.messages for r in messages.decode_errors_per_hour(spark, data_dir).collect()}
    assert got == dict(want)
