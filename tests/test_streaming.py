"""Streaming jobs over several micro-batches, with restarts from their checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import time

from logbrook import schemas
from logbrook.operators import decode
from logbrook.streaming import jobs, queries, schema_upgrades


def _write_batch(spark, folder, name, rows, schema, index):
    path = os.path.join(folder, f"{name}-{index:03d}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    # One file per batch, with increasing modification times, so batches arrive in order.
    t = time.time() + index
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (t, t))


def _lines(batch_id, values, first_id):
    now = dt.datetime(2026, 3, 2)
    return [(first_id + i, batch_id, now, v) for i, v in enumerate(values)]


def test_word_counts_over_batches_and_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "lines")
    os.makedirs(src)
    _write_batch(spark, src, "text_lines", _lines(1, ["a b a"], 0), schemas.TEXT_LINES, 0)
    lines = spark.readStream.schema(schemas.TEXT_LINES).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    running, per_batch = os.path.join(scratch_dir, "running"), os.path.join(scratch_dir, "per_batch")
    jobs.word_count_running(lines, running, running + "_ck").awaitTermination()
    _write_batch(spark, src, "text_lines", _lines(2, ["b c"], 10), schemas.TEXT_LINES, 1)
    jobs.word_count_running(lines, running, running + "_ck").awaitTermination()
    got = {r.value: r["count"] for r in jobs.latest_snapshot(spark, running).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}
    # A restart with nothing new changes nothing.
    jobs.word_count_running(lines, running, running + "_ck").awaitTermination()
    assert {r.value: r["count"] for r in jobs.latest_snapshot(spark, running).collect()} == got

    jobs.word_count_per_batch(lines, per_batch, per_batch + "_ck").awaitTermination()
    per = {(r.batch_id, r.value): r["count"] for r in jobs.per_batch_counts(spark, per_batch).collect()}
    assert per == {(1, "a"): 2, (1, "b"): 1, (2, "b"): 1, (2, "c"): 1}


def test_keyed_state_keeps_the_highest_offset(spark, scratch_dir):
    src = os.path.join(scratch_dir, "topic")
    os.makedirs(src)
    ts = dt.datetime(2026, 3, 2)

    def msg(key, value, offset):
        return (key.encode(), None if value is None else value.encode(), "c", 0, offset, ts, 0)

    # Made-up keyed messages arriving out of offset order across three batches.
    batches = [[msg("k", "new", 5), msg("j", "x", 1)], [msg("k", "old", 2)], [msg("j", None, 3), msg("j", None, 3)]]
    for i, b in enumerate(batches):
        _write_batch(spark, src, "topic_messages", b, schemas.ENVELOPE, i)
    stream = spark.readStream.schema(schemas.ENVELOPE).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    out = os.path.join(scratch_dir, "state")
    jobs.keyed_state_stream(stream, out, out + "_ck").awaitTermination()
    rows = jobs.keyed_state(spark, out).collect()
    assert [(r.key, r.value, r.offset) for r in rows] == [("k", "new", 5)]

    dedup = os.path.join(scratch_dir, "dedup")
    jobs.dedupe_stream(stream, dedup, dedup + "_ck").awaitTermination()
    jobs.dedupe_stream(stream, dedup, dedup + "_ck").awaitTermination()
    assert sorted(r.offset for r in spark.read.parquet(dedup).collect()) == [1, 2, 3, 5]


def _framed_messages(first_offset, count, bad_every=0):
    """Made-up framed version 1 pageview messages in partition 0; every ``bad_every``-th is truncated."""
    ts = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(first_offset, first_offset + count):
        user, page = f"User_{i % 3}".encode(), f"Page_{10 + i % 5}".encode()
        body = bytes([2 * i]) + bytes([2 * len(user)]) + user + bytes([2 * len(page)]) + page
        value = b"\x00\x00\x00\x00\x01" + body
        if bad_every and i % bad_every == 0:
            value = value[:-1]
        rows.append((user, value, "pageviews", 0, i, ts + dt.timedelta(seconds=i), 0))
    return rows


def test_stream_append_and_keyed_upsert_survive_restarts(spark, scratch_dir):
    registry = decode.Registry(
        by_id={1: schemas.PAGEVIEW_V1_AVRO}, latest={"pageviews-value": (1, 1, schemas.PAGEVIEW_V1_AVRO)}
    )
    src = os.path.join(scratch_dir, "topic")
    os.makedirs(src)
    _write_batch(spark, src, "topic_messages", _framed_messages(0, 20, bad_every=7), schemas.ENVELOPE, 0)

    def decoded():
        stream = spark.readStream.schema(schemas.ENVELOPE).option("maxFilesPerTrigger", 1).parquet(src + "/*")
        return decode.decode_framed(stream, registry, "pageviews-value")

    table, ck = (os.path.join(scratch_dir, x) for x in ("table", "ck"))
    fields = ["viewtime", "userid", "pageid"]
    jobs.stream_append(decoded(), fields, table, ck, jobs.DEFAULT_TRIGGER).awaitTermination()
    _write_batch(spark, src, "topic_messages", _framed_messages(20, 10), schemas.ENVELOPE, 1)
    for _ in range(2):  # the second restart finds nothing new
        jobs.stream_append(decoded(), fields, table, ck, jobs.DEFAULT_TRIGGER).awaitTermination()
    landed = jobs.landed_rows(spark, table)
    assert sorted(r.offset for r in landed.collect()) == [i for i in range(30) if i not in (0, 7, 14)]
    bad = jobs.quarantined_rows(spark, table).orderBy("offset").collect()
    sent = {r[4]: r[:2] for r in _framed_messages(0, 20, bad_every=7)}
    assert [(r.offset, (bytes(r.key), bytes(r.value)), r.error) for r in bad] == [
        (i, sent[i], decode.BAD_BODY) for i in (0, 7, 14)
    ]

    keyed, keyed_q, keyed_ck = (os.path.join(scratch_dir, x) for x in ("keyed", "keyed_q", "keyed_ck"))

    def upsert():
        run = jobs.stream_keyed_upsert(decoded(), fields, keyed, keyed_q, keyed_ck, ["key"], "offset", merge_every=2)
        run.awaitTermination()
        return jobs.keyed_view(spark, keyed, ["key"], "offset")

    for _ in range(2):
        assert {r.key: r.offset for r in upsert().collect()} == {"User_0": 27, "User_1": 28, "User_2": 29}
    _write_batch(spark, src, "topic_messages", _framed_messages(31, 1), schemas.ENVELOPE, 2)
    view = upsert()
    assert {r.key: r.offset for r in view.collect()} == {"User_0": 27, "User_1": 31, "User_2": 29}
    # The first two batches are merged into a base, so their changes are not read again.
    assert {f.split("/")[-2] for f in view.inputFiles()} == {"_up_to=1", "_batch=2"}


def _in_files(table, folder: str, parts: int, order: int) -> None:
    """The table's rows in several files, which arrive in an order of their own."""
    for i, part in enumerate(table.randomSplit([1.0] * parts, seed=order)):
        _write_batch(table.sparkSession, folder, "part", part.collect(), table.schema, (i * order) % 7)


def test_measurements_join_their_views_in_any_order_of_arrival(spark, small_dir, scratch_dir):
    views = spark.read.parquet(f"{small_dir}/topic_messages.parquet").where("topic = 'pageviews' AND offset < 30000")
    measured = spark.read.parquet(f"{small_dir}/measured_messages.parquet")
    read = lambda df, table, topic, **how: decode.decode_framed(
        df, decode.Registry.load(spark.read.parquet(f"{small_dir}/{table}.parquet")), f"{topic}-value", **how
    )
    both = lambda one, other: (
        read(one, "schema_registry", "pageviews"), read(other, "measured_schemas", "pageviews-measured", record="record")
    )
    folders = {}
    for name, table, order in (("views", views, 3), ("measured", measured, 5)):
        folders[name] = os.path.join(scratch_dir, name)
        os.makedirs(folders[name])
        _in_files(table, folders[name], 3, order)
    pairs = os.path.join(scratch_dir, "pairs")

    def run():
        streams = [
            spark.readStream.schema(schemas.ENVELOPE).option("maxFilesPerTrigger", 2).parquet(folders[name] + "/*")
            for name in ("views", "measured")
        ]
        jobs.join_measurements_stream(*both(*streams), pairs, pairs + "_ck").awaitTermination()

    run()
    _write_batch(spark, folders["views"], "again", views.limit(200).collect(), schemas.ENVELOPE, 9)
    run()
    found = sorted(tuple(r) for r in spark.read.parquet(pairs).select(
        "userid", "viewtime", "src_partition", "src_offset", "measured_partition", "measured_offset"
    ).collect())
    ok = lambda df: df.where("value IS NOT NULL AND error IS NULL").collect()
    seen, times = {}, set()
    one, other = both(views, measured)
    for r in ok(one):
        seen.setdefault((r.userid, r.viewtime, r.pageid), set()).add((r.partition, r.offset))
    for r in ok(other):
        view = r.record.pageview
        times |= {
            (view.userid, view.viewtime, *at, r.partition, r.offset)
            for at in seen.get((view.userid, view.viewtime, view.pageid), ())
        }
    assert found == sorted(times) and found


def test_schemas_that_arrive_late_change_what_they_should_have_read(spark, small_dir, scratch_dir):
    messages = spark.read.parquet(f"{small_dir}/topic_messages.parquet").where("topic = 'pageviews'")
    registry = spark.read.parquet(f"{small_dir}/schema_registry.parquet").where("subject = 'pageviews-value'")
    folders = [os.path.join(scratch_dir, name) for name in ("messages", "schemas", "views")]
    for folder in folders[:2]:
        os.makedirs(folder)
    path, subject = folders[2], "pageviews-value"

    def run():
        streams = [
            spark.readStream.schema(schema).parquet(folder + "/*")
            for schema, folder in zip((schemas.ENVELOPE, schemas.SCHEMA_REGISTRY), folders)
        ]
        types = {**queries.PAGEVIEW_TYPES, "unknown": "string"}
        schema_upgrades.follow_registry(*streams, subject, types, path, path + "_ck").awaitTermination()

    half = messages.where("offset % 200 = 0")
    _write_batch(spark, folders[0], "m", half.collect(), schemas.ENVELOPE, 0)
    versions = {r.version: r for r in registry.collect()}
    _write_batch(spark, folders[1], "s", [versions[2]], schemas.SCHEMA_REGISTRY, 0)
    run()
    assert schema_upgrades.waiting(spark, path).count() > 0
    _write_batch(spark, folders[1], "s", [versions[3], versions[1]], schemas.SCHEMA_REGISTRY, 1)
    run()
    _write_batch(spark, folders[0], "m", messages.where("offset % 200 != 0").collect(), schemas.ENVELOPE, 1)
    run()
    run()
    # Each message decodes by the newest schema; a reader's fields and defaults then follow from its version.
    every = decode.decode_framed(messages, decode.Registry.load(registry), subject)
    wanted = set()
    for r in every.where("value IS NOT NULL AND error IS NULL").collect():
        version = max(v for v, s in versions.items() if s.registered_at <= r.timestamp)
        wanted.add((
            r.partition, r.offset, version, r.viewtime, r.userid, r.pageid, r.referrer if version > 1 else None,
            r.duration_ms if version > 2 else None, None,
        ))
    landed = schema_upgrades.landed(spark, path)
    found = landed.select("partition", "offset", "reader_version", *queries.PAGEVIEW_TYPES, "unknown").collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted and {w[2] for w in wanted} == {2, 3}
    bad = {(r.partition, r.offset) for r in every.where("error IN ('short_frame', 'bad_magic', 'bad_body')").collect()}
    assert {(r.partition, r.offset) for r in schema_upgrades.quarantined(spark, path).collect()} == bad


def test_a_batch_writes_only_the_keys_that_changed(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "state")
    os.makedirs(src)
    ts = dt.datetime(2026, 3, 2)
    stream = lambda: spark.readStream.schema(schemas.ENVELOPE).parquet(src + "/*")
    for number, keys in enumerate(["abc", "b"]):  # made-up messages
        rows = [(k.encode(), f"{k}{number}".encode(), "c", 0, 10 * number + i, ts, 0) for i, k in enumerate(keys)]
        _write_batch(spark, src, "topic_messages", rows, schemas.ENVELOPE, number)
        jobs.keyed_state_stream(stream(), out, out + "_ck").awaitTermination()
    assert spark.read.parquet(out).where("batch_id = 1").count() == 1
    assert {r.key: r.value for r in jobs.keyed_state(spark, out).collect()} == {"a": "a0", "b": "b1", "c": "c0"}


def test_streams_read_a_table_stored_as_a_folder(spark, small_dir, scratch_dir):
    for name in ("topic_messages", "text_lines", "schema_registry"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    every = [
        queries.word_count_running, queries.word_count_per_batch, queries.ingest_stream_append, queries.ingest_processed_stream,
        queries.ingest_stream_keyed, queries.stream_page_counts, queries.windowed_page_counts, queries.stream_dedupe_messages, queries.stream_keyed_state,
    ]
    for query in every:
        one, folder = query(spark, small_dir), query(spark, scratch_dir)
        assert folder.count() and not folder.exceptAll(one).count() and not one.exceptAll(
            folder
        ).count(), query.__name__
