"""The streaming jobs run to completion over the tables of a data directory.

Each function streams a table of ``data_dir`` (every file present is new
input), runs its job with the ``availableNow`` trigger into a fresh folder
under the session's checkpoint directory, waits for it to catch up, and
returns what the job's sink holds.

Most decoding streams read the schema registry once, when the stream starts; messages
of a schema registered later are quarantined as unknown_schema until the next
restart.  ``stream_schema_upgrades`` follows the registry while it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logbrook import schemas
from logbrook.operators import decode
from logbrook.plans.measurements import MEASURED
from logbrook.plans.pageviews import PAGEVIEW_FIELDS, PAGEVIEWS
from logbrook.sinks import tables
from logbrook.sources.streams import stream_lines, stream_table, stream_topic
from logbrook.sources.tables import read_registry, read_table
from logbrook.streaming import jobs, schema_upgrades

PROCESSED = "pageviews-processed"
COMPACTED = "pageviews-compacted"
V1_FIELDS = ["viewtime", "userid", "pageid"]
PAGEVIEW_TYPES = {
    "viewtime": "bigint", "userid": "string", "pageid": "string", "referrer": "string", "duration_ms": "int"
}


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def _decoded_stream(spark: SparkSession, data_dir: str, keep: tuple[str, ...] | None = None) -> DataFrame:
    """The decoded pageviews stream; ``keep`` narrows the envelope columns carried through decoding."""
    registry = decode.Registry.load(read_registry(spark, data_dir))
    stream = stream_topic(spark, PAGEVIEWS, data_dir)
    if keep is not None:
        stream = stream.select(*dict.fromkeys((*keep, "value")))
    return decode.decode_framed(stream, registry, decode.value_subject(PAGEVIEWS))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of every word of the line stream, read after the stream caught up."""
    ws = tables.new_workspace(spark, "word-count-running")
    _await(jobs.word_count_running(stream_lines(spark, data_dir), f"{ws}/counts", f"{ws}/_checkpoint"))
    return jobs.latest_snapshot(spark, f"{ws}/counts")


def word_count_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of each arrival batch of the line stream."""
    ws = tables.new_workspace(spark, "word-count-per-batch")
    _await(jobs.word_count_per_batch(stream_lines(spark, data_dir), f"{ws}/counts", f"{ws}/_checkpoint"))
    return jobs.per_batch_counts(spark, f"{ws}/counts")


def ingest_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the landing table if absent, then stream pageviews into it as text key and JSON value."""
    ws = tables.new_workspace(spark, "stream-append")
    table = f"{ws}/pageviews"
    name = f"landing_{ws.rsplit('-', 1)[-1]}"
    tables.create_table(spark, name, schemas.LANDED_ENVELOPE_DDL, ["partition"], f"{table}/outcome=landed")
    decoded = _decoded_stream(spark, data_dir)
    _await(jobs.stream_append(decoded, PAGEVIEW_FIELDS, table, f"{ws}/_checkpoint", jobs.DEFAULT_TRIGGER))
    return jobs.landed_rows(spark, table)


def ingest_processed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the processed topic, decode its plain version 1 values, and append them as JSON text."""
    ws = tables.new_workspace(spark, "stream-processed")
    table = f"{ws}/pageviews_processed"
    name = f"processed_{ws.rsplit('-', 1)[-1]}"
    tables.create_table(spark, name, schemas.LANDED_ENVELOPE_DDL, ["partition"], f"{table}/outcome=landed")
    registry = decode.Registry.load(read_registry(spark, data_dir))
    decoded = decode.decode_plain(stream_topic(spark, PROCESSED, data_dir), registry.by_id[1])
    _await(jobs.stream_append(decoded, V1_FIELDS, table, f"{ws}/_checkpoint", jobs.DEFAULT_TRIGGER))
    return jobs.landed_rows(spark, table)


def ingest_stream_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pageviews as JSON text into a table keyed and ordered by the message timestamp."""
    ws = tables.new_workspace(spark, "stream-keyed")
    table = f"{ws}/pageviews"
    query = jobs.stream_keyed_upsert(
        _decoded_stream(spark, data_dir), PAGEVIEW_FIELDS, table, f"{ws}/quarantine", f"{ws}/_checkpoint",
        record_key=["timestamp"], ordering="timestamp",
    )
    _await(query)
    return jobs.keyed_view(spark, table, ["timestamp"], "timestamp").select(*schemas.ENVELOPE_COLUMNS)


def stream_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running views per page over the decoded pageviews stream."""
    ws = tables.new_workspace(spark, "stream-page-counts")
    _await(jobs.page_count_stream(_decoded_stream(spark, data_dir, ()), f"{ws}/counts", f"{ws}/_checkpoint"))
    return jobs.latest_snapshot(spark, f"{ws}/counts")


def windowed_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per page in one-minute event-time windows over the topic stream, late messages included."""
    ws = tables.new_workspace(spark, "windowed-page-counts")
    decoded = _decoded_stream(spark, data_dir, ("partition", "offset", "timestamp"))
    _await(jobs.windowed_page_count_stream(decoded, f"{ws}/counts", f"{ws}/_checkpoint"))
    counts = jobs.latest_rows(spark, f"{ws}/counts", ["window_start", "pageid"])
    return counts.select("window_start", "window_end", "pageid", "views")


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic stream with redelivered messages dropped."""
    ws = tables.new_workspace(spark, "stream-dedupe")
    _await(jobs.dedupe_stream(stream_topic(spark, None, data_dir), f"{ws}/messages", f"{ws}/_checkpoint"))
    return spark.read.parquet(f"{ws}/messages").select(*schemas.ENVELOPE_COLUMNS)


def stream_keyed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted state of the keyed topic, maintained from its stream."""
    ws = tables.new_workspace(spark, "stream-keyed-state")
    _await(jobs.keyed_state_stream(stream_topic(spark, COMPACTED, data_dir), f"{ws}/state", f"{ws}/_checkpoint"))
    return jobs.keyed_state(spark, f"{ws}/state").select("key", "value", "partition", "offset", "timestamp")


def stream_join_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measured view with how fast its page loaded, joined from the streams of views and of measurements."""
    ws = tables.new_workspace(spark, "stream-join")
    registry = decode.Registry.load(read_table(spark, data_dir, "measured_schemas"))
    measured = stream_table(spark, data_dir, "measured_messages", schemas.ENVELOPE)
    measured = decode.decode_framed(
        measured.select("partition", "offset", "value"), registry, decode.value_subject(MEASURED), record="record"
    )
    views = _decoded_stream(spark, data_dir, ("partition", "offset"))
    _await(jobs.join_measurements_stream(views, measured, f"{ws}/pairs", f"{ws}/_checkpoint"))
    return spark.read.parquet(f"{ws}/pairs").select(
        "src_partition", "src_offset", "measured_partition", "measured_offset", "viewtime", "userid", "pageid",
        "load_seconds", "device",
    )


def stream_schema_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pageviews read with the latest schema registered when each was sent, from streams of messages and of schemas."""
    ws = tables.new_workspace(spark, "stream-schemas")
    registry = stream_table(spark, data_dir, "schema_registry", schemas.SCHEMA_REGISTRY)
    messages = stream_topic(spark, PAGEVIEWS, data_dir)
    subject = decode.value_subject(PAGEVIEWS)
    _await(schema_upgrades.follow_registry(messages, registry, subject, PAGEVIEW_TYPES, f"{ws}/views", f"{ws}/_checkpoint"))
    return schema_upgrades.landed(spark, f"{ws}/views").select(
        "partition", "offset", "reader_version", *PAGEVIEW_TYPES
    )
