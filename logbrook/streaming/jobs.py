"""Structured Streaming jobs over topic and line streams.

Every job takes a streaming DataFrame, a sink path and a checkpoint location,
and returns the started ``StreamingQuery``.  The checkpoint is required: it is
what lets a restarted job resume where it stopped, without loss and without
replay.  Appends go through Spark's file sink, which commits each micro-batch
exactly once.  Aggregates that are re-emitted whole after every trigger
(complete output) go through ``foreachBatch`` into one directory per batch id;
a replayed batch appends an exact copy of its rows there, and readers drop such
copies, so the newest directory is always the whole, current result and nothing
is ever deleted.

The default trigger processes everything available and stops
(``availableNow``); pass ``{"processingTime": "1 minute"}`` and the like for a
long-running job.  Large running states belong in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which the caller sets on
the session before the first start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logbrook import schemas
from logbrook.functions.text import split_words
from logbrook.operators import decode
from logbrook.operators.logs import as_text
from logbrook.sinks import tables

DEFAULT_TRIGGER = {"availableNow": True}
# The landing jobs' production trigger: commit what arrived once a minute.
LANDING_TRIGGER = {"processingTime": "1 minute"}


def _start(writer, trigger: dict | None, checkpoint: str, name: str | None = None):
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    return writer.queryName(name) if name else writer


def snapshot_writer(path: str):
    """A ``foreachBatch`` function writing each batch's complete result to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, key: list[str], before: int | None = None) -> DataFrame:
    """The current row of every key, where each batch under ``path`` holds the keys that it changed.

    With ``before``, the rows as they stood before that batch.
    """
    changes = spark.read.parquet(path)
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    rest = [c for c in changes.columns if c not in (*key, "batch_id")]
    newest = changes.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("_row"))
    return newest.select(*key, "_row.*")


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result written by ``snapshot_writer`` (a replay's copy dropped)."""
    snapshots = spark.read.parquet(path)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == newest).drop("batch_id").distinct()


def to_console(
    stream: DataFrame, checkpoint: str, output_mode: str = "append", trigger: dict | None = None, rows: int = 20
) -> StreamingQuery:
    """Print a stream to the driver's console: new rows (append) or the whole result (complete)."""
    writer = stream.writeStream.format("console").outputMode(output_mode).option("numRows", rows)
    return _start(writer.option("truncate", "false"), trigger, checkpoint).start()


# ---------------------------------------------------------------- word counts


def word_count_running(
    lines: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Count every word since the stream began; the whole result is written after each trigger.

    State is kept per word and never expires.
    """
    counts = split_words(lines).groupBy("value").count()
    writer = counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(sink_path))
    return _start(writer, trigger, checkpoint).start()


def word_count_per_batch(
    lines: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None, preview_rows: int = 10
) -> StreamingQuery:
    """Count the words of each arrival batch separately and print a short preview of each batch.

    Counts are grouped by the lines' arrival batch id, so nothing carries over between
    batches.  Each micro-batch's counts go to ``sink_path/epoch=N`` (a replay appends an
    exact copy); read them with ``per_batch_counts``, which drops such copies and adds
    up an arrival batch that was split over several micro-batches.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        counts = split_words(batch, keep=["batch_id"]).groupBy("batch_id", "value").count()
        counts.write.mode("append").parquet(f"{sink_path}/epoch={epoch}")
        written = batch.sparkSession.read.parquet(f"{sink_path}/epoch={epoch}").distinct()
        first = Window.partitionBy("batch_id").orderBy(F.desc("count"), "value")
        preview = written.withColumn("place", F.row_number().over(first)).where(F.col("place") <= preview_rows)
        for row in preview.orderBy("batch_id", "place").toLocalIterator():
            print(f"batch {row.batch_id}: {row['count']} {row.value}")

    return _start(lines.writeStream.foreachBatch(write), trigger, checkpoint).start()


def per_batch_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    unique = spark.read.parquet(sink_path).distinct()
    return unique.groupBy("batch_id", "value").agg(F.sum("count").alias("count"))


# ---------------------------------------------------------------- topic landing


def _decoded_text(decoded: DataFrame, fields: list[str]) -> DataFrame:
    """Landed envelope rows: key as text and the decoded record as JSON text (null value stays null)."""
    value = F.when(F.col("value").isNotNull(), decode.record_json({f: F.col(f) for f in fields}))
    return decoded.select(
        as_text(F.col("key")).alias("key"), value.alias("value"),
        "topic", "partition", "offset", "timestamp", "timestampType",
    )


def _quarantined(decoded: DataFrame) -> DataFrame:
    bad = decoded.where(F.col("value").isNotNull() & F.col("error").isNotNull())
    return bad.select(*schemas.ENVELOPE_COLUMNS, "error")


def stream_append(
    decoded: DataFrame, fields: list[str], path: str, checkpoint: str, trigger: dict = LANDING_TRIGGER
) -> StreamingQuery:
    """Append decoded messages as text key and JSON value, and keep those that do not decode beside them.

    Each micro-batch is decoded once and lands in one file sink, whose commit covers both outcomes: landed rows lie under
    ``outcome=landed``, partitioned by topic partition, and quarantined ones, with their envelope and the reason, under
    ``outcome=quarantined``.  Null values land as null.  ``landed_rows`` and ``quarantined_rows`` read what is committed.
    By default the query commits once a minute until it is stopped.
    """
    good = F.col("value").isNull() | F.col("error").isNull()
    value = F.when(good & F.col("value").isNotNull(), decode.record_json({f: F.col(f) for f in fields}))
    rows = decoded.select(
        as_text(F.col("key")).alias("key"), value.alias("value"), "topic", "offset", "timestamp", "timestampType",
        F.when(~good, F.struct("key", "value", "error")).alias("rejected"),
        F.when(good, "landed").otherwise("quarantined").alias("outcome"), "partition",
    )
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy("outcome", "partition")
    return _start(writer.option("path", path), trigger, checkpoint).start()


def landed_rows(spark: SparkSession, path: str) -> DataFrame:
    """The messages that ``stream_append`` landed."""
    return spark.read.parquet(path).where("outcome = 'landed'").select(*schemas.ENVELOPE_COLUMNS)


def quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    """The messages that ``stream_append`` could not decode, with the reason as ``error``."""
    rows = spark.read.parquet(path).where("outcome = 'quarantined'")
    envelope = [c for c in schemas.ENVELOPE_COLUMNS if c not in ("key", "value")]
    return rows.select("rejected.key", "rejected.value", *envelope, "rejected.error")


def _newest_first(ordering: str) -> Column:
    return F.struct(F.col(ordering), F.col("offset"), F.col("partition"))


def _one_per_key(rows: DataFrame, record_key: list[str], ordering: str) -> DataFrame:
    best = rows.groupBy(*record_key).agg(F.max_by(F.struct(*rows.columns), _newest_first(ordering)).alias("_row"))
    return best.select("_row.*")


def stream_keyed_upsert(
    decoded: DataFrame,
    fields: list[str],
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    record_key: list[str],
    ordering: str,
    trigger: dict | None = None,
    merge_every: int = 100,
) -> StreamingQuery:
    """Upsert decoded messages into a keyed table (record key and ordering field are parameters).

    Each micro-batch is reduced to one row per record key (greatest ordering field, then offset and partition) and
    written to its own folder of changes; every ``merge_every`` batches the changes are merged into a new base, so that
    readers need only the newest base and the changes since.  A replayed batch writes the same rows again, which the read
    side collapses, so a replay changes nothing.  ``keyed_view`` reads the table, ``quarantined_view`` the rejected
    messages.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        good = _decoded_text(batch.where(F.col("value").isNotNull() & F.col("error").isNull()), fields)
        changes = _one_per_key(good, record_key, ordering)
        changes.write.mode("append").parquet(f"{table_path}/changes/_batch={batch_id}")
        _quarantined(batch).write.mode("append").parquet(f"{quarantine_path}/_batch={batch_id}")
        batch.unpersist()
        if (batch_id + 1) % merge_every == 0:
            merged = keyed_view(spark, table_path, record_key, ordering)
            merged.write.mode("append").parquet(f"{table_path}/base/_up_to={batch_id}")

    return _start(decoded.writeStream.foreachBatch(write), trigger, checkpoint).start()


def keyed_view(spark: SparkSession, table_path: str, record_key: list[str], ordering: str) -> DataFrame:
    """The current rows of a keyed table written by ``stream_keyed_upsert``: its newest whole base and the changes since."""
    numbers = lambda kind, label: [
        int(name.removeprefix(label)) for name in tables.finished_folders(spark, f"{table_path}/{kind}")
    ]
    base = max(numbers("base", "_up_to="), default=-1)
    parts = [f"{table_path}/base/_up_to={base}"] if base >= 0 else []
    parts += [f"{table_path}/changes/_batch={n}" for n in numbers("changes", "_batch=") if n > base]
    return _one_per_key(spark.read.parquet(*parts), record_key, ordering)


def quarantined_view(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The messages that ``stream_keyed_upsert`` rejected, without the copies that a replayed batch appended."""
    return spark.read.parquet(quarantine_path).distinct().drop("_batch")


# ---------------------------------------------------------------- stateful topic streams


def dedupe_stream(
    messages: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Pass each (topic, partition, offset) once, whichever copy arrives first; appends to ``sink_path``.

    Seen positions are kept in the state store across batches and restarts.
    """
    unique = messages.dropDuplicates(["topic", "partition", "offset"])
    writer = unique.writeStream.format("parquet").outputMode("append").option("path", sink_path)
    return _start(writer, trigger, checkpoint).start()


def keyed_state_stream(
    messages: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain the compacted state of a keyed topic: the highest-offset message per (partition, key).

    A later arrival with a lower offset never overwrites; a key whose latest message is a
    tombstone has a null value.  Each trigger writes the keys that changed; ``keyed_state`` reads them.
    """
    keyed = messages.where(F.col("key").isNotNull())
    latest = keyed.groupBy("partition", "key").agg(
        F.max_by(F.struct("value", "offset", "timestamp"), F.col("offset")).alias("_last")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            as_text(F.col("key")).alias("key"),
            as_text(F.col("_last.value")).alias("value"),
            "partition",
            F.col("_last.offset").alias("offset"),
            F.col("_last.timestamp").alias("timestamp"),
        )
        snapshot_writer(sink_path)(changed, batch_id)

    return _start(latest.writeStream.outputMode("update").foreachBatch(write), trigger, checkpoint).start()


def keyed_state(spark: SparkSession, sink_path: str) -> DataFrame:
    """The live keys of a topic that ``keyed_state_stream`` follows, with their latest messages."""
    return latest_rows(spark, sink_path, ["partition", "key"]).where(F.col("value").isNotNull())


def page_count_stream(
    decoded: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running views per page over decoded messages, every arriving copy counted; whole result per trigger."""
    ok = decoded.where(F.col("value").isNotNull() & F.col("error").isNull())
    counts = ok.groupBy("pageid").count()
    writer = counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(sink_path))
    return _start(writer, trigger, checkpoint).start()


def windowed_page_count_stream(
    decoded: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None, width: str = "1 minute"
) -> StreamingQuery:
    """Views per page in tumbling event-time windows of the message timestamp.

    Each position counts once however often it is delivered, and nothing is dropped
    as late: there is no watermark, so window counts stay open.  Each trigger writes the
    counts that changed; ``latest_rows`` reads them.
    """
    ok = decoded.where(F.col("value").isNotNull() & F.col("error").isNull())
    unique = ok.select("partition", "offset", "pageid", "timestamp").dropDuplicates(["partition", "offset"])
    counts = unique.groupBy(F.window("timestamp", width), "pageid").agg(F.count(F.lit(1)).alias("views"))
    shaped = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "pageid", "views"
    )
    writer = shaped.writeStream.outputMode("update").foreachBatch(snapshot_writer(sink_path))
    return _start(writer, trigger, checkpoint).start()


def join_measurements_stream(
    views: DataFrame, measurements: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Pair each decoded view with every measurement of it, whichever of the two arrives first.

    ``views`` has the fields of a pageview and ``measurements`` a ``record`` with the measured pageview.  Both sides stay
    in the join's state, so nothing is ever too late; redelivered messages give no second pair.
    """
    ok = F.col("value").isNotNull() & F.col("error").isNull()
    viewed = views.where(ok).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "viewtime", "userid", "pageid"
    )
    measured = measurements.where(ok).select(
        F.col("partition").alias("measured_partition"), F.col("offset").alias("measured_offset"), "record.pageview.*",
        "record.load_seconds", "record.device",
    )
    pairs = viewed.join(measured.select(
        "measured_partition", "measured_offset", "viewtime", "userid", "pageid", "load_seconds", "device"
    ), ["viewtime", "userid", "pageid"])
    unique = pairs.dropDuplicates(["src_partition", "src_offset", "measured_partition", "measured_offset"])
    writer = unique.writeStream.format("parquet").outputMode("append").option("path", sink_path)
    return _start(writer, trigger, checkpoint).start()
