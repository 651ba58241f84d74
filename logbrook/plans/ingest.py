"""Batch loading jobs: archiving topics, incremental loads and the pageviews table.

Every job reads the topic once, writes with plain Spark writers, and keeps
its position so that a rerun or a restart after a lost executor lands no
message twice: incremental loads start past the offsets already landed (or
recorded in a progress table), and archives append by design.  Batches are
checkpointed before they are written, so the rows written and the rows
reported are the same rows even if a task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbrook import schemas
from logbrook.functions.time import millis_to_timestamp
from logbrook.operators import decode, sequences
from logbrook.operators.positions import from_offsets, next_offsets
from logbrook.sinks import tables
from logbrook.sources.tables import read_all_topics, read_registry, read_topic, spread

PAGEVIEWS = "pageviews"
QUARANTINE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "error"]
PAGEVIEWS_TABLE = T.StructType(
    [
        T.StructField("viewtime", T.LongType()),
        T.StructField("userid", T.StringType()),
        T.StructField("pageid", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("_src_partition", T.IntegerType()),
        T.StructField("_src_offset", T.LongType()),
        T.StructField("_page", T.StringType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    if _exists(spark, path):
        return spark.read.format(fmt).load(path)
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- archives


def archive_topic(
    spark: SparkSession, messages: DataFrame, base_path: str, topic: str, output: str = "table", fmt: str = "parquet"
) -> str | None:
    """Append all of ``topic`` undecoded to ``<base_path>/<topic with '-' as '_'>``, or print it.

    Every run appends everything the topic holds, duplicates kept.  ``output='console'``
    prints the rows instead of writing them.
    """
    rows = messages.where(F.col("topic") == topic).select(*schemas.ENVELOPE_COLUMNS)
    if output == "console":
        tables.show(rows)
        return None
    path = f"{base_path.rstrip('/')}/{tables.table_name_for_topic(topic)}"
    tables.append(rows, path, fmt)
    return path


def ingest_batch_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pageviews topic into a new table and return the rows that run appended."""
    path = archive_topic(spark, read_all_topics(spark, data_dir), tables.new_workspace(spark, "archive"), PAGEVIEWS)
    return spark.read.parquet(path).select(*schemas.ENVELOPE_COLUMNS)


def archive_all_topics(spark: SparkSession, messages: DataFrame, base_path: str, fmt: str = "parquet") -> str:
    """Append every topic to its own table in one pass over the dump.

    The write is partitioned by the target table name, so ``<base>/target_table=<name>``
    is the directory of topic ``name`` (with '-' as '_') and the dump is scanned once.
    """
    rows = messages.withColumn("target_table", F.regexp_replace("topic", "-", "_"))
    tables.append(rows, base_path, fmt, partition_by=["target_table"])
    return base_path


def register_archives(spark: SparkSession, base_path: str, database: str) -> None:
    """Make each topic's folder a table of ``database``, named after the topic."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for (name,) in spark.read.parquet(base_path).select("target_table").distinct().collect():
        tables.create_table(
            spark, f"{database}.`{name}`", schemas.LANDED_ENVELOPE_DDL, location=f"{base_path}/target_table={name}"
        )


def ingest_batch_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every topic into its own new table; the appended rows with their target table."""
    base = archive_all_topics(spark, read_all_topics(spark, data_dir), tables.new_workspace(spark, "archive-all"))
    register_archives(spark, base, f"archive_{base.rsplit('-', 1)[-1]}")
    return spark.read.parquet(base).select(*schemas.ENVELOPE_COLUMNS, "target_table")


# ---------------------------------------------------------------- incremental loads


def landed_shape(decoded: DataFrame) -> DataFrame:
    """Decoded messages as landed rows, with the view time as a timestamp and the source position."""
    return decoded.select(
        "viewtime", "userid", "pageid", "referrer", "duration_ms",
        millis_to_timestamp(F.col("viewtime")).alias("ts"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )


def append_quarantine(spark: SparkSession, rejected: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rejected messages past those that ``path`` already holds, so that a repeated load adds none again."""
    held = next_offsets(_read_or_empty(spark, path, rejected.schema, fmt))
    tables.append(rejected.where(from_offsets(held)), path, fmt)


def decoded_batch(decoded: DataFrame) -> DataFrame:
    """Decoded messages, narrow: the decoded fields, the position, and the envelope only for rejected messages.

    Null values are skipped; a row lands only when its value decodes and its record key,
    viewtime, is non-null.
    """
    present = decoded.where(F.col("value").isNotNull())
    landable = F.col("error").isNull() & F.col("viewtime").isNotNull()
    rejected = F.struct(*schemas.ENVELOPE_COLUMNS, F.coalesce("error", F.lit("null_key")).alias("error"))
    return present.select(
        "viewtime", "userid", "pageid", "referrer", "duration_ms", "partition", "offset",
        landable.alias("_landable"), F.when(~landable, rejected).alias("_rejected"),
    )


def landable_rows(batch: DataFrame) -> DataFrame:
    """The rows of a ``decoded_batch`` that land."""
    return landed_shape(batch.where(F.col("_landable")))


def quarantined(batch: DataFrame) -> DataFrame:
    """The rejected messages of a ``decoded_batch``."""
    return batch.where(F.col("_rejected").isNotNull()).select("_rejected.*")


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landable rows, quarantined envelopes) of one decoded batch, decoded once.

    The batch is checkpointed, so that both outputs, and a retried write, read the same
    decoded rows without decoding again.
    """
    batch = decoded_batch(decoded).checkpoint()
    return landable_rows(batch), quarantined(batch)


def ingest_incremental_into(
    spark: SparkSession,
    messages: DataFrame,
    registry_df: DataFrame,
    target_path: str,
    quarantine_path: str,
    topic: str = PAGEVIEWS,
    fmt: str = "parquet",
) -> DataFrame:
    """Append the topic's messages past the largest landed src_offset of each partition; then stop.

    Decoded to the subject's latest schema, with source positions; repeats are appended
    as they come (duplicates allowed); undecodable messages go to ``quarantine_path``.
    Returns the appended rows.  Run again at once, it appends nothing.
    """
    tables.checkpoint_root(spark)
    registry = decode.Registry.load(registry_df)
    target = _read_or_empty(spark, target_path, schemas.LANDED_PAGEVIEWS, fmt)
    starts = next_offsets(target, "src_partition", "src_offset")
    pending = spread(messages.where((F.col("topic") == topic) & from_offsets(starts)))
    rows, quarantine = split_decoded(decode.decode_framed(pending, registry, decode.value_subject(topic)))
    append_quarantine(spark, quarantine, quarantine_path, fmt)
    tables.append(rows, target_path, fmt)
    return rows


def catch_up_into(
    spark: SparkSession,
    messages: DataFrame,
    registry_df: DataFrame,
    target_path: str,
    quarantine_path: str,
    progress_path: str,
    max_offsets: int = 10_000,
    topic: str = PAGEVIEWS,
    fmt: str = "parquet",
    bucket_width: int = 1_000_000,
) -> DataFrame:
    """Repeat bounded incremental loads until a run finds nothing new; returns all appended rows.

    Each run advances every partition by at most ``max_offsets`` distinct offsets, past
    skipped and quarantined messages too, so progress is kept in its own table at
    ``progress_path`` (partition, offset), one directory per run.  The first run starts
    after the target's largest src_offset per partition.  All that waits is decoded in one
    pass and laid out by run (``sequences.runs``); its undecodable messages are quarantined,
    and each run then reads and appends only its own rows.  After the last one the topic is
    looked at again for messages sent meanwhile.
    """
    tables.checkpoint_root(spark)
    registry = decode.Registry.load(registry_df)
    subject = decode.value_subject(topic)
    topic_rows = messages.where(F.col("topic") == topic)
    # Start after both the recorded progress and the target's own largest landed offset, so
    # a run that appended rows but died before recording its progress is not loaded again.
    target = _read_or_empty(spark, target_path, schemas.LANDED_PAGEVIEWS, fmt)
    starts = next_offsets(target, "src_partition", "src_offset")
    if _exists(spark, progress_path):
        done = next_offsets(spark.read.parquet(progress_path))
        starts = {p: max(starts.get(p, 0), done.get(p, 0)) for p in starts.keys() | done.keys()}
    first = dict(starts)
    loads = 0
    while True:
        pending = topic_rows.where(from_offsets(starts))
        places = sequences.runs(pending, ["partition"], "offset", max_offsets, bucket_width).checkpoint()
        ends = places.groupBy("partition", "run").agg(F.max("offset").alias("offset")).checkpoint()
        last = ends.agg(F.max("run")).first()[0]
        if last is None:
            break
        batch = decoded_batch(decode.decode_framed(spread(pending), registry, subject)).join(places, ["partition", "offset"])
        by_run = f"{tables.new_workspace(spark, 'runs')}/decoded"
        tables.append(batch.hint("rebalance", "run"), by_run, partition_by=["run"])
        batch = spark.read.schema(batch.schema).parquet(by_run)
        append_quarantine(spark, quarantined(batch), quarantine_path, fmt)
        for run in range(last + 1):
            tables.append(landable_rows(batch.where(F.col("run") == run)), target_path, fmt)
            reached = ends.where(F.col("run") == run).select("partition", "offset")
            tables.append(reached, f"{progress_path}/run={loads}")
            loads += 1
        starts |= next_offsets(ends)
    loaded = spark.read.format(fmt).load(target_path) if loads else spark.createDataFrame([], schemas.LANDED_PAGEVIEWS)
    return loaded.where(from_offsets(first, "src_partition", "src_offset")).select(*schemas.LANDED_PAGEVIEW_COLUMNS)


# ---------------------------------------------------------------- pageviews table


def append_pageviews(
    spark: SparkSession,
    messages: DataFrame,
    registry_df: DataFrame,
    table_path: str,
    quarantine_path: str,
    topic: str = PAGEVIEWS,
    fmt: str = "parquet",
) -> None:
    """Decode the topic into the pageviews table (viewtime, userid, pageid, ts), partitioned by page.

    Each position lands once.  Repeats within a run are dropped, and the table keeps
    each row's source position in two metadata columns (``_src_partition``,
    ``_src_offset``), like the record metadata of a lakehouse table, so a rerun or a
    restart starts after the positions already landed.  Folders are named after ``_page``,
    the page id behind a sign: a folder's name cannot tell an empty id from a null one.
    """
    tables.checkpoint_root(spark)
    registry = decode.Registry.load(registry_df)
    existing = _read_or_empty(spark, table_path, PAGEVIEWS_TABLE, fmt)
    starts = next_offsets(existing, "_src_partition", "_src_offset")
    pending = spread(messages.where((F.col("topic") == topic) & from_offsets(starts)))
    rows, quarantine = split_decoded(decode.decode_framed(pending, registry, decode.value_subject(topic)))
    table_rows = rows.select(
        "viewtime", "userid", "pageid", "ts",
        F.col("src_partition").alias("_src_partition"), F.col("src_offset").alias("_src_offset"),
        F.concat(F.lit("="), "pageid").alias("_page"),
    ).distinct()
    append_quarantine(spark, quarantine.distinct(), quarantine_path, fmt)
    # Rows of a page meet in few tasks, and a page with many rows is split over several.
    tables.append(table_rows.hint("rebalance", "_page"), table_path, fmt, partition_by=["_page"])


def load_pageviews_into(
    spark: SparkSession,
    messages: DataFrame,
    registry_df: DataFrame,
    table_path: str,
    quarantine_path: str,
    topic: str = PAGEVIEWS,
    fmt: str = "parquet",
) -> DataFrame:
    """``append_pageviews``, then the table's columns read from its folder."""
    append_pageviews(spark, messages, registry_df, table_path, quarantine_path, topic, fmt)
    return spark.read.format(fmt).load(table_path).select("viewtime", "userid", "pageid", "ts")


def load_pageviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pageviews topic into a new pageviews table partitioned by page."""
    ws = tables.new_workspace(spark, "pageviews-table")
    columns = schemas.PAGEVIEWS_TABLE_DDL + ", _src_partition INT, _src_offset BIGINT, _page STRING"
    name = f"pageviews_{ws.rsplit('-', 1)[-1]}"
    tables.create_table(spark, name, columns, ["_page"], f"{ws}/pageviews")
    append_pageviews(
        spark, read_topic(spark, PAGEVIEWS, data_dir), read_registry(spark, data_dir),
        f"{ws}/pageviews", f"{ws}/pageviews_quarantine",
    )
    spark.catalog.recoverPartitions(name)  # the catalog learns of the pages' folders
    return spark.table(name).select("viewtime", "userid", "pageid", "ts")


# Reference SQL (DuckDB) stating what one archive run appends to new tables.

ARCHIVED_PAGEVIEWS_SQL = "SELECT * FROM topic_messages WHERE topic = 'pageviews'"

ARCHIVED_TOPICS_SQL = "SELECT *, replace(topic, '-', '_') AS target_table FROM topic_messages"
