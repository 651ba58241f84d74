"""Queries and maintenance jobs on the landed pageviews table.

The landed table holds decoded pageviews with the topic position each came
from (src_partition, src_offset).  A load that ran twice left repeated rows;
rows sharing a position are identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook import schemas
from logbrook.functions.columns import is_even as is_even_column
from logbrook.functions.columns import with_constant as add_constant
from logbrook.functions.time import millis_to_timestamp
from logbrook.operators import aggregates, decode, sequences
from logbrook.operators.positions import before_offsets, next_offsets
from logbrook.plans.ingest import append_quarantine, split_decoded
from logbrook.plans.pageviews import PAGEVIEW_FIELDS, views
from logbrook.sinks import tables
from logbrook.sources.tables import read_table, read_topic, scan_parquet as scan_parquet_path
from logbrook.sources.tables import spread, table_path

LANDED = "landed_pageviews"
KEY = ["src_partition", "src_offset"]


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDED)


def unique_landed(df: DataFrame) -> DataFrame:
    """One row per source position (copies are identical, so a distinct keeps one)."""
    return df.distinct()


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per page of the landed table, repeats counted: pageid, count."""
    return aggregates.count_by(landed(spark, data_dir), "pageid")


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct source positions viewed, distinct pages, first and last view time."""
    return unique_landed(landed(spark, data_dir)).groupBy("userid").agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("pageid").alias("pages"),
        F.min("ts").alias("first_view"),
        F.max("ts").alias("last_view"),
    )


def user_visits(spark: SparkSession, data_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Each user's views grouped into visits, which end when the next view is ``pause_minutes`` or more away.

    Views are compared inside days, and each day's last view and last visit start are carried on to the next, so a
    user with very many views is never one task's work.
    """
    order = ["ts", *KEY]
    day = F.floor(F.unix_micros("ts") / 86_400_000_000)
    rows = unique_landed(landed(spark, data_dir).select("userid", "pageid", *order))
    views = sequences.previous_row(rows, ["userid"], order, ["ts"], day)
    pause = F.unix_micros("ts") - F.unix_micros("previous.ts")
    starts = F.when(F.col("previous").isNull() | (pause >= pause_minutes * 60_000_000), F.struct(*order))
    marked = sequences.max_before(views.withColumn("start", starts), ["userid"], order, "start", day, "earlier")
    at = F.struct(*order)
    visits = marked.groupBy("userid", F.coalesce("start", "earlier").alias("visit")).agg(
        F.max("ts").alias("visit_end"), F.count("*").alias("views"),
        F.min_by("pageid", at).alias("entry_page"), F.max_by("pageid", at).alias("exit_page"),
    )
    return visits.select(
        "userid", F.col("visit.ts").alias("visit_start"), "visit_end", "views", "entry_page", "exit_page"
    )


def visit_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per pair of entry and exit page, with the median of their lengths in seconds."""
    length = F.unix_micros("visit_end") - F.unix_micros("visit_start")
    visits = user_visits(spark, data_dir).select("entry_page", "exit_page", length.alias("length"))
    found = sequences.medians(visits, ["entry_page", "exit_page"], "length", bucket_width=60_000_000)
    return found.select(
        "entry_page", "exit_page", F.col("n").alias("visits"), (F.col("median") / 1_000_000).alias("median_seconds")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per page: exact count of views with a duration, and approximate median and 95th percentile.

    ``percentile_approx`` keeps a bounded sketch per group whose rank error is at most
    n / ``accuracy``, and always returns a value present in the data.
    """
    with_duration = unique_landed(landed(spark, data_dir)).where(F.col("duration_ms").isNotNull())
    quantiles = F.percentile_approx("duration_ms", [0.5, 0.95], accuracy)
    return with_duration.groupBy("pageid").agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q")).select(
        "pageid", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95")
    )


def is_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored view time with a flag telling whether it is even."""
    return landed(spark, data_dir).select("viewtime", is_even_column("viewtime").alias("is_even"))


def external_referrer(referrer) -> F.Column:
    return referrer.isNotNull() & (referrer != "") & (referrer != "direct")


def predicate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows from an external referrer, all rows, and their share."""
    return aggregates.predicate_share(landed(spark, data_dir), external_referrer(F.col("referrer")))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed table's Parquet files as a table, every stored row."""
    return scan_parquet_path(spark, table_path(data_dir, LANDED))


def with_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines with a non-nullable constant column happy = 'data is fun'."""
    return add_constant(read_table(spark, data_dir, "text_lines"))


def topic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decodable pageviews positions shaped as landed rows."""
    v = views(spark, data_dir, *PAGEVIEW_FIELDS)
    return v.select(
        "viewtime", "userid", "pageid", "referrer", "duration_ms",
        millis_to_timestamp(F.col("viewtime")).alias("ts"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )


def reconcile(landed_rows: DataFrame, topic: DataFrame) -> DataFrame:
    """Positions up to each partition's landed end that are missing, orphaned or mismatched.

    The landed end per partition is tiny (one row per partition) and only
    partitions present in the landed table take part.
    """
    land = unique_landed(landed_rows.select(*KEY, "viewtime", "userid", "pageid")).withColumn("_landed", F.lit(True))
    source = topic.select(*KEY, *[F.col(c).alias(f"t_{c}") for c in ("viewtime", "userid", "pageid")])
    source = source.where(before_offsets(next_offsets(landed_rows, *KEY), *KEY))
    source = source.withColumn("_decoded", F.lit(True))
    both = land.join(source, KEY, "full_outer")
    differs = (
        ~F.col("viewtime").eqNullSafe(F.col("t_viewtime"))
        | ~F.col("userid").eqNullSafe(F.col("t_userid"))
        | ~F.col("pageid").eqNullSafe(F.col("t_pageid"))
    )
    status = (
        F.when(F.col("_landed").isNull(), F.lit("missing"))
        .when(F.col("_decoded").isNull(), F.lit("orphan"))
        .when(differs, F.lit("mismatch"))
    )
    return both.select(*KEY, status.alias("status")).where(F.col("status").isNotNull())


def reconcile_landed_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, orphan and mismatched positions between the landed table and the topic."""
    return reconcile(landed(spark, data_dir), topic_rows(spark, data_dir))


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the landed table trails the pageviews topic, per topic partition.

    landed_end_offset is the largest src_offset landed for the partition (null if
    none); backlog counts the distinct messages past it (all of them when nothing is
    landed) and oldest_backlog_timestamp is the earliest message time among them.
    """
    ends = landed(spark, data_dir).groupBy("src_partition").agg(F.max("src_offset").alias("landed_end_offset"))
    topic = read_topic(spark, "pageviews", data_dir).select("partition", "offset", "timestamp").distinct()
    joined = topic.join(ends.withColumnRenamed("src_partition", "partition"), "partition", "left")
    pending = F.col("landed_end_offset").isNull() | (F.col("offset") > F.col("landed_end_offset"))
    return joined.groupBy("partition").agg(
        F.max("landed_end_offset").alias("landed_end_offset"),
        (F.max("offset") + 1).alias("log_end_offset"),
        F.count_if(pending).alias("backlog"),
        F.min(F.when(pending, F.col("timestamp"))).alias("oldest_backlog_timestamp"),
    )


def rewrite_without_repeats(spark: SparkSession, path: str, new_path: str, fmt: str = "parquet") -> DataFrame:
    """Write a new version of the landed table at ``path`` to ``new_path``, one row per source position.

    The old version is left in place (point the catalog table at ``new_path``, for
    example with ``ALTER TABLE ... SET LOCATION``, and retire the old files when no
    reader needs them).  Returns the new version.
    """
    deduped = unique_landed(spark.read.format(fmt).load(path))
    deduped.write.mode("errorifexists").format(fmt).save(new_path)
    return spark.read.format(fmt).load(new_path)


def files_with_positions(target: DataFrame, positions: DataFrame, width: int = 1000) -> list[str]:
    """The files of ``target`` whose range of offsets takes in one of ``positions``.

    Both sides are first reduced to their smallest and greatest offsets, by file and by ranges of ``width`` offsets.
    A file that lies wholly between two positions of one such range is named too.
    """
    files = target.groupBy("src_partition", F.col("_metadata.file_path").alias("file")).agg(
        F.min("src_offset").alias("low"), F.max("src_offset").alias("high")
    )
    low, high = (F.floor(F.col(end) / width) for end in ("low", "high"))
    files = files.withColumn("range", F.explode(F.sequence(low, high)))
    wanted = positions.groupBy("src_partition", F.floor(F.col("src_offset") / width).alias("range")).agg(
        F.min("src_offset").alias("first"), F.max("src_offset").alias("last")
    )
    held = files.join(wanted, ["src_partition", "range"]).where("first <= high AND last >= low")
    return [file for (file,) in held.select("file").distinct().collect()]


def merge_into_landed(
    spark: SparkSession, path: str, incoming: DataFrame, new_path: str, fmt: str = "parquet"
) -> DataFrame:
    """Upsert ``incoming`` landed rows into the table at ``path``, keyed on source position.

    Only the files whose range of positions takes in an incoming one are rewritten: their other rows go to ``new_path``
    together with the incoming rows (partitioned by src_partition), and nothing at ``path`` is touched.  Returns the
    merged table: the remaining files of ``path`` plus ``new_path``.  Merging the same input again changes nothing.
    """
    tables.checkpoint_root(spark)
    incoming = incoming.select(*schemas.LANDED_PAGEVIEW_COLUMNS).distinct()
    current = spark.read.format(fmt).load(path)
    touched = F.col("_metadata.file_path").isin(files_with_positions(current, incoming))
    kept = current.where(touched).select(*schemas.LANDED_PAGEVIEW_COLUMNS).join(incoming.select(*KEY), KEY, "left_anti")
    merged = kept.select(*incoming.columns).unionByName(incoming)
    merged.write.mode("errorifexists").format(fmt).partitionBy("src_partition").save(new_path)
    rewritten = spark.read.format(fmt).load(new_path).select(*schemas.LANDED_PAGEVIEW_COLUMNS)
    # Rows sharing a position are copies, also where one of them stands in a file that was not rewritten.
    return unique_landed(current.where(~touched).select(*schemas.LANDED_PAGEVIEW_COLUMNS).unionByName(rewritten))


def merge_topic_into_landed(
    spark: SparkSession, messages: DataFrame, registry_df: DataFrame, path: str, new_path: str, quarantine_path: str, topic: str = "pageviews"
) -> DataFrame:
    """Decode ``topic`` once, upsert what decodes into the landed table at ``path`` and quarantine the rest."""
    tables.checkpoint_root(spark)
    registry = decode.Registry.load(registry_df)
    decoded = decode.decode_framed(
        spread(messages.where(F.col("topic") == topic)), registry, decode.value_subject(topic)
    )
    rows, rejected = split_decoded(decoded)
    append_quarantine(spark, rejected.distinct(), quarantine_path)
    return merge_into_landed(spark, path, rows, new_path)


# Reference SQL (DuckDB, tables as views named after them) stating what the queries above return.

PAGE_COUNTS_SQL = "SELECT pageid, count(*) AS count FROM landed_pageviews GROUP BY pageid"

USER_ACTIVITY_SQL = """
SELECT userid, count(*) AS views, count(DISTINCT pageid) AS pages, min(ts) AS first_view, max(ts) AS last_view
FROM (SELECT DISTINCT * FROM landed_pageviews) GROUP BY userid
"""

USER_VISITS_SQL = """
WITH v AS (SELECT DISTINCT userid, pageid, ts, src_partition, src_offset FROM landed_pageviews),
p AS (SELECT *, lag(ts) OVER w AS previous FROM v WINDOW w AS (PARTITION BY userid ORDER BY ts, src_partition, src_offset)),
n AS (SELECT *, count(*) FILTER (WHERE previous IS NULL OR ts - previous >= INTERVAL 30 MINUTE) OVER (
               PARTITION BY userid ORDER BY ts, src_partition, src_offset ROWS UNBOUNDED PRECEDING) AS visit FROM p)
SELECT userid, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS views,
       first(pageid ORDER BY ts, src_partition, src_offset) AS entry_page,
       last(pageid ORDER BY ts, src_partition, src_offset) AS exit_page
FROM n GROUP BY userid, visit
"""

VISIT_FUNNELS_SQL = f"""
SELECT entry_page, exit_page, count(*) AS visits,
       median(epoch_us(visit_end) - epoch_us(visit_start)) / 1000000 AS median_seconds
FROM ({USER_VISITS_SQL}) GROUP BY entry_page, exit_page
"""

IS_EVEN_SQL = "SELECT viewtime, viewtime % 2 = 0 AS is_even FROM landed_pageviews"

PREDICATE_SHARE_SQL = """
SELECT matched, total, CASE WHEN total = 0 THEN NULL ELSE 1.0 * matched / total END AS share
FROM (SELECT count(*) FILTER (WHERE referrer IS NOT NULL AND referrer <> '' AND referrer <> 'direct') AS matched,
             count(*) AS total
      FROM landed_pageviews)
"""

SCAN_PARQUET_SQL = "SELECT * FROM landed_pageviews"

SCAN_ORC_SQL = """
SELECT viewtime, userid, pageid, referrer, duration_ms, ts, src_offset, src_partition FROM landed_pageviews
"""

WITH_CONSTANT_SQL = "SELECT *, 'data is fun' AS happy FROM text_lines"

LANDED_DEDUPE_SQL = "SELECT DISTINCT * FROM landed_pageviews"

LANDING_BACKLOG_SQL = """
WITH ends AS (SELECT src_partition, max(src_offset) AS landed_end_offset FROM landed_pageviews GROUP BY src_partition),
t AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_messages WHERE topic = 'pageviews')
SELECT t."partition", max(e.landed_end_offset) AS landed_end_offset, max(t."offset") + 1 AS log_end_offset,
       count(*) FILTER (WHERE e.landed_end_offset IS NULL OR t."offset" > e.landed_end_offset) AS backlog,
       min(t."timestamp") FILTER (WHERE e.landed_end_offset IS NULL OR t."offset" > e.landed_end_offset)
         AS oldest_backlog_timestamp
FROM t LEFT JOIN ends e ON e.src_partition = t."partition"
GROUP BY t."partition"
"""
