"""Upkeep of tables: merging small files, deleting views of deleted pages, refreshing a rollup, further compaction.

Each job on a catalog table finds out which partitions it has to change, writes these anew beside the old files, and then points the
table to them (``sinks.tables.replace_partitions``).  Run again, it leaves the table's rows as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbrook.functions.time import millis_to_timestamp, utc_day
from logbrook.operators import aggregates, logs
from logbrook.operators.decode import Registry, decode_framed, value_subject
from logbrook.operators.positions import before_offsets, from_offsets, next_offsets
from logbrook.plans.pageviews import PAGEVIEWS, distinct_views
from logbrook.sinks import tables
from logbrook.sources.tables import read_registry, read_table, read_topic, spread

LANDED_POSITION = ["src_partition", "src_offset"]
#: The day number of views whose time is beyond what a date can hold.
NO_DAY = -(1 << 31)


def values_of(rows: DataFrame, column: str) -> list[int]:
    """The distinct values of a partition column, in order."""
    return sorted(v for (v,) in rows.select(column).distinct().collect() if v is not None)


def compact_files(spark: SparkSession, name: str, location: str, most_rows: int = 100_000) -> DataFrame:
    """Rewrite a table of messages, partitioned by ``partition``, into files of up to ``most_rows`` messages.

    A file holds a range of offsets.  Ranges are put together from short ones, whose messages are counted first, until
    they hold half of ``most_rows``; so only a partition's last file may be smaller.  Each new file is one task.
    Returns the table with the ``file`` of each message.
    """
    short = most_rows // 2
    rows = spark.table(name)
    bucket = F.floor(F.col("offset") / short).alias("bucket")
    earlier = Window.partitionBy("partition").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("partition", bucket).agg(F.count("*").alias("n")).select(
        "partition", "bucket", F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / short).alias("part")
    )
    tables.checkpoint_root(spark)
    number = F.dense_rank().over(Window.orderBy("partition", "part")) - 1
    ranges = ranges.withColumn("number", number).checkpoint()
    files = (ranges.agg(F.max("number")).first()[0] or 0) + 1
    packed = rows.withColumn("bucket", bucket).join(ranges, ["partition", "bucket"]).repartitionById(files, F.col("number"))
    packed = packed.sortWithinPartitions("partition", "offset").select(*rows.columns)
    tables.replace_partitions(spark, name, packed, "partition", values_of(ranges, "partition"), location)
    return spark.table(name).select("*", F.col("_metadata.file_name").alias("file"))


def compacted_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest state that ``compact_further`` finished at ``path``, with the positions up to which it has read."""
    done = tables.finished_folders(spark, path)
    return spark.read.parquet(f"{path}/{max(done)}") if done else None


def compact_further(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Compact a keyed topic from where the last run at ``path`` ended, and return the state after all its messages.

    A run reads the state before and the offsets past it, and writes a new state beside the old ones.  In the files, a row
    without a key holds the last offset read of its partition, since the messages there may all have been tombstones.
    Run again without new messages, it writes nothing.
    """
    before = compacted_state(spark, path)
    starts = next_offsets(before.where("key IS NULL")) if before else {}
    new = messages.where(from_offsets(starts)).select("key", "value", "partition", "offset", "timestamp")
    read = new.groupBy("partition").agg(F.max("offset").alias("offset")).collect()
    if read or not before:
        ends = starts | {partition: end + 1 for partition, end in read}
        marks = spark.createDataFrame([(p, end - 1) for p, end in ends.items()], "partition int, offset bigint")
        new = new.where(before_offsets(ends))  # nothing that arrived since
        if before:
            held = before.where("key IS NOT NULL").withColumns({c: F.col(c).cast("binary") for c in ("key", "value")})
            new = held.unionByName(new)
        state = logs.compact(new).unionByName(marks, allowMissingColumns=True)
        number = len(tables.finished_folders(spark, path))
        state.write.parquet(f"{path}/{number:08d}-{uuid.uuid4().hex[:8]}")
    return compacted_state(spark, path).where("key IS NOT NULL")


def deleted_pages(messages: DataFrame) -> DataFrame:
    """``pageid`` of the pages whose last message, by offset and then partition, is a tombstone."""
    keyed = messages.where("key IS NOT NULL").select(
        F.col("key").cast("string").alias("pageid"), "offset", "partition", F.col("value").isNull().alias("deleted")
    )
    return aggregates.latest_per_key(keyed, ["pageid"], ["offset", "partition"], ["deleted"]).where("deleted").select("pageid")


def purge_pages(spark: SparkSession, name: str, pages: DataFrame, location: str, partition: str = "src_partition") -> DataFrame:
    """Delete the views of ``pages`` from a landed table; only partitions that hold such views are rewritten."""
    tables.checkpoint_root(spark)
    pages = pages.checkpoint()
    views = spark.table(name)
    touched = values_of(views.join(pages, "pageid", "left_semi"), partition)
    if touched:
        kept = views.where(F.col(partition).isin(touched)).join(pages, "pageid", "left_anti").select(*views.columns)
        tables.replace_partitions(spark, name, kept, partition, touched, location)
    return spark.table(name)


def page_days(views: DataFrame) -> DataFrame:
    """Views, distinct users and new views per page and UTC day of view time, the day as its number since 1970."""
    return views.groupBy("pageid", "day_number").agg(
        F.count("*").alias("views"), F.countDistinct("userid").alias("users"), F.count_if("is_new").alias("new_views")
    ).select("pageid", "views", "users", "new_views", "day_number")


def with_day(views: DataFrame, is_new: bool) -> DataFrame:
    """The columns of ``views`` that the rollup needs."""
    day = F.unix_date(utc_day(millis_to_timestamp(F.col("viewtime"))))
    return views.select("userid", "pageid", F.coalesce(day, F.lit(NO_DAY)).alias("day_number"), F.lit(is_new).alias("is_new"))


def refresh_page_days_in(spark: SparkSession, name: str, landed: DataFrame, new: DataFrame, location: str) -> DataFrame:
    """Add ``new`` views to the rollup ``name`` of the ``landed`` ones and return it.

    Distinct users can't be added up, so the days with new views are counted again, from both; all others stay.
    """
    tables.checkpoint_root(spark)
    new = with_day(new, True).checkpoint()
    touched = values_of(new, "day_number")
    if touched:
        before = with_day(landed, False).where(F.col("day_number").isin(touched))
        tables.replace_partitions(spark, name, page_days(before.unionByName(new)), "day_number", touched, location)
    day = F.date_from_unix_date(F.nullif("day_number", F.lit(NO_DAY)))
    return spark.table(name).select(day.alias("day"), "pageid", "views", "users", "new_views")


def refresh_page_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rollup of the landed views, then bring it up to date with the messages past the landed positions."""
    folder = tables.new_workspace(spark, "page-days")
    name = f"page_days_{folder.rsplit('-', 1)[-1]}"
    landed = read_table(spark, data_dir, "landed_pageviews").select("userid", "pageid", "viewtime", *LANDED_POSITION).distinct()
    tables.partition_table(spark, name, page_days(with_day(landed, False)), "day_number", f"{folder}/landed")

    registry = Registry.load(read_registry(spark, data_dir).where(F.col("subject") == value_subject(PAGEVIEWS)))
    past = from_offsets(next_offsets(landed, *LANDED_POSITION))
    messages = read_topic(spark, PAGEVIEWS, data_dir).select("partition", "offset", "value").where(past)
    new = distinct_views(decode_framed(spread(messages), registry, value_subject(PAGEVIEWS)), "userid", "pageid", "viewtime")
    return refresh_page_days_in(spark, name, landed, new, f"{folder}/refreshed")
