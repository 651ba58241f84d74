"""Operators on keyed message logs: deduplication, compaction, change logs and profiles.

Messages are identified by (topic, partition, offset); redelivered copies of a
position are identical.  Compaction keeps, for each (partition, key), the
message with the highest offset and drops keys whose last message is a
tombstone (a null value).  It is an aggregation with ``max_by``, reduced
map-side, so hot keys do not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbrook.functions.text import json_fields
from logbrook.functions.time import utc_minute
from logbrook.operators import aggregates, sequences

POSITION = ["topic", "partition", "offset"]


def dedupe_positions(messages: DataFrame) -> DataFrame:
    """One row per position; copies are identical, so a distinct over all columns keeps one.

    Callers select the columns they need first, so only those are shuffled.
    """
    return messages.distinct()


def as_text(binary: Column) -> Column:
    """Message bytes as UTF-8 text; the bytes are kept as they are."""
    return binary.cast("string")


def compact(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The compacted state: per (partition, key) the highest-offset message, unless it is a tombstone.

    Null keys are ignored.  Returns key, value, partition, offset, timestamp (plus ``keep``)
    with key and value as text.
    """
    cols = ["value", "offset", "timestamp", *(keep or [])]
    keyed = messages.where(F.col("key").isNotNull())
    last = aggregates.latest_per_key(keyed, ["partition", "key"], ["offset"], cols)
    live = last.where(F.col("value").isNotNull())
    return live.select(
        as_text(F.col("key")).alias("key"),
        as_text(F.col("value")).alias("value"),
        "partition",
        "offset",
        "timestamp",
        *(keep or []),
    )


def state_as_of(messages: DataFrame, as_of) -> DataFrame:
    """The compacted state left by the messages stamped strictly before ``as_of``."""
    return compact(messages.where(F.col("timestamp") < F.lit(as_of).cast("timestamp")))


#: The fields of a page's record.
PAGE_RECORD = {"pageid": "string", "title": "string", "owner": "string", "rev": "bigint"}


def page_registry(state: DataFrame) -> DataFrame:
    """The compacted page records with their JSON fields as columns; other texts give nulls."""
    fields = json_fields(F.col("value"), PAGE_RECORD)
    return state.select("partition", F.col("key").alias("page_key"), *(c.alias(n) for n, c in fields.items()), "offset")


def changelog(messages: DataFrame, bucket_width: int = 1_000_000) -> DataFrame:
    """Each keyed message as an insert, update or delete of its key, in offset order.

    op is 'delete' for a tombstone, 'insert' when the key has no earlier message or
    its latest earlier message is a delete, else 'update'.
    """
    keyed = messages.where(F.col("key").isNotNull()).select("partition", "offset", "key", "value", "timestamp")
    keyed = dedupe_positions(keyed).withColumn("_deleted", F.col("value").isNull())
    with_prev = sequences.previous_row(
        keyed, ["partition", "key"], ["offset"], ["_deleted"], sequences.offset_bucket("offset", bucket_width)
    )
    prev_deleted = F.col("previous._deleted")
    op = (
        F.when(F.col("value").isNull(), F.lit("delete"))
        .when(F.col("previous").isNull() | prev_deleted, F.lit("insert"))
        .otherwise(F.lit("update"))
    )
    return with_prev.select(
        "partition",
        "offset",
        as_text(F.col("key")).alias("key"),
        as_text(F.col("value")).alias("value"),
        "timestamp",
        op.alias("op"),
    )


def late_messages(messages: DataFrame, bucket_width: int = 1_000_000) -> DataFrame:
    """Messages stamped earlier than some message at a lower offset of the same topic partition."""
    unique = dedupe_positions(messages.select(*POSITION, "timestamp", "timestampType"))
    earlier = sequences.max_before(
        unique, ["topic", "partition"], ["offset"], "timestamp", sequences.offset_bucket("offset", bucket_width),
        "earlier_max",
    )
    late = earlier.where(F.col("timestamp") < F.col("earlier_max"))
    lateness = F.unix_micros(F.col("earlier_max")) - F.unix_micros(F.col("timestamp"))
    return late.select(*POSITION, "timestamp", "timestampType", lateness.alias("lateness_us"))


def partition_stats(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct messages, null keys and values, value bytes, ranges."""
    rows = messages.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rows"))
    # Only sizes and null flags are needed, so the values themselves are never shuffled.
    narrow = messages.select(
        *POSITION, "timestamp", F.col("key").isNull().alias("_null_key"), F.octet_length("value").alias("_bytes")
    )
    unique = dedupe_positions(narrow)
    stats = unique.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_null_key")).alias("null_keys"),
        F.count_if(F.col("_bytes").isNull()).alias("null_values"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("value_bytes"),
        F.max("_bytes").alias("max_value_bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
    return rows.join(stats, ["topic", "partition"]).select(
        "topic", "partition", "rows", "messages", "null_keys", "null_values", "value_bytes",
        "max_value_bytes", "min_offset", "max_offset", "min_timestamp", "max_timestamp",
    )


def topic_throughput(messages: DataFrame) -> DataFrame:
    """Per topic and UTC minute of message time: messages, value bytes and tombstones."""
    unique = dedupe_positions(messages.select(*POSITION, "timestamp", F.octet_length("value").alias("_bytes")))
    return unique.groupBy("topic", utc_minute(F.col("timestamp")).alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("value_bytes"),
        F.count_if(F.col("_bytes").isNull()).alias("null_values"),
    )


def key_skew(messages: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` heaviest keys of each topic with their share of its messages.

    Keys compare as bytes and a null key is a key of its own; ties go to the smaller
    key, null last.  Per-key counts are small after aggregation; the top-k window is
    planned with a group limit before its exchange.
    """
    unique = dedupe_positions(messages.select(*POSITION, "key"))
    counts = aggregates.count_by(unique, "topic", "key", name="messages")
    totals = counts.groupBy("topic").agg(F.sum("messages").alias("_total"))
    top = aggregates.top_k_per_group(counts, ["topic"], [F.desc("messages"), F.asc_nulls_last("key")], k)
    return top.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int"),
        as_text(F.col("key")).alias("key"),
        "messages",
        (F.col("messages") / F.col("_total")).alias("share"),
    )


def inspect(messages: DataFrame) -> DataFrame:
    """Key and value as text with their byte sizes, timestamp, partition and offset."""
    return messages.select(
        as_text(F.col("key")).alias("key"),
        F.octet_length("key").alias("key_bytes"),
        as_text(F.col("value")).alias("value"),
        F.octet_length("value").alias("value_bytes"),
        "timestamp",
        "partition",
        "offset",
    )


def split_key_value(line: Column) -> tuple[Column, Column]:
    """(key, value) of a ``key:value`` line: the key is the text before the first ':' (or the
    whole line); the value the rest, null when empty or when there is no ':'."""
    has_colon = F.instr(line, ":") > 0
    key = F.when(has_colon, F.substring_index(line, ":", 1)).otherwise(line)
    rest = F.substr(line, F.instr(line, ":") + 1)
    value = F.when(has_colon, F.nullif(rest, F.lit("")))
    return key, value


def to_keyed_messages(lines: DataFrame) -> DataFrame:
    """Producer lines as outgoing keyed messages: line_id, key, value (null value = tombstone)."""
    key, value = split_key_value(F.col("value"))
    return lines.select("line_id", key.alias("key"), value.alias("value"))


def compact_keyed_lines(lines: DataFrame) -> DataFrame:
    """The state keyed lines leave: per key the greatest line_id wins; a null value deletes."""
    messages = to_keyed_messages(lines)
    last = aggregates.latest_per_key(messages, ["key"], ["line_id"], ["value", "line_id"])
    return last.where(F.col("value").isNotNull()).select("key", "value", "line_id")


def repartitioned(messages: DataFrame, partitions: int, bucket_width: int) -> DataFrame:
    """Messages with their place in a topic of ``partitions`` partitions, chosen by a hash of the key.

    New offsets run without gaps in the order of the old ones.  They are counted inside buckets of old offsets, and
    the sizes of the earlier buckets are added, so a partition is never numbered by one task.  Null keys are spread.
    """
    place = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("partition", "offset"))
    placed = messages.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "key", "value", "timestamp",
        F.pmod(place, F.lit(partitions)).cast("int").alias("new_partition"),
        F.floor(F.col("offset") / bucket_width).alias("bucket"),
    )
    part = ["new_partition", "bucket"]
    earlier = Window.partitionBy("new_partition").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*part).agg(F.count("*").alias("n")).select(
        *part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    number = F.row_number().over(Window.partitionBy(*part).orderBy("src_offset", "src_partition")) - 1
    return placed.withColumn("number", number).join(before, part).select(
        "src_partition", "src_offset", "key", "value", "timestamp", "new_partition", (
            F.col("number") + F.col("before")
        ).alias("new_offset")
    )
