"""Queries over the raw message dump: frames, decoding, schemas, compaction and log profiles.

Each function takes a session and the data directory holding the tables and
returns a lazy DataFrame.  Positions repeated by redelivery are counted once
unless the query says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbrook.functions.text import json_fields
from logbrook.functions.time import utc_day, utc_hour
from logbrook.operators import aggregates, decode, logs
from logbrook.operators.logs import dedupe_positions
from logbrook.plans.pageviews import PAGEVIEW_FIELDS, PAGEVIEWS, decoded_messages
from logbrook.sources.tables import read_all_topics, read_registry, read_table, read_topic, spread

PROCESSED = "pageviews-processed"
COMPACTED = "pageviews-compacted"
# The point in time whose compacted state keyed_state_as_of rebuilds.
STATE_AS_OF = "2026-03-05 00:00:00+00:00"


def split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema id and Avro body of each framed pageviews message, with short_frame / bad_magic flags."""
    framed = decode.split_frame(read_topic(spark, PAGEVIEWS, data_dir))
    return framed.select("partition", "offset", "schema_id", "body", "error").distinct()


def decode_framed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pageviews position decoded and resolved to the latest schema, with the first failing check."""
    decoded = decoded_messages(spark, data_dir)
    return decoded.select("partition", "offset", "schema_id", *PAGEVIEW_FIELDS, "error").distinct()


def decode_avro_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed topic's unframed values decoded with schema id 1; 'bad_body' unless exactly one record."""
    registry = decode.Registry.load(read_registry(spark, data_dir))
    topic = read_topic(spark, PROCESSED, data_dir).select("partition", "offset", "value")
    decoded = decode.decode_plain(spread(topic), registry.by_id[1])
    return decoded.select("partition", "offset", "viewtime", "userid", "pageid", "error").distinct()


def decode_framed_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pageviews position decoded with its writer's schema alone, as JSON text ('' for null)."""
    registry = decode.Registry.load(read_registry(spark, data_dir))
    topic = read_topic(spark, PAGEVIEWS, data_dir).select("partition", "offset", "value")
    decoded = decode.decode_framed_to_text(spread(topic), registry)
    return decoded.select("partition", "offset", "text", "error").distinct()


def resolve_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writer schema by id and the subject's latest schema as reader, for each well-framed position."""
    registry_df = read_registry(spark, data_dir)
    registry = decode.Registry.load(registry_df)
    messages = read_topic(spark, PAGEVIEWS, data_dir)
    _, _, frame_error = decode.frame_columns(F.col("value"))
    framed = messages.where(F.col("value").isNotNull() & frame_error.isNull()).select("partition", "offset", "value")
    positions = decode.resolve_schemas(framed, registry_df, registry, decode.value_subject(PAGEVIEWS))
    out = ["partition", "offset", "schema_id", "writer_schema", "reader_schema_id", "reader_schema"]
    return positions.select(*out)


def latest_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest registered schema of every subject."""
    return decode.latest_schemas(read_registry(spark, data_dir))


def schema_version_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-framed pageviews messages per UTC day of message time and writer schema id."""
    messages = read_topic(spark, PAGEVIEWS, data_dir)
    schema_id, _, frame_error = decode.frame_columns(F.col("value"))
    framed = messages.where(F.col("value").isNotNull() & frame_error.isNull())
    positions = framed.select("partition", "offset", utc_day(F.col("timestamp")).alias("day"), schema_id.alias("schema_id"))
    return aggregates.count_by(positions.distinct(), "day", "schema_id", name="messages")


def schema_rollout_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each writer schema id's first and last message, and its share of every day's well-framed messages."""
    messages = read_topic(spark, PAGEVIEWS, data_dir)
    schema_id, _, frame_error = decode.frame_columns(F.col("value"))
    framed = messages.where(F.col("value").isNotNull() & frame_error.isNull())
    positions = framed.select("partition", "offset", "timestamp", schema_id.alias("schema_id")).distinct()
    days = positions.groupBy("schema_id", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    of_id, of_day = Window.partitionBy("schema_id"), Window.partitionBy("day")
    return days.select(
        "schema_id", "day",
        F.min("first").over(of_id).alias("first_message"),
        F.max("last").over(of_id).alias("last_message"),
        (F.col("n") / F.sum("n").over(of_day)).alias("day_share"),
    )


def repartition_topic(spark: SparkSession, data_dir: str, partitions: int = 10, bucket_width: int = 100_000) -> DataFrame:
    """The pageviews topic copied into ``partitions`` new partitions, the messages of a key together and in order."""
    messages = dedupe_positions(read_topic(spark, PAGEVIEWS, data_dir))
    return logs.repartitioned(messages, partitions, bucket_width)


def bad_frame_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pageviews messages whose non-null value does not decode, with their envelope and the reason."""
    decoded = decoded_messages(spark, data_dir, ("key", "partition", "offset", "timestamp"))
    bad = decoded.where(F.col("value").isNotNull() & F.col("error").isNotNull())
    return bad.select("key", "value", "partition", "offset", "timestamp", "error").distinct()


def recover_misencoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pageviews sent in the wrong encoding: JSON text on the framed topic, framed records on the plain Avro topic.

    JSON counts if it is an object with an integer viewtime and text for userid and pageid.
    """
    place = ["topic", "partition", "offset"]
    fields = {"viewtime": "bigint", "userid": "string", "pageid": "string"}
    # An object's text starts with a brace, perhaps after white space; a frame starts with a zero byte.
    texts = read_topic(spark, PAGEVIEWS, data_dir).where(F.is_valid_utf8(F.col("value").cast("string")))
    objects = texts.where(F.col("value").cast("string").rlike(r"^[ \t\r\n]*\{"))
    found = json_fields(F.col("value").cast("string"), fields)
    from_json = objects.select(*place, F.lit("json").alias("encoding"), *(c.alias(n) for n, c in found.items())).dropna()

    subject = decode.value_subject(PAGEVIEWS)
    registry = decode.Registry.load(read_registry(spark, data_dir).where(F.col("subject") == subject))
    _, _, frame_error = decode.frame_columns(F.col("value"))
    framed = read_topic(spark, PROCESSED, data_dir).where(F.col("value").isNotNull() & frame_error.isNull())
    decoded = decode.decode_framed(spread(framed.select(*place, "value")), registry, subject).where("error IS NULL")
    return from_json.union(decoded.select(*place, F.lit("framed").alias("encoding"), *fields)).distinct()


def decode_errors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable pageviews messages per UTC hour of message time and reason: hour, error, messages.

    A rise in one reason at one hour points at a producer rollout gone wrong (a schema
    registered late, a client writing unframed or truncated values).
    """
    decoded = decoded_messages(spark, data_dir, ("partition", "offset", "timestamp"))
    bad = decoded.where(F.col("value").isNotNull() & F.col("error").isNotNull())
    positions = bad.select("partition", "offset", utc_hour(F.col("timestamp")).alias("hour"), "error").distinct()
    return aggregates.count_by(positions, "hour", "error", name="messages")


def compacted_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, COMPACTED, data_dir)


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted keyed topic: last message per (partition, key), tombstoned keys dropped."""
    return logs.compact(compacted_topic(spark, data_dir))


def keyed_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted topic's state as of 2026-03-05 00:00 UTC, from messages stamped before it."""
    return logs.state_as_of(compacted_topic(spark, data_dir), STATE_AS_OF)


def page_registry_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page registry: latest record per page key with its JSON fields as columns."""
    return logs.page_registry(logs.compact(compacted_topic(spark, data_dir)))


def keyed_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted topic as inserts, updates and deletes per key, in offset order."""
    return logs.changelog(compacted_topic(spark, data_dir))


def compaction_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition of the keyed topic: messages and value bytes before and after compaction.

    Sizes the log cleaner's work: distinct messages and their value bytes, then the
    live keys and value bytes the compacted state keeps.
    """
    topic = compacted_topic(spark, data_dir)
    before = logs.dedupe_positions(topic.select("partition", "offset", F.octet_length("value").alias("_bytes")))
    before = before.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("value_bytes")
    )
    state = logs.compact(topic).groupBy("partition").agg(
        F.count(F.lit(1)).alias("live_keys"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("live_value_bytes"),
    )
    return before.join(state, "partition", "left").select(
        "partition", "messages", "value_bytes",
        F.coalesce("live_keys", F.lit(0)).alias("live_keys"),
        F.coalesce("live_value_bytes", F.lit(0)).cast("long").alias("live_value_bytes"),
    )


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message dump with one row per (topic, partition, offset)."""
    return logs.dedupe_positions(read_all_topics(spark, data_dir))


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, messages, null keys and values, value bytes, offset and time range per topic partition."""
    return logs.partition_stats(read_all_topics(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages stamped earlier than a message at a lower offset of their partition, with the lateness."""
    return logs.late_messages(read_all_topics(spark, data_dir))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, value bytes and tombstones per topic and UTC minute."""
    return logs.topic_throughput(read_all_topics(spark, data_dir))


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five heaviest keys of each topic and their share of its messages."""
    return logs.key_skew(read_all_topics(spark, data_dir))


def inspect_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the compacted topic with key and value as text and their byte sizes."""
    return logs.inspect(compacted_topic(spark, data_dir))


def to_keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer lines key:value as outgoing keyed messages; an empty value is a tombstone."""
    return logs.to_keyed_messages(read_table(spark, data_dir, "keyed_lines"))


def keyed_lines_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted state the producer lines leave when produced in line order."""
    return logs.compact_keyed_lines(read_table(spark, data_dir, "keyed_lines"))


# Reference SQL (DuckDB, tables as views named after them, session time zone UTC) stating
# what the queries above return.

SPLIT_FRAME_SQL = """
WITH f AS (
  SELECT DISTINCT "partition", "offset", value,
         CASE WHEN value IS NULL THEN NULL
              WHEN octet_length(value) < 5 THEN 'short_frame'
              WHEN substr(hex(value), 1, 2) <> '00' THEN 'bad_magic' END AS error
  FROM topic_messages WHERE topic = 'pageviews'
), s AS (
  SELECT *, ('0x' || substr(hex(value), 3, 8))::BIGINT AS u FROM f
)
SELECT "partition", "offset",
       CASE WHEN value IS NULL OR error IS NOT NULL THEN NULL
            WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS schema_id,
       CASE WHEN value IS NULL OR error IS NOT NULL THEN NULL ELSE unhex(substr(hex(value), 11)) END AS body,
       error
FROM s
"""

LATEST_SCHEMAS_SQL = """
SELECT subject, version, schema_id, schema
FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC) AS rn FROM schema_registry)
WHERE rn = 1
"""

SCHEMA_VERSION_MIX_SQL = """
WITH f AS (
  SELECT DISTINCT "partition", "offset", CAST("timestamp" AS DATE) AS day,
         ('0x' || substr(hex(value), 3, 8))::BIGINT AS u
  FROM topic_messages
  WHERE topic = 'pageviews' AND octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
)
SELECT day, CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS schema_id, count(*) AS messages
FROM f GROUP BY ALL
"""

SCHEMA_ROLLOUT_SQL = """
WITH f AS (
  SELECT DISTINCT "partition", "offset", "timestamp", ('0x' || substr(hex(value), 3, 8))::BIGINT AS u
  FROM topic_messages
  WHERE topic = 'pageviews' AND octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
), d AS (
  SELECT CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INT) AS schema_id, CAST("timestamp" AS DATE) AS day,
         count(*) AS n, min("timestamp") AS first, max("timestamp") AS last
  FROM f GROUP BY ALL
)
SELECT schema_id, day, min(first) OVER (PARTITION BY schema_id) AS first_message,
       max(last) OVER (PARTITION BY schema_id) AS last_message, n / sum(n) OVER (PARTITION BY day) AS day_share
FROM d
"""

_COMPACTED = """
m AS (
  SELECT DISTINCT key, value, "partition", "offset", "timestamp"
  FROM topic_messages WHERE topic = 'pageviews-compacted' AND key IS NOT NULL {extra}
),
last AS (
  SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn FROM m
),
state AS (
  SELECT decode(key) AS key, decode(value) AS value, "partition", "offset", "timestamp"
  FROM last WHERE rn = 1 AND value IS NOT NULL
)"""

COMPACTED_STATE_SQL = "WITH " + _COMPACTED.format(extra="") + " SELECT * FROM state"

STATE_AS_OF_SQL = (
    "WITH " + _COMPACTED.format(extra="AND \"timestamp\" < TIMESTAMPTZ '2026-03-05 00:00:00+00'")
    + " SELECT * FROM state"
)

PAGE_REGISTRY_SQL = "WITH " + _COMPACTED.format(extra="") + """,
parsed AS (
  SELECT *, json_valid(value) AND json_type(value) = 'OBJECT' AS is_object FROM state
)
SELECT "partition", key AS page_key,
       CASE WHEN is_object AND json_type(value, '$.pageid') = 'VARCHAR' THEN json_extract_string(value, '$.pageid') END AS pageid,
       CASE WHEN is_object AND json_type(value, '$.title') = 'VARCHAR' THEN json_extract_string(value, '$.title') END AS title,
       CASE WHEN is_object AND json_type(value, '$.owner') = 'VARCHAR' THEN json_extract_string(value, '$.owner') END AS owner,
       CASE WHEN is_object AND json_type(value, '$.rev') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(value, '$.rev') AS BIGINT) END AS rev,
       "offset"
FROM parsed
"""

CHANGELOG_SQL = """
WITH m AS (
  SELECT DISTINCT key, value, "partition", "offset", "timestamp"
  FROM topic_messages WHERE topic = 'pageviews-compacted' AND key IS NOT NULL
), p AS (
  SELECT *, lag(value IS NULL) OVER w AS prev_deleted, row_number() OVER w AS rn
  FROM m WINDOW w AS (PARTITION BY "partition", key ORDER BY "offset")
)
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp",
       CASE WHEN value IS NULL THEN 'delete' WHEN rn = 1 OR prev_deleted THEN 'insert' ELSE 'update' END AS op
FROM p
"""

DEDUPED_MESSAGES_SQL = "SELECT DISTINCT * FROM topic_messages"

PARTITION_STATS_SQL = """
WITH r AS (SELECT topic, "partition", count(*) AS rows FROM topic_messages GROUP BY topic, "partition"),
u AS (SELECT DISTINCT * FROM topic_messages)
SELECT r.topic, r."partition", r.rows, count(*) AS messages,
       count(*) FILTER (WHERE u.key IS NULL) AS null_keys, count(*) FILTER (WHERE u.value IS NULL) AS null_values,
       coalesce(sum(octet_length(u.value)), 0) AS value_bytes, max(octet_length(u.value)) AS max_value_bytes,
       min(u."offset") AS min_offset, max(u."offset") AS max_offset,
       min(u."timestamp") AS min_timestamp, max(u."timestamp") AS max_timestamp
FROM u JOIN r ON r.topic = u.topic AND r."partition" = u."partition"
GROUP BY r.topic, r."partition", r.rows
"""

LATE_MESSAGES_SQL = """
WITH u AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", timestampType FROM topic_messages),
e AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM u
)
SELECT topic, "partition", "offset", "timestamp", timestampType,
       epoch_us(earlier_max) - epoch_us("timestamp") AS lateness_us
FROM e WHERE "timestamp" < earlier_max
"""

TOPIC_THROUGHPUT_SQL = """
WITH u AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", octet_length(value) AS b FROM topic_messages)
SELECT topic, date_trunc('minute', "timestamp") AS minute, count(*) AS messages,
       coalesce(sum(b), 0) AS value_bytes, count(*) FILTER (WHERE b IS NULL) AS null_values
FROM u GROUP BY topic, date_trunc('minute', "timestamp")
"""

KEY_SKEW_SQL = """
WITH u AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_messages),
c AS (SELECT topic, key, count(*) AS messages FROM u GROUP BY topic, key),
t AS (SELECT topic, sum(messages) AS total FROM c GROUP BY topic),
r AS (SELECT c.*, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key ASC NULLS LAST) AS rank FROM c)
SELECT r.topic, r.rank, decode(r.key) AS key, r.messages, r.messages / t.total AS share
FROM r JOIN t ON t.topic = r.topic WHERE r.rank <= 5
"""

INSPECT_MESSAGES_SQL = """
SELECT decode(key) AS key, octet_length(key) AS key_bytes, decode(value) AS value, octet_length(value) AS value_bytes,
       "timestamp", "partition", "offset"
FROM topic_messages WHERE topic = 'pageviews-compacted'
"""

_KEYED_MESSAGES = """
SELECT line_id,
       CASE WHEN instr(value, ':') > 0 THEN substr(value, 1, instr(value, ':') - 1) ELSE value END AS key,
       CASE WHEN instr(value, ':') > 0 THEN nullif(substr(value, instr(value, ':') + 1), '') END AS value
FROM keyed_lines
"""

KEYED_MESSAGES_SQL = _KEYED_MESSAGES

KEYED_LINES_STATE_SQL = f"""
WITH m AS ({_KEYED_MESSAGES}),
last AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY line_id DESC) AS rn FROM m)
SELECT key, value, line_id FROM last WHERE rn = 1 AND value IS NOT NULL
"""

COMPACTION_SAVINGS_SQL = "WITH " + _COMPACTED.format(extra="") + """,
before AS (
  SELECT "partition", count(*) AS messages, coalesce(sum(b), 0) AS value_bytes
  FROM (SELECT DISTINCT "partition", "offset", octet_length(value) AS b
        FROM topic_messages WHERE topic = 'pageviews-compacted')
  GROUP BY "partition"
),
after AS (
  SELECT "partition", count(*) AS live_keys, coalesce(sum(strlen(value)), 0) AS live_value_bytes
  FROM state GROUP BY "partition"
)
SELECT b."partition", b.messages, b.value_bytes, coalesce(a.live_keys, 0) AS live_keys,
       coalesce(a.live_value_bytes, 0) AS live_value_bytes
FROM before b LEFT JOIN after a ON a."partition" = b."partition"
"""
