"""Record schemas shared by the sources, operators and jobs.

A message log is kept as a table of envelopes, one row per delivered message,
with the same columns Spark's Kafka source produces.  Keys and values stay
binary until an operator decodes them.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

# Raw topic envelope, as Spark's Kafka source reads it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Landed envelope: key and value as text, partitioned by topic partition.
LANDED_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LANDED_ENVELOPE_DDL = (
    "key STRING, value STRING, topic STRING, `partition` INT, `offset` BIGINT, "
    "`timestamp` TIMESTAMP, timestampType INT"
)

# Registered Avro schemas, one row per subject and version.
SCHEMA_REGISTRY = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

# Decoded pageviews with their source position, as landed by the loaders.
LANDED_PAGEVIEWS = T.StructType(
    [
        T.StructField("viewtime", T.LongType()),
        T.StructField("userid", T.StringType()),
        T.StructField("pageid", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
    ]
)

LANDED_PAGEVIEW_COLUMNS = [f.name for f in LANDED_PAGEVIEWS.fields]

# The pageviews table: decoded fields plus the view time as a timestamp.
PAGEVIEWS_TABLE_DDL = "viewtime BIGINT, userid STRING, pageid STRING, ts TIMESTAMP"

# One received line of a text stream.
TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Offset commits of consumer groups.
CONSUMER_OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# Producer input lines of the form key:value.
KEYED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# The version 1 pageview record, the value schema of the processed topic.
PAGEVIEW_V1_AVRO = (
    '{"type": "record", "name": "Pageview", "namespace": "lab.events", "fields": ['
    '{"name": "viewtime", "type": "long"}, {"name": "userid", "type": "string"}, '
    '{"name": "pageid", "type": "string"}]}'
)
