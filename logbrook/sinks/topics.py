"""Producing keyed messages to a topic.

Outgoing messages are rows of ``key string, value string`` (a null value is a
tombstone).  With ``kafka_options`` they go to a broker through Spark's Kafka
sink, which partitions by the key's hash; offline they are written as a Parquet
directory hash-partitioned by key into the topic's partition count, so that
every message of a key lands in the same file group, as it would in the same
topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def produce(
    messages: DataFrame,
    topic: str,
    path: str | None = None,
    partitions: int = 3,
    kafka_options: dict[str, str] | None = None,
) -> None:
    """Write keyed messages to ``topic`` (or, offline, to ``path``)."""
    rows = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if kafka_options is not None:
        rows.write.format("kafka").option("topic", topic).options(**kafka_options).save()
        return
    rows.repartition(partitions, "key").write.mode("append").parquet(path)
