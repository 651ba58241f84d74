"""Unbounded sources: topic streams and text line streams.

Offline, a stream is a directory of Parquet files read by Spark's file source;
each new file is new input, whether the table is one file or a folder of files.  With
``kafka_options`` the topic is read from a broker instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook import schemas


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``name``, a single Parquet file or a folder of them.

    The path's last letter is written as a pattern, because the file source accepts a single file only from a pattern.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def stream_topic(
    spark: SparkSession,
    topic: str | None,
    data_dir: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded read of one topic (all topics when ``topic`` is None) from the earliest message."""
    if kafka_options is not None:
        # A topic has few partitions; splitting them keeps decoding spread over the cluster.
        reader = (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .option("kafka.isolation.level", "read_committed")
            .option("minPartitions", spark.sparkContext.defaultParallelism)
        )
        reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", ".*")
        return reader.options(**kafka_options).load().select(*schemas.ENVELOPE_COLUMNS)
    messages = stream_table(spark, data_dir, "topic_messages", schemas.ENVELOPE, max_files_per_trigger)
    return messages if topic is None else messages.where(F.col("topic") == topic)


def stream_lines(
    spark: SparkSession,
    data_dir: str | None = None,
    host: str | None = None,
    port: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded text lines with their arrival batch.

    Offline the lines come from the ``text_lines`` table (``line_id, batch_id,
    received_at, value``).  With ``host`` and ``port`` they come from a socket,
    which Spark reads on one task and so suits only small tests.
    """
    if host is not None:
        return spark.readStream.format("socket").option("host", host).option("port", port).load()
    return stream_table(spark, data_dir, "text_lines", schemas.TEXT_LINES, max_files_per_trigger)
