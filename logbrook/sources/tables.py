"""Reading the message-log tables and topic snapshots.

Every table lives as Parquet under one data directory, one ``<name>.parquet``
entry per table.  Readers return lazy DataFrames, so Catalyst pushes filters
(``topic = ...``) and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data directory, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or directory as a table: every stored row, columns as stored."""
    return spark.read.parquet(path)


def scan_orc(spark: SparkSession, path: str) -> DataFrame:
    """An ORC directory as a table; ``name=value`` subdirectories become partition columns."""
    return spark.read.orc(path)


def literal_table(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A small table from literal rows, with an explicit schema (a StructType or DDL string)."""
    return spark.createDataFrame(rows, schema)


def read_topic(
    spark: SparkSession,
    topic: str,
    data_dir: str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """A bounded read of one topic, from its earliest message to the latest.

    Offline the topic comes from the ``topic_messages`` envelope table of ``data_dir``;
    with ``kafka_options`` (at least ``kafka.bootstrap.servers``) it is read from a
    broker through Spark's Kafka source, committed messages only.
    """
    if kafka_options is not None:
        # A topic has few partitions; splitting them keeps decoding spread over the cluster.
        reader = (
            spark.read.format("kafka")
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("kafka.isolation.level", "read_committed")
            .option("minPartitions", spark.sparkContext.defaultParallelism)
        )
        return reader.options(**kafka_options).load().select(*schemas.ENVELOPE_COLUMNS)
    messages = read_table(spark, data_dir, "topic_messages")
    return messages.where(F.col("topic") == topic)


def spread(df: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Deal rows out to as many tasks as the session's ``logbrook.scanTasks`` says; without it, leave the scan as it is.

    Decoding and tokenising run before the first shuffle and so in the scan's tasks.  A table of one small file
    is one task; a session that reads such tables sets the number of its cores.
    """
    tasks = df.sparkSession.conf.get("logbrook.scanTasks", None)
    return df.repartition(int(tasks), *keys) if tasks and not df.isStreaming else df


def read_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic of the envelope table."""
    return read_table(spark, data_dir, "topic_messages")


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schema_registry")
