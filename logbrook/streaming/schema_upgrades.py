"""Landing a topic while its schemas are still being registered.

Messages and schemas arrive as two streams, in any order.  Each message is read with the highest version of its subject
registered by the time it was sent.  A batch that brings new schemas also reads again what they change: the messages that
waited for their schema, and landed ones that the new version should have read.  Every batch writes the messages it read to
a folder of its own, with their envelope and outcome; of a position the row of the newest batch counts, so that a replayed
batch changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logbrook import schemas
from logbrook.operators import decode
from logbrook.streaming.jobs import DEFAULT_TRIGGER, latest_rows

POSITION = ["partition", "offset"]


def _read(messages: DataFrame, registered: list, fields: dict[str, str]) -> DataFrame:
    """The messages with their reader's version, its fields and the reason why a value does not decode.

    ``registered`` holds the subject's schemas.  Unknown schema ids, and messages older than all schemas, have the error
    ``unknown_schema``.
    """
    version = F.lit(None).cast("int")
    for row in sorted(registered, key=lambda r: r.version):
        version = F.when(F.col("timestamp") >= F.lit(row.registered_at), row.version).otherwise(version)
    messages = messages.withColumn("reader_version", version)
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in fields.items()]
    early = messages.where("reader_version IS NULL").select("*", *empty, F.lit(decode.UNKNOWN_SCHEMA).alias("error"))
    parts = [early]
    for row in registered:
        reader = decode.Registry({r.schema_id: r.schema for r in registered}, {row.subject: (row.version, row.schema_id, row.schema)})
        found = decode.decode_framed(
            messages.where(F.col("reader_version") == row.version), reader, row.subject, record="record"
        )
        known = {f.name for f in found.schema["record"].dataType.fields}
        read = [F.col(f"record.{n}").cast(k).alias(n) if n in known else e for (n, k), e in zip(fields.items(), empty)]
        parts.append(found.select(*messages.columns, *read, "error"))
    return reduce(DataFrame.unionByName, parts)


def follow_registry(
    messages: DataFrame, registry: DataFrame, subject: str, fields: dict[str, str], path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land the stream ``messages`` under ``path``, decoded with the schemas of the stream ``registry``.

    ``fields`` are the columns to keep, by name and type; one that a message's reader lacks is null.  Null values land
    nowhere.  ``landed``, ``waiting`` and ``quarantined`` give the messages by outcome.
    """
    mine = registry.where(F.col("subject") == subject)
    message, schema = F.struct(*schemas.ENVELOPE_COLUMNS), F.struct(*schemas.SCHEMA_REGISTRY.names)
    sent = messages.where("value IS NOT NULL").select(
        message.alias("message"), F.lit(None).cast(schemas.SCHEMA_REGISTRY).alias("registered")
    )
    arriving = sent.unionByName(mine.select(F.lit(None).cast(schemas.ENVELOPE).alias("message"), schema.alias("registered")))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where("registered IS NOT NULL").select("registered.*")
        new.write.mode("append").parquet(f"{path}/schemas/batch_id={batch_id}")
        every = spark.read.schema(schemas.SCHEMA_REGISTRY).parquet(f"{path}/schemas").where(F.col("batch_id") <= batch_id)
        # A subject has a handful of versions, of which the decoding expressions are built.
        registered = every.drop("batch_id").distinct().collect()
        arrived = {r.version for r in new.collect()}
        todo = batch.where("message IS NOT NULL").select("message.*")
        if arrived and batch_id:
            before = _latest(spark, path, batch_id)
            first = min(r.registered_at for r in registered if r.version in arrived)
            changed = (F.col("error") == decode.UNKNOWN_SCHEMA) | (F.col("timestamp") >= F.lit(first))
            todo = todo.unionByName(before.where(changed).select(*todo.columns))
        read = _read(todo.dropDuplicates(POSITION), registered, fields)
        read.write.mode("append").parquet(f"{path}/messages/batch_id={batch_id}")

    return (
        arriving.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER)).start()
    )


def _latest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    return latest_rows(spark, f"{path}/messages", POSITION, before)


def landed(spark: SparkSession, path: str) -> DataFrame:
    """The decoded messages, one row for each position."""
    return _latest(spark, path).where("error IS NULL")


def waiting(spark: SparkSession, path: str) -> DataFrame:
    """The messages whose schema is not registered yet."""
    return _latest(spark, path).where(F.col("error") == decode.UNKNOWN_SCHEMA)


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    """The messages that no schema will decode, with the reason."""
    bad = _latest(spark, path).where(F.col("error") != decode.UNKNOWN_SCHEMA)
    return bad.select(*schemas.ENVELOPE_COLUMNS, "error")
