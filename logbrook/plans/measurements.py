"""Loading browser measurements, whose records are nested, into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook import schemas
from logbrook.functions import avro
from logbrook.operators import decode
from logbrook.operators.positions import from_offsets, next_offsets
from logbrook.plans.ingest import append_quarantine
from logbrook.sinks import tables
from logbrook.plans.pageviews import PAGEVIEWS
from logbrook.sources.tables import read_registry, read_table, read_topic, spread

MEASURED = "pageviews-measured"
#: A user who views nothing more for this long has left.
PAUSE_MS = 30 * 60 * 1000


def load_measurements_into(
    spark: SparkSession, messages: DataFrame, registry: DataFrame, table: str, location: str, quarantine_path: str,
    topic: str = MEASURED,
) -> DataFrame:
    """Land each message of the topic once in ``table``, created at ``location`` if absent, and return the table.

    The columns are the source position and the fields of the topic's latest schema.  A run reads only what lies past
    the landed positions.  Values that do not decode go to the quarantine, once, with their envelope and the reason.
    """
    schema = decode.Registry.load(registry)
    subject = decode.value_subject(topic)
    _, reader = schema.reader_for(subject)
    fields = [f"`{f.name}` {avro.spark_type(f.type).simpleString()}" for f in reader.fields]
    columns = ["src_partition INT", "src_offset BIGINT", *fields]
    tables.create_table(spark, table, ", ".join(columns), location=location)
    starts = next_offsets(spark.table(table), "src_partition", "src_offset")
    pending = messages.where((F.col("topic") == topic) & F.col("value").isNotNull() & from_offsets(starts))
    # One copy of each message is decoded; the shuffle also spreads a small file over the cluster.
    pending = pending.select(*schemas.ENVELOPE_COLUMNS).dropDuplicates(["partition", "offset"])
    failed = F.struct(*schemas.ENVELOPE_COLUMNS, "error")
    tables.checkpoint_root(spark)
    batch = decode.decode_framed(pending, schema, subject, record="record").select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "record",
        F.when(F.col("error").isNotNull(), failed).alias("failed"),
    ).checkpoint()
    append_quarantine(spark, batch.where("failed IS NOT NULL").select("failed.*"), quarantine_path)
    tables.append(batch.where("failed IS NULL").select("src_partition", "src_offset", "record.*"), location)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def load_measured_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the measurements topic into a new table."""
    folder = tables.new_workspace(spark, "measurements")
    return load_measurements_into(
        spark, read_table(spark, data_dir, "measured_messages"), read_table(spark, data_dir, "measured_schemas"),
        f"measurements_{folder.rsplit('-', 1)[-1]}", f"{folder}/table", f"{folder}/quarantine",
    )


def _records(messages: DataFrame, registry: DataFrame, topic: str) -> DataFrame:
    """The decodable records of a topic whose writers are versions of its own schema, one for each position."""
    subject = decode.value_subject(topic)
    known = decode.Registry.load(registry.where(F.col("subject") == subject))
    sent = messages.where(F.col("topic") == topic).select("partition", "offset", "value")
    sent = spread(sent.dropDuplicates(["partition", "offset"]))
    return decode.decode_framed(sent, known, subject, record="record").where("record IS NOT NULL").select("record.*")


def left_after(measured: DataFrame, views: DataFrame) -> DataFrame:
    """Add ``left`` to ``measured``: no view of the same user follows within ``PAUSE_MS``.  Both have userid and viewtime.

    Views are reduced to the first and last of each user and stretch of 2**20 ms (17 minutes).  A view that follows in
    time lies in the same stretch, where any later one will do, or in one of the next two, where the first one counts.
    """
    stretch = F.shiftright("viewtime", 20)
    ends = views.groupBy("userid", stretch.alias("at")).agg(F.min("viewtime").alias("first"), F.max("viewtime").alias("last"))
    ahead = ends.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(2))))
    known = ahead.groupBy("userid", (F.col("at") - F.col("ahead")).alias("stretch")).agg(
        F.max(F.when(F.col("ahead") == 0, F.col("last"))).alias("last"),
        F.min(F.when(F.col("ahead") > 0, F.col("first"))).alias("next"),
    )
    stays = (F.col("last") > F.col("viewtime")) | (F.col("next") - F.col("viewtime") < PAUSE_MS)
    joined = measured.withColumn("stretch", stretch).join(known, ["userid", "stretch"], "left")
    return joined.select(*measured.columns, (~F.coalesce(stays, F.lit(False))).alias("left"))


def exits_by_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users leave after a page, by the seconds it took to load.

    ``seconds`` is rounded down, 10 stands for 10 and more, and null for a load time that is none.
    """
    measured = _records(
        read_table(spark, data_dir, "measured_messages"), read_table(spark, data_dir, "measured_schemas"), MEASURED
    ).select("pageview.userid", "pageview.viewtime", "load_seconds")
    views = _records(read_topic(spark, PAGEVIEWS, data_dir), read_registry(spark, data_dir), PAGEVIEWS)
    took = F.col("load_seconds")
    seconds = F.when(~F.isnan(took) & (took >= 0), F.floor(F.least(took, F.lit(10.0))).cast("int"))
    return left_after(measured, views.select("userid", "viewtime")).groupBy(seconds.alias("seconds")).agg(
        F.count("*").alias("measurements"), F.count_if("left").alias("exits"),
        (F.count_if("left") / F.count("*")).alias("exit_share"),
    )
