"""Analytics over the decoded pageviews topic.

Every query here starts from the framed Avro messages of the ``pageviews``
topic, decodes them with the registry (``decode_framed``), keeps the messages
that decode, and counts each topic position once: redelivered copies share a
(partition, offset) and are dropped before counting.  Deduplication shuffles
only the narrow decoded columns, and every later aggregation combines
map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbrook import schemas
from logbrook.functions import avro
from logbrook.functions.text import json_fields
from logbrook.functions.time import millis_to_timestamp, utc_day, utc_hour
from logbrook.operators import aggregates
from logbrook.operators.decode import Registry, decode_framed, record_json, value_subject
from logbrook.operators.sequences import max_before
from logbrook.sinks import tables
from logbrook.sinks.topics import produce
from logbrook.sources.tables import read_registry, read_topic, spread

PAGEVIEWS = "pageviews"
PAGEVIEW_FIELDS = ["viewtime", "userid", "pageid", "referrer", "duration_ms"]


def decoded_messages(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("partition", "offset"), topic: str = PAGEVIEWS
) -> DataFrame:
    """Every message of the topic with ``keep``, value, schema_id, the resolved fields and error.

    Only ``keep`` and the value are read: the decoding chain passes its input columns
    through generators, which column pruning cannot see past, so the narrowing is done
    here, before it.
    """
    registry = Registry.load(read_registry(spark, data_dir))
    messages = read_topic(spark, topic, data_dir).select(*dict.fromkeys((*keep, "value")))
    return decode_framed(spread(messages), registry, value_subject(topic))


def distinct_views(decoded: DataFrame, *columns) -> DataFrame:
    """One row per distinct (partition, offset) whose value decodes, with the given columns.

    Copies of a position are identical, so a distinct over the position and any of its
    columns keeps one row per position; it is a hash aggregation on keys alone, and
    only the columns a query uses are shuffled.  ``columns`` are names or named Column
    expressions; by default, the schema id and every decoded field.
    """
    ok = decoded.where(F.col("value").isNotNull() & F.col("error").isNull())
    wanted = columns or ("schema_id", *PAGEVIEW_FIELDS)
    return ok.select("partition", "offset", *wanted).distinct()


def views(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    return distinct_views(decoded_messages(spark, data_dir), *columns)


def views_with_page_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each view with its page's title, owner and revision as the keyed page topic held them just before.

    Views and page messages are merged by time for each page; a view takes the message with the highest offset
    among the earlier ones.  That is found inside days and carried on from day to day.
    """
    decoded = decoded_messages(spark, data_dir, ("partition", "offset", "timestamp"))
    views = distinct_views(decoded, "timestamp", "userid", "pageid")
    record = F.struct("offset", "partition", F.col("value").cast("string").alias("value"))
    pages = read_topic(spark, "pageviews-compacted", data_dir).where("key IS NOT NULL").select(
        "timestamp", F.col("key").cast("string").alias("pageid"), record.alias("record"), F.lit(1).alias("is_record")
    ).distinct()
    events = views.withColumn("is_record", F.lit(0)).unionByName(pages, allowMissingColumns=True)
    day = F.floor(F.unix_micros("timestamp") / 86_400_000_000)
    held = max_before(events, ["pageid"], ["timestamp", "is_record"], "record", day, "held").where("is_record = 0")
    page = json_fields(F.col("held.value"), {"title": "string", "owner": "string", "rev": "bigint"})
    return held.select("partition", "offset", "timestamp", "userid", "pageid", *(c.alias(n) for n, c in page.items()))


def topic_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per page, from the encoded pageviews messages: pageid, count."""
    return aggregates.count_by(views(spark, data_dir, "pageid"), "pageid")


def hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct users per UTC hour of view time and page: hour, pageid, views, users."""
    v = views(spark, data_dir, utc_hour(millis_to_timestamp(F.col("viewtime"))).alias("hour"), "pageid", "userid")
    return v.groupBy("hour", "pageid").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("userid").alias("users")
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewing users and views per UTC day of view time: day, users, views."""
    v = views(spark, data_dir, utc_day(millis_to_timestamp(F.col("viewtime"))).alias("day"), "userid")
    return v.groupBy("day").agg(F.countDistinct("userid").alias("users"), F.count(F.lit(1)).alias("views"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the users who first came on each UTC day of view time, how many came on each day from then on.

    ``first_day``, ``days_later``, ``users`` and ``share``, their part of all users of that first day.  A user has one row
    for each day at most before days are compared.
    """
    day = utc_day(millis_to_timestamp(F.col("viewtime"))).cast("date").alias("day")
    days = views(spark, data_dir, day, "userid").select("userid", "day").distinct()
    came = days.withColumn("first_day", F.min("day").over(Window.partitionBy("userid")))
    counts = came.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("users"))
    all_users = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.select("first_day", "days_later", "users", (F.col("users") / all_users).alias("share"))


def top_pages_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages of each UTC day: day, rank, pageid, views (ties by pageid)."""
    v = views(spark, data_dir, utc_day(millis_to_timestamp(F.col("viewtime"))).alias("day"), "pageid")
    counts = aggregates.count_by(v, "day", "pageid", name="views")
    top = aggregates.top_k_per_group(counts, ["day"], [F.desc("views"), F.asc("pageid")], k)
    return top.select("day", F.col("rank").cast("int"), "pageid", "views")


def referrer_source(referrer):
    """'direct', 'empty', the lower-cased host after '://', or 'other' when there is no '://'."""
    host = F.lower(F.regexp_extract(referrer, r"://([^/?]*)", 1))
    return (
        F.when(referrer == "direct", F.lit("direct"))
        .when(referrer == "", F.lit("empty"))
        .when(F.instr(referrer, "://") > 0, host)
        .otherwise(F.lit("other"))
    )


def referrer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per writer schema id and referrer source: schema_id, source, views."""
    v = views(spark, data_dir, "schema_id", referrer_source(F.col("referrer")).alias("source"))
    return aggregates.count_by(v, "schema_id", "source", name="views")


def approx_distinct_users_per_page(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Per page: a HyperLogLog sketch estimate of distinct users and the exact view count.

    DataSketches HLL keeps small sets as exact coupon lists and switches to 2^lg_k
    registers only for large ones (relative standard error about 0.8% at the default),
    so the memory per page stays small for the long tail of pages.
    """
    return views(spark, data_dir, "pageid", "userid").groupBy("pageid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userid", lg_k)).alias("users"), F.count(F.lit(1)).alias("views")
    )


def heavy_hitter_users(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Users holding at least ``threshold`` of all decodable pageviews: userid, views.

    Counts are exact (a map-side combined count per user); the total is a single
    scalar, so the cut-off is applied as a literal filter rather than a join.
    Exact counts meet any estimate's error bound and cost no more than a sketch here,
    because the per-user counts are aggregated map-side either way.
    """
    # The per-user counts are small; checkpointing them lets the total and the result
    # share one decoding pass.
    tables.checkpoint_root(spark)
    counts = aggregates.count_by(views(spark, data_dir, "userid"), "userid", name="views").checkpoint()
    total = counts.agg(F.sum("views")).first()[0] or 0
    return counts.where(F.col("views") >= F.lit(threshold * total))


def latest_view_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest decodable view by timestamp, then offset, then partition."""
    decoded = decoded_messages(spark, data_dir, ("partition", "offset", "timestamp"))
    ok = decoded.where(F.col("value").isNotNull() & F.col("error").isNull())
    cols = ["viewtime", "pageid", "referrer", "duration_ms", "timestamp", "partition", "offset"]
    return aggregates.latest_per_key(ok, ["userid"], ["timestamp", "offset", "partition"], cols)


def page_count_messages(counts: DataFrame) -> DataFrame:
    """Page counts as outgoing keyed messages: key = pageid, value = {"pageid", "count"} JSON."""
    value = record_json({"pageid": F.col("pageid"), "count": F.col("count")})
    return counts.select(F.col("pageid").alias("key"), value.alias("value"))


def publish_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed message per page with its view count, ready for a topic sink keyed by pageid."""
    return page_count_messages(topic_page_counts(spark, data_dir))


def publish_page_counts_to(
    spark: SparkSession, data_dir: str, topic: str, path: str | None = None,
    kafka_options: dict[str, str] | None = None, partitions: int = 3,
) -> None:
    """Produce the page-count messages to the page-count topic (three partitions, keyed by page)."""
    produce(publish_page_counts(spark, data_dir), topic, path, partitions, kafka_options)


def republish_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decodable position re-encoded as a plain version 1 Avro record keyed by user id."""
    v1 = avro.parse_record_schema(schemas.PAGEVIEW_V1_AVRO)
    v = views(spark, data_dir, *v1.field_names)
    body = avro.encode_record({f: F.col(f) for f in v1.field_names}, v1)
    return v.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("userid").alias("key"),
        body.alias("value"),
    )


def republish_processed_to(
    spark: SparkSession, data_dir: str, topic: str = "pageviews-processed", path: str | None = None,
    kafka_options: dict[str, str] | None = None, partitions: int = 5,
) -> None:
    """Produce the re-encoded version 1 records to the processed topic, keyed by user id."""
    messages = republish_processed(spark, data_dir).select("key", "value")
    if kafka_options is not None:
        messages.write.format("kafka").option("topic", topic).options(**kafka_options).save()
    else:
        messages.repartition(partitions, "key").write.mode("append").parquet(path)


