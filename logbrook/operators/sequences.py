"""Look-backs along an ordered key: the previous row, the running maximum before a row.

A plain window ``partitionBy(key).orderBy(offset)`` sends every row of a key to
one task, and a topic partition or a hot message key can hold a large share of
all rows.  These operators split each key's order range into buckets (for
example ranges of offsets): the look-back runs inside each bucket, a small
per-bucket summary carries the answer across bucket boundaries, and the two are
joined on (key, bucket).  No task ever holds more than one bucket of one key,
and the join reuses the window's partitioning on that side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucketed(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn("_bucket", bucket)


def previous_row(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    bucket: Column,
    name: str = "previous",
) -> DataFrame:
    """Add ``name``: a struct of the ``carry`` columns of the previous row of the same key.

    Rows are ordered by ``order`` (which must be unique within a key); the first row of a
    key gets a null struct.  ``bucket`` must be non-decreasing along ``order`` within a key.
    """
    b = _bucketed(df, bucket)
    part = [*keys, "_bucket"]
    w = Window.partitionBy(*part).orderBy(*order)
    row = F.struct(*[F.col(c) for c in carry])
    b = b.withColumns({"_prev": F.lag(row).over(w)})
    last = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order]))
    summary = b.groupBy(*part).agg(last.alias("_last"))
    chained = summary.withColumn(
        "_before", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket"))
    ).select(*part, "_before")
    joined = b.join(chained, part, "left")
    return joined.withColumn(name, F.coalesce(F.col("_prev"), F.col("_before"))).drop(
        "_prev", "_before", "_bucket"
    )


def max_before(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows of the same key strictly earlier in ``order``."""
    b = _bucketed(df, bucket)
    part = [*keys, "_bucket"]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in_bucket", F.max(value).over(w))
    summary = b.groupBy(*part).agg(F.max(value).alias("_bucket_max"))
    prior = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    chained = summary.withColumn("_before", F.max("_bucket_max").over(prior)).select(*part, "_before")
    joined = b.join(chained, part, "left")
    return joined.withColumn(name, F.greatest(F.col("_in_bucket"), F.col("_before"))).drop(
        "_in_bucket", "_before", "_bucket"
    )


def offset_bucket(offset: str = "offset", width: int = 1_000_000) -> Column:
    """Ranges of ``width`` consecutive offsets."""
    return F.floor(F.col(offset) / width)


def runs(values: DataFrame, keys: list[str], value: str, n: int, bucket_width: int) -> DataFrame:
    """Cut each key's distinct values, in order, into runs of ``n``: ``keys``, ``value`` and its ``run`` (from 0).

    Distinct values are counted per value bucket, and the running count of the buckets before is added to each value's
    place in its own, so no task sorts more than one bucket.  A key's last run may be shorter.
    """
    distinct = values.select(*keys, value).distinct().withColumn("_bucket", F.floor(F.col(value) / bucket_width))
    part = [*keys, "_bucket"]
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = distinct.groupBy(*part).agg(F.count("*").alias("_n")).select(
        *part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    placed = distinct.withColumn("_place", F.row_number().over(Window.partitionBy(*part).orderBy(value)) - 1)
    run = F.floor((F.col("_before") + F.col("_place")) / n).alias("run")
    return placed.join(before, part).select(*keys, value, run)


def run_ends(values: DataFrame, keys: list[str], value: str, n: int, bucket_width: int) -> DataFrame:
    """The greatest ``value`` of each of the ``runs`` of each key."""
    return runs(values, keys, value, n, bucket_width).groupBy(*keys, "run").agg(F.max(value).alias(value))


def medians(values: DataFrame, keys: list[str], value: str, bucket_width: float) -> DataFrame:
    """Per key, the number ``n`` of rows and the exact ``median`` of ``value``, the mean of the middle two if ``n`` is even.

    Equal values are counted before they move.  Buckets of ``bucket_width`` are counted next, and only those that hold
    the middle are sorted.
    """
    part = [*keys, "_bucket"]
    counted = values.groupBy(*keys, value).agg(F.count("*").alias("_n")).withColumn("_bucket", F.floor(F.col(value) / bucket_width))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counted.groupBy(*part).agg(F.sum("_n").alias("_size")).select(
        *part, "_size", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias("n"),
    )
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1  # the places of the middle two, from 1
    middle = buckets.where((F.col("_before") < high) & (F.col("_before") + F.col("_size") >= low))
    through = F.col("_before") + F.sum("_n").over(Window.partitionBy(*part).orderBy(value))
    placed = counted.join(middle, part).withColumn("_through", through)
    held = placed.where((F.col("_through") >= low) & (F.col("_through") - F.col("_n") < high))
    return held.groupBy(*keys).agg(F.first("n").alias("n"), ((F.min(value) + F.max(value)) / 2).alias("median"))
