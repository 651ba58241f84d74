"""Counting and ranking operators.

All of them aggregate before they shuffle (Spark's partial aggregation), so a
hot key costs one row per task on the map side rather than a skewed reducer.
Per-group top-k uses ``row_number() <= k`` over already aggregated rows, which
Spark plans with a group limit applied before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key: ``groupBy(keys).count()`` with the count named ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k_per_group(
    counts: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their 1-based position."""
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = counts.withColumn(rank_name, F.row_number().over(window))
    return ranked.where(F.col(rank_name) <= k)


def top_k(counts: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, with their 1-based position.

    Planned as a per-partition top-k followed by one small merge, so it never
    sorts the whole input.
    """
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def predicate_share(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: matched rows, all rows and their ratio (null when there are no rows)."""
    counts = df.agg(F.count_if(predicate).alias("matched"), F.count(F.lit(1)).alias("total"))
    return counts.withColumn("share", F.try_divide(F.col("matched").cast("double"), F.col("total")))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """For each key, the values of ``columns`` from its row with the greatest ``order`` tuple.

    Uses ``max_by`` in an aggregation rather than a window, so a key holding a
    large share of the rows is reduced map-side instead of landing in one task.
    """
    best = F.max_by(F.struct(*columns), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])
