"""Consumer positions: latest commits, lag against the log, backward commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbrook.operators import aggregates, sequences
from logbrook.operators.logs import dedupe_positions
from logbrook.operators.positions import from_offsets

GROUP_PARTITION = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition) the commit with the greatest committed_at, then committed_offset."""
    return aggregates.latest_per_key(
        commits, GROUP_PARTITION, ["committed_at", "committed_offset"], ["committed_offset", "committed_at"]
    )


def _unread(unique: DataFrame, latest: DataFrame, width: int) -> DataFrame:
    """Messages at or past each commit.

    Messages and commits are merged by offset and counted backwards inside offset buckets; the messages of all
    later buckets are added.  So a message is counted once, however many groups read its partition.
    """
    key = ["topic", "partition", "bucket"]
    group = F.struct("group_id").alias("commit")
    events = unique.select(
        "topic",
        "partition",
        "offset",
        F.lit(1).alias("n"),
        F.lit(None).cast("struct<group_id: string>").alias("commit")
    )
    events = events.union(
        latest.select("topic", "partition", F.col("committed_offset").alias("offset"), F.lit(0), group)
    )
    events = events.withColumn("bucket", F.floor(F.col("offset") / width))
    backwards = Window.partitionBy(*key).orderBy(
        F.desc("offset"), F.desc("n")
    ).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("topic", "partition").orderBy(F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    after = events.groupBy(*key).agg(F.sum("n").alias("n")).select(
        *key, F.coalesce(F.sum("n").over(later), F.lit(0)).alias("after")
    )
    within = events.withColumn("within", F.sum("n").over(backwards)).where("commit IS NOT NULL")
    return within.join(after, key).select(
        "commit.group_id", "topic", "partition", (F.col("within") + F.col("after")).alias("lag")
    )


def consumer_lag(commits: DataFrame, messages: DataFrame, bucket_width: int = 1_000_000) -> DataFrame:
    """Latest committed offset, log end and unread message count per (group, topic, partition).

    lag counts the distinct messages at or past the committed offset; it is never an
    offset difference, because offsets have gaps.
    """
    latest = latest_commits(commits)
    unique = dedupe_positions(messages.select("topic", "partition", "offset"))
    ends = unique.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))
    return (
        latest.join(ends, ["topic", "partition"], "left")
        .join(_unread(unique, latest, bucket_width), GROUP_PARTITION, "left")
        .select(*GROUP_PARTITION, "committed_offset", "committed_at", "log_end_offset",
                F.coalesce("lag", F.lit(0)).alias("lag"))
    )


def commit_regressions(commits: DataFrame, bucket_days: int = 1) -> DataFrame:
    """Commits whose offset is lower than that of the commit just before them in the same partition.

    Commits are ordered by committed_at, then committed_offset; exact repeats count once.
    The look-back is bucketed by days of commit time, so a busy group never lands in one task.
    """
    unique = commits.select(*GROUP_PARTITION, "committed_at", "committed_offset").distinct()
    bucket = F.floor(F.unix_micros("committed_at") / (86_400_000_000 * bucket_days))
    with_prev = sequences.previous_row(
        unique, GROUP_PARTITION, ["committed_at", "committed_offset"], ["committed_offset"], bucket
    )
    previous = F.col("previous.committed_offset")
    return with_prev.where(F.col("committed_offset") < previous).select(
        *GROUP_PARTITION, "committed_at", "committed_offset", previous.alias("previous_offset")
    )


def read_since_committed(messages: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Messages of ``topic`` at or past the group's latest committed offset in their partition.

    Partitions without a commit contribute every row; repeated rows stay repeated.
    """
    mine = commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    starts = {r.partition: r.committed_offset for r in latest_commits(mine).collect()}  # one for each partition
    return messages.where((F.col("topic") == topic) & from_offsets(starts))
