"""Queries over consumer offset commits and the log they consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logbrook.operators import offsets
from logbrook.sources.tables import read_all_topics, read_table

# The group and topic whose unread messages read_since_committed lists.
LOADER_GROUP = "lake-loader"
LOADER_TOPIC = "pageviews"


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest commit, log end and unread messages per consumer group and partition."""
    return offsets.consumer_lag(read_table(spark, data_dir, "consumer_offsets"), read_all_topics(spark, data_dir))


def commit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards, with the offset before them."""
    return offsets.commit_regressions(read_table(spark, data_dir, "consumer_offsets"))


def read_since_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pageviews messages the lake-loader group has not consumed yet."""
    return offsets.read_since_committed(
        read_all_topics(spark, data_dir), read_table(spark, data_dir, "consumer_offsets"), LOADER_GROUP, LOADER_TOPIC
    )


# Reference SQL (DuckDB) stating what the offset queries return.

_LATEST_COMMITS = """
latest AS (
  SELECT * FROM (
    SELECT group_id, topic, "partition", committed_offset, committed_at,
           row_number() OVER (PARTITION BY group_id, topic, "partition"
                              ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets)
  WHERE rn = 1
)"""

CONSUMER_LAG_SQL = f"""
WITH {_LATEST_COMMITS},
u AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM u GROUP BY topic, "partition")
SELECT l.group_id, l.topic, l."partition", l.committed_offset, l.committed_at, e.log_end_offset,
       (SELECT count(*) FROM u WHERE u.topic = l.topic AND u."partition" = l."partition"
                                 AND u."offset" >= l.committed_offset) AS lag
FROM latest l LEFT JOIN ends e ON e.topic = l.topic AND e."partition" = l."partition"
"""

COMMIT_REGRESSIONS_SQL = """
WITH u AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM consumer_offsets),
p AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                             ORDER BY committed_at, committed_offset) AS previous_offset FROM u)
SELECT group_id, topic, "partition", committed_at, committed_offset, previous_offset
FROM p WHERE committed_offset < previous_offset
"""

UNREAD_MESSAGES_SQL = f"""
WITH {_LATEST_COMMITS}
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m.timestampType
FROM topic_messages m
LEFT JOIN latest l ON l.group_id = 'lake-loader' AND l.topic = m.topic AND l."partition" = m."partition"
WHERE m.topic = 'pageviews' AND (l.committed_offset IS NULL OR m."offset" >= l.committed_offset)
"""
