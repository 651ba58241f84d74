"""Positions in a topic: where a reader starts in each partition.

A topic has few partitions, so its starts are collected and become a literal
filter, which Spark pushes into the scan, or the Kafka source's starting offsets.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def next_offsets(landed: DataFrame, partition: str = "partition", offset: str = "offset") -> dict[int, int]:
    """For each partition of ``landed`` the offset after the greatest one there."""
    ends = landed.groupBy(partition).agg(F.max(offset))
    return {p: end + 1 for p, end in ends.collect() if p is not None and end is not None}


def from_offsets(starts: dict[int, int], partition: str = "partition", offset: str = "offset") -> Column:
    """True from each partition's start on, and for all of a partition without one."""
    if not starts:
        return F.lit(True)
    wanted = ~F.col(partition).isin(sorted(starts))
    for p, start in sorted(starts.items()):
        wanted |= (F.col(partition) == p) & (F.col(offset) >= start)
    return wanted


def before_offsets(ends: dict[int, int], partition: str = "partition", offset: str = "offset") -> Column:
    """True before each partition's end; false for a partition without one."""
    wanted = F.lit(False)
    for p, end in sorted(ends.items()):
        wanted |= (F.col(partition) == p) & (F.col(offset) < end)
    return wanted


def kafka_starting_offsets(topic: str, starts: dict[int, int], partitions: int) -> str:
    """The same starts as the Kafka source's ``startingOffsets``; -2 is a partition's earliest message."""
    return json.dumps({topic: {str(p): starts.get(p, -2) for p in range(partitions)}})
