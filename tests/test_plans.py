"""Plan shape: decoding stays in the JVM, filters reach the scan, and no cross products appear."""

from __future__ import annotations

import pytest

from logbrook.plans import messages, offsets, pageviews, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [pageviews.topic_page_counts, pageviews.hourly_page_views, messages.decode_framed, messages.keyed_changelog,
     offsets.consumer_lag, words.top_words],
    ids=lambda q: q.__name__,
)
def test_plans_stay_in_the_jvm(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_topic_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(pageviews.topic_page_counts(spark, small_dir))
    assert "EqualTo(topic,pageviews)" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "key:" not in scan.split("ReadSchema:")[1] and "timestampType" not in scan.split("ReadSchema:")[1]


def test_schema_texts_are_attached_after_positions_are_made_distinct(spark, small_dir):
    plan = _plan(messages.resolve_schemas(spark, small_dir))
    moved = [line for line in plan.split("\n") if "Aggregate(keys=" in line or "hashpartitioning" in line]
    assert any("offset" in line for line in moved)
    assert not any("writer_schema" in line or "reader_schema" in line for line in moved if "offset" in line)
