"""Queries compared with the reference SQL that states their result, on the small and odd tables."""

from __future__ import annotations

import pytest

from logbrook.plans import ingest, landed, messages, offsets, words
from logbrook.streaming import queries as streams

from sql_compare import compare

CASES = [
    (landed.page_counts, landed.PAGE_COUNTS_SQL),
    (landed.user_activity, landed.USER_ACTIVITY_SQL),
    (landed.is_even, landed.IS_EVEN_SQL),
    (landed.predicate_share, landed.PREDICATE_SHARE_SQL),
    (landed.scan_parquet, landed.SCAN_PARQUET_SQL),
    (landed.with_constant, landed.WITH_CONSTANT_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.batch_line_stats, words.BATCH_LINE_STATS_SQL),
    (streams.word_count_running, words.WORD_COUNTS_SQL),
    (streams.word_count_per_batch, words.WORD_COUNTS_PER_BATCH_SQL),
    (messages.key_skew_report, messages.KEY_SKEW_SQL),
    (messages.split_frame, messages.SPLIT_FRAME_SQL),
    (messages.latest_schemas, messages.LATEST_SCHEMAS_SQL),
    (messages.schema_version_mix, messages.SCHEMA_VERSION_MIX_SQL),
    (messages.compact_log, messages.COMPACTED_STATE_SQL),
    (streams.stream_keyed_state, messages.COMPACTED_STATE_SQL),
    (messages.keyed_state_as_of, messages.STATE_AS_OF_SQL),
    (messages.page_registry_snapshot, messages.PAGE_REGISTRY_SQL),
    (messages.keyed_changelog, messages.CHANGELOG_SQL),
    (messages.dedupe_messages, messages.DEDUPED_MESSAGES_SQL),
    (streams.stream_dedupe_messages, messages.DEDUPED_MESSAGES_SQL),
    (messages.partition_stats, messages.PARTITION_STATS_SQL),
    (messages.late_messages, messages.LATE_MESSAGES_SQL),
    (messages.topic_throughput, messages.TOPIC_THROUGHPUT_SQL),
    (messages.inspect_messages, messages.INSPECT_MESSAGES_SQL),
    (messages.to_keyed_messages, messages.KEYED_MESSAGES_SQL),
    (messages.keyed_lines_compacted, messages.KEYED_LINES_STATE_SQL),
    (ingest.ingest_batch_archive, ingest.ARCHIVED_PAGEVIEWS_SQL),
    (ingest.ingest_batch_all_topics, ingest.ARCHIVED_TOPICS_SQL),
    (offsets.consumer_lag, offsets.CONSUMER_LAG_SQL),
    (offsets.commit_regressions, offsets.COMMIT_REGRESSIONS_SQL),
    (offsets.read_since_committed, offsets.UNREAD_MESSAGES_SQL),
    (landed.landing_backlog, landed.LANDING_BACKLOG_SQL),
    (messages.compaction_savings, messages.COMPACTION_SAVINGS_SQL),
    (messages.schema_rollout_lag, messages.SCHEMA_ROLLOUT_SQL),
    (landed.user_visits, landed.USER_VISITS_SQL),
    (landed.visit_funnels, landed.VISIT_FUNNELS_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    ok, message = compare(query(spark, data_dir), sql, data_dir)
    assert ok, message
