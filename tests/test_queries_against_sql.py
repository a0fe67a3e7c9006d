"""Compare every query that has an exact result with an independent SQL reference implementation."""

import pytest

from moodtide.plans import (
    archive,
    archive_sql,
    feed,
    feed_sql,
    history,
    history_sql,
    live,
    live_sql,
)
from tests.helpers import assert_same_rows, collect_rows, run_sql

REFERENCE_SQL = {
    feed.filter_original_statuses: feed_sql.ORIGINAL_STATUSES,
    feed.match_tracked_subjects: feed_sql.STATUS_SUBJECTS,
    feed.clean_status_text: feed_sql.CLEAN_TEXTS,
    feed.score_status_sentiment: feed_sql.LEXICON_SCORES,
    feed.score_with_rules: feed_sql.RULE_SCORES,
    feed.scoring_rule_effect: feed_sql.RULE_EFFECT,
    feed.collect_history_files: feed_sql.COLLECTED_RECORDS,
    feed.collect_topic_messages: feed_sql.PUBLISHED_MESSAGES,
    feed.collect_without_redeliveries: feed_sql.UNIQUE_STATUSES,
    feed.feed_to_live_windows: feed_sql.FEED_WINDOWS,
    feed.live_subject_windows: feed_sql.SUBJECT_WINDOWS,
    feed.live_subject_bursts: feed_sql.SUBJECT_BURSTS,
    feed.collector_funnel: feed_sql.FUNNEL,
    feed.track_phrase_yield: feed_sql.PHRASE_YIELD,
    feed.repost_filter_effect: feed_sql.REPOST_EFFECT,
    feed.author_balanced_sentiment: feed_sql.AUTHOR_BALANCE,
    history.history_window_metrics: history_sql.WINDOW_METRICS,
    history.history_count_summary: history_sql.COUNT_SUMMARY,
    history.clipped_baseline: history_sql.CLIPPED_BASELINE,
    history.window_feature_correlations: history_sql.FEATURE_CORRELATIONS,
    history.sentiment_distribution_drift: history_sql.DISTRIBUTION_DRIFT,
    history.history_quality_report: history_sql.FILE_QUALITY,
    history.collection_outages: history_sql.OUTAGES,
    history.load_history_table: history_sql.LOADED_LINES,
    history.refresh_window_table: history_sql.WINDOW_TABLE,
    history.merge_history_and_live: history_sql.SERVED_WINDOWS,
    live.live_window_metrics: live_sql.WINDOW_METRICS,
    live.live_compare_baseline: live_sql.BASELINE_COMPARISON,
    live.live_from_latest: live_sql.WINDOWS_AFTER_BACKLOG,
    live.live_restart_recovery: live_sql.WINDOWS_BY_RUN,
    live.live_window_upserts: live_sql.UPSERTED_WINDOWS,
    live.live_board_snapshots: live_sql.BOARD_SNAPSHOTS,
    live.live_sliding_windows: live_sql.SLIDING_WINDOWS,
    live.live_mood_turns: live_sql.SENTIMENT_REVERSALS,
    live.live_count_alerts: live_sql.COUNT_ALERTS,
    live.live_compare_same_hour: live_sql.SAME_HOUR_COMPARISON,
    live.live_subject_compare: live_sql.SUBJECT_COMPARISON,
    live.live_topic_health: live_sql.TOPIC_HEALTH,
    live.archive_topic_messages: live_sql.ARCHIVED_MESSAGES,
    live.lateness_sweep: live_sql.LATENESS_SWEEP,
    live.topic_partition_audit: live_sql.PARTITION_AUDIT,
    archive.newest_windows: archive_sql.NEWEST_WINDOWS,
    archive.rollup_window_metrics: archive_sql.ROLLUPS,
    archive.trailing_baseline_compare: archive_sql.TRAILING_COMPARISON,
    archive.smoothed_baseline: archive_sql.SMOOTHED_LEVELS,
    archive.gap_filled_windows: archive_sql.FILLED_WINDOWS,
    archive.negative_surge_episodes: archive_sql.NEGATIVE_SURGES,
    archive.threshold_sweep: archive_sql.THRESHOLD_SWEEP,
    archive.window_extreme_posts: archive_sql.EXTREME_POSTS,
    archive.subject_daily_sentiment: archive_sql.DAILY_SUBJECTS,
    archive.pasted_text_effect: archive_sql.DUPLICATE_TEXT_EFFECT,
    archive.daily_driver_tokens: archive_sql.STRONGEST_TOKENS,
    archive.hourly_rising_tokens: archive_sql.RISING_TOKENS,
    archive.lexicon_gap_candidates: archive_sql.LEXICON_GAPS,
    archive.propagate_hashtag_sentiment: archive_sql.HASHTAG_SENTIMENT,
    archive.rescore_archive: archive_sql.RESCORED_POSTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    assert expected, "the dataset should exercise the query"
    assert_same_rows(collect_rows(query(spark, data_dir)), expected)
