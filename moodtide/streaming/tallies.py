"""Streaming jobs that merge each micro-batch's totals into a table instead of keeping them in the state store.

These jobs have many keys per window and accept arbitrarily late records, so their state could never be evicted. A
table partitioned by day keeps it out of memory, and each micro-batch only touches the days it has records for.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from moodtide.operators.collector import Collector
from moodtide.operators.hashtags import FrequentHashtags
from moodtide.operators.records import decode_records
from moodtide.operators.tracking import Tracker
from moodtide.operators.windows import (
    DEFAULT_WINDOWING,
    Windowing,
    merge_totals,
    sliding_window_totals,
    filter_timestamped,
    window_totals,
)
from moodtide.sources.tables import MergeFunction, DayTable
from moodtide.streaming.runner import RunConfig


def _make_totals_merger(
    keys: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> MergeFunction:
    return lambda existing_df, new_df: merge_totals(
        existing_df.unionByName(new_df), keys, extra_aggs
    )


def _merge_subject_records(
    records: DataFrame, token: str, table: DayTable, windowing: Windowing
) -> None:
    time_bounds = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    with_bounds = records.withColumns(
        {"first_at": col("timestamp"), "last_at": col("timestamp")}
    )
    table.merge(
        window_totals(with_bounds, windowing, ["subject"], time_bounds),
        token,
        _make_totals_merger(["subject", "start"], time_bounds),
    )


def tally_feed_subjects(
    feed: DataFrame,
    collector: Collector,
    table: DayTable,
    run_config: RunConfig,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> StreamingQuery:
    """Maintain per-subject window totals, with ``first_at`` and ``last_at`` timestamps, directly from the raw feed."""

    def merge_batch(batch_df: DataFrame, token: str) -> None:
        _merge_subject_records(
            collector.subject_records(batch_df), token, table, windowing
        )

    return run_config.start(
        filter_timestamped(collector.screen(feed)).select("timestamp", "body"),
        merge_batch,
    )


def aggregate_topic_subjects(
    messages: DataFrame,
    tracker: Tracker,
    table: DayTable,
    run_config: RunConfig,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> StreamingQuery:
    """Maintain per-subject window totals from the records on the topic."""

    def merge_batch(batch_df: DataFrame, token: str) -> None:
        records = decode_records(batch_df, "payload", with_text=True)
        _merge_subject_records(
            tracker.by_subject(records, "text"), token, table, windowing
        )

    return run_config.start(messages.select("payload"), merge_batch)


def tally_sliding(
    messages: DataFrame,
    table: DayTable,
    run_config: RunConfig,
    length_seconds: int = 300,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> StreamingQuery:
    """Maintain totals for sliding windows of ``length_seconds``, with a slide interval of one base window."""

    def merge_batch(batch_df: DataFrame, token: str) -> None:
        windows = window_totals(decode_records(batch_df, "payload"), windowing)
        table.merge(
            sliding_window_totals(windows, length_seconds, windowing),
            token,
            _make_totals_merger(["start"]),
        )

    return run_config.start(messages.select("payload"), merge_batch)


def tally_hashtags(
    messages: DataFrame,
    hashtag_counter: FrequentHashtags,
    table: DayTable,
    run_config: RunConfig,
) -> StreamingQuery:
    """Maintain the counts that ``hashtag_counter.report`` uses to list each day's most frequent hashtags."""

    def merge_batch(batch_df: DataFrame, token: str) -> None:
        table.merge(
            hashtag_counter.count(decode_records(batch_df, "payload", with_text=True)),
            token,
            hashtag_counter.merge,
        )

    return run_config.start(messages.select("payload"), merge_batch)
