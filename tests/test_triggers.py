"""Tests that streaming results are independent of trigger boundaries and output tables are correct between triggers."""

from contextlib import ExitStack
from datetime import timedelta

import pytest

from moodtide.operators.baselines import Baseline
from moodtide.operators.statuses import STATUS_SCHEMA
from moodtide.operators.tracking import Tracker
from moodtide.operators.trends import bursts
from moodtide.plans import feed, live, shared_sql
from moodtide.plans.workspace import Workspace
from moodtide.sources.tables import DayTable, SnapshotTable
from moodtide.sources.topic import MESSAGE_SCHEMA, FolderTopic
from moodtide.sources.words import phrases_from_list
from moodtide.streaming import monitors, tallies
from moodtide.streaming.replay import replay, replay_files
from moodtide.streaming.resends import drop_resends
from tests import test_estimates
from tests.helpers import (
    assert_same_rows,
    at,
    collect_column,
    collect_rows,
    make_record_line,
    run_sql,
)
from tests.test_queries_against_sql import REFERENCE_SQL


@pytest.fixture(scope="module")
def split_streams(spark, awkward_dir):
    tables = {
        "feed": ("statuses", STATUS_SCHEMA),
        "message_stream": ("topic_messages", MESSAGE_SCHEMA),
    }
    with ExitStack() as stack:
        yield {
            method: stack.enter_context(
                replay_files(
                    spark, f"{awkward_dir}/{table}.parquet", schema, triggers=3
                )
            )
            for method, (table, schema) in tables.items()
        }


@pytest.fixture
def three_triggers(split_streams, monkeypatch):
    """Patch ``Workspace`` so that named queries receive their input unordered, across three triggers."""
    for method, stream in split_streams.items():
        monkeypatch.setattr(Workspace, method, lambda _, stream=stream: stream)


@pytest.fixture
def work(spark, awkward_dir) -> Workspace:
    return Workspace(spark, awkward_dir)


@pytest.mark.parametrize(
    "query",
    [
        feed.live_subject_windows,
        feed.live_subject_bursts,
        live.live_subject_compare,
        live.live_mood_turns,
        live.live_count_alerts,
        live.live_compare_same_hour,
        live.live_topic_health,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_across_triggers(
    spark, awkward_dir, three_triggers, query
):
    assert_same_rows(
        collect_rows(query(spark, awkward_dir)),
        run_sql(REFERENCE_SQL[query], awkward_dir),
    )


def test_frequent_hashtag_bounds_hold_across_triggers(
    spark, awkward_dir, three_triggers
):
    test_estimates.test_frequent_hashtags_are_all_found(spark, awkward_dir)


@pytest.mark.parametrize(
    "query",
    [live.live_prediction_error, live.live_prediction_bands],
    ids=["errors", "bands"],
)
def test_multi_trigger_predictions_match_single_trigger(
    spark, awkward_dir, request, query
):
    single_trigger_rows = collect_rows(query(spark, awkward_dir))
    request.getfixturevalue("three_triggers")
    assert_same_rows(collect_rows(query(spark, awkward_dir)), single_trigger_rows)


def _observe_after_each_trigger(
    work: Workspace, batches: list[list[tuple]], start_query, observe
) -> list:
    """Replay one batch per trigger and return the result of ``observe`` after each. Batches are seven minutes apart."""
    rows = [
        (
            batch_id,
            0,
            at("12:00") + timedelta(minutes=7 * batch_id),
            None,
            make_record_line(at(time), score, "zorvik").encode(),
        )
        for batch_id, records in enumerate(batches)
        for time, score in records
    ]
    messages = work.spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1)
    observations = []
    with replay(messages, messages.partition_id) as topic:
        query = start_query(topic.stream, work.steady_run())
        try:
            for batch_id in range(len(batches)):
                topic.release(batch_id)
                query.processAllAvailable()
                observations.append(observe())
        finally:
            query.stop()
    return observations


def test_late_record_retracts_sentiment_reversal(work):
    table = SnapshotTable(work.spark, work.place("turns"))
    assert _observe_after_each_trigger(
        work,
        [[("10:00", 0.5)] * 3, [("10:01", -0.5)] * 3, [("10:01", 0.5)]],
        lambda messages, run: monitors.monitor_sentiment_reversals(
            monitors.live_windows(messages), table.replace, run
        ),
        lambda: collect_column(table.read(), "mood"),
    ) == [[], ["neg"], []]


def test_late_record_merges_two_bursts(work):
    table = DayTable(work.spark, work.place("subjects"))
    tracker = Tracker(phrases_from_list(work.spark, ["zorvik"]))
    assert _observe_after_each_trigger(
        work,
        [[("10:00:00", 0.5), ("10:00:50", 0.5)] * 5, [("10:00:25", 0.5)]],
        lambda messages, run: tallies.aggregate_topic_subjects(
            messages, tracker, table, run
        ),
        lambda: collect_column(bursts(table.read()), "posts"),
    ) == [[5, 5], [11]]


def test_late_record_updates_alert(work):
    table = DayTable(work.spark, work.place("alerts"))
    ones = {"pos": 1.0, "neutral": 1.0, "neg": 1.0}
    assert _observe_after_each_trigger(
        work,
        [[("10:00", 0.5)] * 4, [("10:00", 0.5), ("11:00", 0.5)], [("10:00", 0.5)]],
        lambda messages, run: monitors.raise_alerts(
            monitors.live_windows(messages), Baseline(ones, ones), table, run
        ),
        lambda: collect_column(table.read(), "live_count"),
    ) == [[], [5], [6]]


def test_deduplication_state_expires_after_ten_minutes(work):
    target = FolderTopic(work.spark, work.place("target"))
    state_table = SnapshotTable(work.spark, work.place("memory"))
    first, second, third = (("10:00", score) for score in (0.1, 0.2, 0.3))
    assert _observe_after_each_trigger(
        work,
        [[first, first], [first, second], [third], [first]],
        lambda messages, run: drop_resends(messages, target, state_table, run),
        lambda: (target.read().count(), state_table.read().count()),
    ) == [(1, 1), (2, 2), (3, 2), (4, 2)]


def test_duplicates_are_emitted_only_outside_deduplication_window(spark, data_dir):
    sql = f"""
        SELECT payload, 1 + count(*) FILTER (appended_at > earliest + INTERVAL 600 SECONDS) AS times_passed,
            ts AS "timestamp", text, sentiment
        FROM (SELECT *, min(appended_at) OVER (PARTITION BY payload) AS earliest FROM {shared_sql.TOPIC})
        WHERE problem IS NULL GROUP BY ALL"""
    upper_bounds = {row["payload"]: row for row in run_sql(sql, data_dir)}
    rows = collect_rows(live.live_drop_resent_records(spark, data_dir))
    assert all(
        1 <= row.pop("times_passed") <= upper_bounds[row["payload"]].pop("times_passed")
        for row in rows
    )
    assert_same_rows(rows, list(upper_bounds.values()))
