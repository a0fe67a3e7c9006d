"""Test that every streaming job recovers from a crash without data loss or duplicates.

The crash is injected at the worst point: after a micro-batch is written to the sink but before Spark commits it.
"""

from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from moodtide.operators.records import decode_records
from moodtide.operators.statuses import STATUS_SCHEMA
from moodtide.operators.windows import select_metrics
from moodtide.plans import feed_sql, live, live_sql, shared_sql
from moodtide.plans.workspace import Workspace
from moodtide.sources.history import HistoryFolder
from moodtide.sources.record_table import RecordTable
from moodtide.sources.tables import AppendTable, DayTable, HourTable, SnapshotTable
from moodtide.sources.topic import MESSAGE_SCHEMA, FolderTopic
from moodtide.streaming import collectors, tallies
from moodtide.streaming.live import LiveJob
from moodtide.streaming.replay import replay_files, replay_in_order
from moodtide.streaming.resends import drop_resends
from moodtide.streaming.retraining import DailyModels, predict_with_daily_models
from moodtide.streaming.runner import RunConfig
from tests.helpers import assert_same_rows, collect_rows, run_sql


@dataclass(frozen=True)
class CrashingRun(RunConfig):
    """A run config that fails the query right after the sink writes the second micro-batch."""

    def _start(self, stream, sink, mode):
        def write_then_crash(batch_df, token):
            sink(batch_df, token)
            if token.endswith("-00000001"):
                raise ConnectionError("crash for the test")

        return super()._start(stream, write_then_crash, mode)


@pytest.fixture
def work(spark, awkward_dir) -> Workspace:
    return Workspace(spark, awkward_dir)


@pytest.fixture(scope="module")
def feed(spark, awkward_dir):
    with replay_files(
        spark, f"{awkward_dir}/statuses.parquet", STATUS_SCHEMA, triggers=3
    ) as stream:
        yield stream


@pytest.fixture(scope="module")
def messages(spark, awkward_dir):
    with replay_files(
        spark, f"{awkward_dir}/topic_messages.parquet", MESSAGE_SCHEMA, triggers=3
    ) as stream:
        yield stream


def _crash_and_resume(work: Workspace, output_cls, start_query):
    """Run ``start_query(output, config)`` until it crashes, resume with new objects on the same paths, and return the output."""
    with pytest.raises(StreamingQueryException, match="crash for the test"):
        start_query(
            output_cls(work.spark, work.place("output")),
            CrashingRun(work.run().checkpoint),
        ).awaitTermination()
    output = output_cls(work.spark, work.place("output"))
    start_query(output, work.run()).awaitTermination()
    return output


def test_history_collector_recovers_and_preserves_existing_records(work, feed):
    HistoryFolder(work.spark, work.place("output")).folder.write_text(
        "older.json", '\n{"text": "older"}'
    )
    history = _crash_and_resume(
        work,
        HistoryFolder,
        lambda folder, config: collectors.collect_history(
            feed, work.collector, folder, config
        ),
    )
    records_df = (
        history.records(with_text=True)
        .filter("raw_line != ''")
        .select("timestamp", "text", "sentiment")
    )
    existing_record = {"timestamp": None, "text": "older", "sentiment": None}
    assert_same_rows(
        collect_rows(records_df),
        [existing_record, *run_sql(feed_sql.COLLECTED_RECORDS, work.path)],
    )


def test_live_collector_recovers(work, feed):
    topic = _crash_and_resume(
        work,
        FolderTopic,
        lambda topic, config: collectors.collect_to_topic(
            feed, work.collector, topic, config
        ),
    )
    records_df = decode_records(topic.read(), "payload", with_text=True).select(
        "timestamp", "text", "sentiment"
    )
    assert_same_rows(
        collect_rows(records_df), run_sql(feed_sql.COLLECTED_RECORDS, work.path)
    )
    assert (
        topic.read().select("partition_id", "msg_offset").distinct().count()
        == records_df.count()
    )


def test_deduplicating_collector_recovers(work, feed):
    table = _crash_and_resume(
        work,
        HourTable,
        lambda table, config: collectors.collect_unique(
            feed, work.collector, table, config
        ),
    )
    collectors.collect_unique(
        work.feed(), work.collector, table, work.run("everything again")
    ).awaitTermination()
    assert_same_rows(
        collect_rows(table.read().drop("hour")),
        run_sql(feed_sql.UNIQUE_STATUSES, work.path),
    )


def test_topic_archive_recovers(work, messages):
    table = _crash_and_resume(
        work,
        RecordTable,
        lambda table, config: collectors.archive_topic(messages, table, config),
    )
    outcomes_df = table.outcomes(["partition_id", "msg_offset"], accepted="stored")
    assert_same_rows(
        collect_rows(outcomes_df), run_sql(live_sql.ARCHIVED_MESSAGES, work.path)
    )
    assert b"\xff\xfe\x00" in [
        row["payload"] for row in collect_rows(table.quarantine())
    ]


def test_message_deduplication_recovers(work, messages):
    def start_query(target, config):
        state_table = SnapshotTable(work.spark, work.place("memory"))
        return drop_resends(messages, target, state_table, config, memory_seconds=10**9)

    deduplicated_df = (
        _crash_and_resume(work, FolderTopic, start_query).read().select("payload")
    )
    expected_sql = (
        f"SELECT DISTINCT payload FROM {shared_sql.TOPIC} WHERE problem IS NULL"
    )
    assert_same_rows(collect_rows(deduplicated_df), run_sql(expected_sql, work.path))


def test_live_job_with_all_windows_recovers(work, messages):
    table = _crash_and_resume(
        work,
        SnapshotTable,
        lambda table, config: LiveJob().emit_all(messages, table.replace, config),
    )
    assert_same_rows(
        collect_rows(table.read()), run_sql(live_sql.WINDOW_METRICS, work.path)
    )


def test_live_job_with_upserts_recovers(work, messages):
    table = _crash_and_resume(
        work,
        DayTable,
        lambda table, config: LiveJob().emit_changes(messages, table.upsert, config),
    )
    assert_same_rows(
        collect_rows(table.read()), run_sql(live_sql.UPSERTED_WINDOWS, work.path)
    )


def test_live_job_with_closed_windows_recovers(work):
    table = AppendTable(work.spark, work.place("closed"))
    config = work.steady_run()
    with replay_in_order(work.topic().read()) as topic:
        with pytest.raises(StreamingQueryException, match="crash for the test"):
            topic.play(
                LiveJob().emit_closed(
                    topic.stream, table.append, CrashingRun(**vars(config))
                )
            )
        topic.play(LiveJob().emit_closed(topic.stream, table.append, config))
    assert_same_rows(
        collect_rows(table.read()),
        collect_rows(live.live_closed_windows(work.spark, work.path)),
    )


def test_sliding_window_aggregation_recovers(work, messages):
    table = _crash_and_resume(
        work,
        DayTable,
        lambda table, config: tallies.tally_sliding(messages, table, config),
    )
    assert_same_rows(
        collect_rows(select_metrics(table.read(), "_stream")),
        run_sql(live_sql.SLIDING_WINDOWS, work.path),
    )


def test_daily_retraining_recovers_with_out_of_order_messages(work, messages):
    history_df = work.history_windows()

    def start_query(table, config):
        models = DailyModels(history_df, AppendTable(work.spark, work.place("models")))
        return predict_with_daily_models(messages, models, table.replace, config)

    table = _crash_and_resume(work, SnapshotTable, start_query)
    assert_same_rows(
        collect_rows(table.read()),
        collect_rows(live.live_model_refresh(work.spark, work.path)),
    )
