"""Per-trigger tests for the live job: late records, output modes and the start position."""

import pytest

from moodtide.sources.tables import new_write_token
from moodtide.sources.topic import FolderTopic, Start, to_messages
from moodtide.streaming.live import LiveJob
from moodtide.streaming.runner import ZERO_TRIGGER_INTERVAL, RunConfig
from tests.helpers import at, collect_column, collect_rows

# The third trigger contains a record that is more than five minutes late.
TRIGGERS = [
    {"10:00:00": 0.5, "10:00:10": -0.5},
    {"10:05:00": 0.3, "10:05:40": 0.2},
    {"10:00:05": 0.9, "10:05:41": 0.2},
]


class RecordingSink:
    """A sink that records (window start, positive post count) pairs for each non-empty trigger."""

    def __init__(self):
        self.triggers = []

    def __call__(self, rows, token):
        if windows := [
            (f"{row['start']:%M:%S}", row["pos_tweet_count_stream"])
            for row in collect_rows(rows)
        ]:
            self.triggers.append(windows)


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    (tmp_path / "topic").mkdir()
    return FolderTopic(spark, str(tmp_path / "topic"))


def _publish_scores(topic: FolderTopic, scores: dict[str, float]) -> None:
    rows = [(at(event_time), "", score) for event_time, score in scores.items()]
    records_df = topic.spark.createDataFrame(
        rows, "timestamp TIMESTAMP, text STRING, sentiment DOUBLE"
    )
    topic.publish(to_messages(records_df.coalesce(1)), new_write_token())


def _run_triggers(start_query, topic: FolderTopic, tmp_path) -> tuple[list, int]:
    """Run all triggers and return the emitted windows and the number of windows left in the state store."""
    sink = RecordingSink()
    query = start_query(
        topic.stream(),
        sink,
        RunConfig(str(tmp_path / "checkpoint"), ZERO_TRIGGER_INTERVAL),
    )
    try:
        for scores in TRIGGERS:
            _publish_scores(topic, scores)
            query.processAllAvailable()
        return sink.triggers, query.lastProgress.stateOperators[0].numRowsTotal
    finally:
        query.stop()


def test_all_windows_are_emitted_newest_first_and_include_late_records(topic, tmp_path):
    emitted, _ = _run_triggers(LiveJob().emit_all, topic, tmp_path)
    assert emitted == [
        [("00:00", 1)],
        [("05:30", 1), ("05:00", 1), ("00:00", 1)],
        [("05:30", 2), ("05:00", 1), ("00:00", 2)],
    ]


def test_only_changed_windows_are_emitted(topic, tmp_path):
    emitted, _ = _run_triggers(LiveJob().emit_changes, topic, tmp_path)
    assert list(map(sorted, emitted)) == [
        [("00:00", 1)],
        [("05:00", 1), ("05:30", 1)],
        [("00:00", 2), ("05:30", 2)],
    ]


def test_closed_windows_are_emitted_once_and_evicted_from_state(topic, tmp_path):
    emitted, num_state_rows = _run_triggers(LiveJob().emit_closed, topic, tmp_path)
    assert sorted(window for trigger in emitted for window in trigger) == [
        ("00:00", 1),
        ("05:00", 1),
    ]
    assert num_state_rows == 1


def test_latest_start_position_skips_backlog_only_on_first_run(topic, tmp_path):
    sink = RecordingSink()
    config = RunConfig(str(tmp_path / "checkpoint"))
    for scores in TRIGGERS:
        _publish_scores(topic, scores)
        LiveJob().emit_all(
            topic.stream(Start.LATEST, config.checkpoint), sink, config
        ).awaitTermination()
    assert sink.triggers[-1] == [("05:30", 2), ("05:00", 1), ("00:00", 1)]


def test_backlog_is_skipped_without_being_read(spark, topic, tmp_path):
    backlog_df = spark.range(0, 5000, 1, 3).selectExpr(
        "timestamp_seconds(id) timestamp", "'' text", "1D sentiment"
    )
    topic.publish(to_messages(backlog_df), new_write_token())
    sink = RecordingSink()
    config = RunConfig(str(tmp_path / "checkpoint"))
    messages_df = topic.stream(Start.LATEST, config.checkpoint)
    _publish_scores(topic, TRIGGERS[1])
    query = LiveJob().emit_all(messages_df, sink, config)
    query.awaitTermination()
    assert sink.triggers == [[("05:30", 1), ("05:00", 1)]]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2


def test_offsets_stay_monotonic_after_losing_old_messages_or_saved_offset(
    topic, tmp_path
):
    max_offsets = []
    for _ in range(2):
        _publish_scores(topic, TRIGGERS[0])
        max_offsets.append(max(collect_column(topic.read(), "msg_offset")))
        if len(max_offsets) == 1:
            next((tmp_path / "topic").glob("messages-*")).rename(tmp_path / "archived")
    topic.folder.replace_text("_next-offset", "")
    _publish_scores(topic, TRIGGERS[0])
    assert max_offsets[0] < max_offsets[1] and sorted(
        collect_column(topic.read(), "msg_offset")
    )[1:] == [max_offsets[1] + i for i in range(3)]


def test_limiting_state_partitions_leaves_session_conf_unchanged(
    spark, topic, tmp_path
):
    original_conf = spark.conf.getAll
    _publish_scores(topic, TRIGGERS[0])
    sink_confs = []
    config = RunConfig(str(tmp_path / "checkpoint"), state_partitions=3)
    query = LiveJob().emit_all(
        topic.stream(),
        lambda rows, _: sink_confs.append(rows.sparkSession.conf.getAll),
        config,
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert (
        sink_confs[0]["spark.sql.shuffle.partitions"]
        == original_conf["spark.sql.shuffle.partitions"]
    )
    assert spark.conf.getAll == original_conf
