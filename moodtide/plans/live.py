"""Queries on the live topic. Streaming queries run until the topic is fully consumed, then return their result."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from moodtide.functions.clock import SECONDS_PER_DAY, utc_date
from moodtide.models.count_models import PredictionBands, fit_linear
from moodtide.operators.audience import compute_subject_baseline
from moodtide.operators.baselines import Baseline
from moodtide.operators.hashtags import FrequentHashtags
from moodtide.operators.quality import audit_partitions, sweep_lateness
from moodtide.operators.records import decode_records
from moodtide.operators.windows import select_metrics, window_totals
from moodtide.plans.workspace import Workspace
from moodtide.sources.record_table import RecordTable
from moodtide.sources.tables import AppendTable, DayTable, SnapshotTable
from moodtide.sources.topic import MESSAGE_SCHEMA, FolderTopic, Start
from moodtide.streaming import monitors, tallies
from moodtide.streaming.collectors import archive_topic
from moodtide.streaming.live import LiveJob, compare_with_history
from moodtide.streaming.replay import replay, replay_files, replay_in_order
from moodtide.streaming.resends import drop_resends
from moodtide.streaming.retraining import DailyModels, predict_with_daily_models


def _stream_live_windows(ws: Workspace) -> DataFrame:
    return monitors.live_windows(ws.message_stream())


def _build_baseline(ws: Workspace) -> Baseline:
    return Baseline.of(window_totals(ws.history().records()))


def live_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: compare each live window with the historical mean counts and model predictions."""
    ws = Workspace(spark, data_dir)
    table = SnapshotTable(spark, ws.place("board"))
    with ws.history_folder() as history:
        compare_with_history(
            history, ws.message_stream(), table.replace, ws.run()
        ).awaitTermination()
    return table.read()


def live_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job without models or a baseline, returning sentiment statistics and class counts per window."""
    ws = Workspace(spark, data_dir)
    return ws.final_board(LiveJob(), ws.message_stream())


def live_predict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job with models only, returning actual and predicted class counts per window."""
    ws = Workspace(spark, data_dir)
    return ws.final_board(
        LiveJob(models=fit_linear(ws.history_windows())), ws.message_stream()
    )


def live_compare_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job with the baseline only, comparing each window's class counts with the historical means."""
    ws = Workspace(spark, data_dir)
    return ws.final_board(LiveJob(baseline=_build_baseline(ws)), ws.message_stream())


def live_from_latest(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = datetime(2024, 3, 9, 0, 0, 15, tzinfo=UTC),
) -> DataFrame:
    """Run the live job from the topic's latest offsets as of ``started_at``, skipping the backlog."""
    ws = Workspace(spark, data_dir)
    return ws.final_board(
        LiveJob(), ws.topic().stream(Start.LATEST, ws.run().checkpoint, started_at)
    )


def live_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2024, 3, 10, 0, 0, 15, tzinfo=UTC),
) -> DataFrame:
    """Stop the live job at ``stopped_at`` and resume from its checkpoint; return all windows after each run."""
    ws = Workspace(spark, data_dir)
    snapshots = []
    with replay(
        ws.messages(), when(col("appended_at") < stopped_at, 1).otherwise(2)
    ) as topic:
        for run_no in (1, 2):
            topic.release(run_no)
            snapshots.append(
                ws.final_board(LiveJob(), topic.stream).select(
                    lit(run_no).alias("run_no"), "*"
                )
            )
    return snapshots[0].union(snapshots[1])


def live_closed_windows(
    spark: SparkSession, data_dir: str, trigger_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Append each live window once, when it closes, replaying ``trigger_seconds`` of the topic per trigger."""
    ws = Workspace(spark, data_dir)
    table = AppendTable(spark, ws.place("closed"))
    with replay_in_order(ws.messages(), trigger_seconds) as topic:
        topic.play(LiveJob().emit_closed(topic.stream, table.append, ws.steady_run()))
    return table.read()


def live_window_upserts(
    spark: SparkSession, data_dir: str, triggers: int = 3
) -> DataFrame:
    """Maintain a live window table over multiple triggers, each upserting only the changed windows."""
    ws = Workspace(spark, data_dir)
    table = DayTable(spark, ws.place("windows"))
    with replay_files(
        spark, ws.table_path("topic_messages"), MESSAGE_SCHEMA, triggers
    ) as messages:
        LiveJob().emit_changes(messages, table.upsert, ws.run()).awaitTermination()
    return table.read()


def live_board_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the latest windows on the live dashboard as of the end of each arrival day."""
    ws = Workspace(spark, data_dir)
    table = AppendTable(spark, ws.place("displays"))
    with replay_in_order(ws.messages()) as topic:
        topic.play(
            monitors.emit_board_snapshots(topic.stream, table.append, ws.steady_run())
        )
    return (
        table.read().select(utc_date("as_of").alias("arrival_day"), "*").drop("as_of")
    )


def live_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed live metrics over five-minute windows that slide every 30 seconds."""
    ws = Workspace(spark, data_dir)
    table = DayTable(spark, ws.place("sliding"))
    tallies.tally_sliding(ws.message_stream(), table, ws.run()).awaitTermination()
    return select_metrics(table.read(), "_stream")


def live_mood_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect live sentiment reversals from mostly positive to mostly negative, or vice versa."""
    ws = Workspace(spark, data_dir)
    table = SnapshotTable(spark, ws.place("turns"))
    monitors.monitor_sentiment_reversals(
        _stream_live_windows(ws), table.replace, ws.run()
    ).awaitTermination()
    return table.read()


def live_count_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live windows where a class count is more than three standard deviations above the historical mean."""
    ws = Workspace(spark, data_dir)
    table = DayTable(spark, ws.place("alerts"))
    monitors.raise_alerts(
        _stream_live_windows(ws), _build_baseline(ws), table, ws.run()
    ).awaitTermination()
    return table.read()


def live_compare_same_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each live window with the historical means for its hour of day, to control for daily seasonality."""
    ws = Workspace(spark, data_dir)
    table = DayTable(spark, ws.place("comparison"))
    history_windows = window_totals(ws.history().records())
    monitors.compare_by_hour(
        _stream_live_windows(ws), history_windows, table, ws.run()
    ).awaitTermination()
    return table.read()


def live_subject_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subject's live windows with that subject's historical means."""
    ws = Workspace(spark, data_dir)
    tracker = ws.tracker
    table = DayTable(spark, ws.place("subject_windows"))
    baseline = compute_subject_baseline(ws.history().records(with_text=True), tracker)
    tallies.aggregate_topic_subjects(
        ws.message_stream(), tracker, table, ws.run()
    ).awaitTermination()
    return baseline.compare(table.read(), ["subject", "start"])


def live_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's most frequent hashtags per day, as candidates for new tracked phrases."""
    ws = Workspace(spark, data_dir)
    hashtag_counter = FrequentHashtags()
    table = DayTable(spark, ws.place("hashtags"))
    tallies.tally_hashtags(
        ws.message_stream(), hashtag_counter, table, ws.run()
    ).awaitTermination()
    return hashtag_counter.report(table.read())


def live_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily prediction error on live counts of the models and the mean baseline, both fit on history."""
    ws = Workspace(spark, data_dir)
    history_windows = ws.history_windows()
    table = SnapshotTable(spark, ws.place("errors"))
    monitors.monitor_prediction_error(
        _stream_live_windows(ws),
        fit_linear(history_windows),
        Baseline.of(history_windows),
        table.replace,
        ws.run(),
    ).awaitTermination()
    return table.read()


def live_prediction_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live counts with prediction intervals from historical residuals, flagging windows outside them."""
    ws = Workspace(spark, data_dir)
    bands = PredictionBands.fit(ws.history_windows())
    table = DayTable(spark, ws.place("bands"))
    monitors.monitor_bands(
        _stream_live_windows(ws), bands, table, ws.run()
    ).awaitTermination()
    return table.read()


def live_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live counts with predictions from models retrained daily on all data received so far."""
    ws = Workspace(spark, data_dir)
    models = DailyModels(ws.history_windows(), AppendTable(spark, ws.place("models")))
    table = SnapshotTable(spark, ws.place("predictions"))
    with replay_in_order(ws.messages()) as topic:
        topic.play(
            predict_with_daily_models(
                topic.stream, models, table.replace, ws.steady_run()
            )
        )
    return table.read()


def live_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late messages per arrival hour, to detect an unhealthy collector early."""
    ws = Workspace(spark, data_dir)
    table = DayTable(spark, ws.place("health"))
    monitors.monitor_topic_health(
        ws.message_stream(), table, ws.run()
    ).awaitTermination()
    return table.read()


def live_drop_resent_records(
    spark: SparkSession, data_dir: str, trigger_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Deduplicate resent records into a second topic and count how many times each payload was forwarded."""
    ws = Workspace(spark, data_dir)
    target_topic = FolderTopic(spark, ws.place("passed"))
    state_table = SnapshotTable(spark, ws.place("memory"))
    with replay_in_order(ws.messages(), trigger_seconds) as topic:
        topic.play(
            drop_resends(topic.stream, target_topic, state_table, ws.steady_run())
        )
    counts = (
        target_topic.read().groupBy("payload").agg(count("*").alias("times_passed"))
    )
    return decode_records(counts, "payload", with_text=True).select(
        *counts.columns, "timestamp", "text", "sentiment"
    )


def archive_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into a persistent table and quarantine undecodable messages; return rows from both."""
    ws = Workspace(spark, data_dir)
    table = RecordTable(spark, ws.place("archive"))
    archive_topic(ws.message_stream(), table, ws.run()).awaitTermination()
    return table.outcomes(["partition_id", "msg_offset"], accepted="stored")


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that could be dropped and the windows affected at each allowed-lateness threshold."""
    return sweep_lateness(Workspace(spark, data_dir).messages())


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, invalid messages, resent records and delay for each topic partition."""
    return audit_partitions(Workspace(spark, data_dir).messages())
