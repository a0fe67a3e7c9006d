"""Streaming jobs that monitor the topic and keep reports up to date. Each holds at most one state row per window."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sqrt,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from moodtide.functions.clock import hour_of_day, utc_date
from moodtide.functions.sentiment import explode_by_class
from moodtide.models.count_models import (
    CountModels,
    PredictionBands,
    drop_missing_features,
)
from moodtide.operators.baselines import Baseline, KeyedBaseline, detect_count_alerts
from moodtide.operators.quality import build_arrival_report
from moodtide.operators.records import decode_records
from moodtide.operators.trends import find_sentiment_reversals
from moodtide.operators.windows import (
    DEFAULT_WINDOWING,
    Windowing,
    select_metrics,
    get_latest_windows,
    totals_by,
    window_totals,
)
from moodtide.sources.tables import DayTable
from moodtide.streaming.runner import RunConfig, Sink

BOARD_WINDOWS = 20

_WINDOW_CLASS_KEYS = ("start", "sentiment_class")


def live_windows(
    messages: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Aggregate a message stream into the window totals that the jobs in this module take as input."""
    return window_totals(decode_records(messages, "payload"), windowing)


def raise_alerts(
    windows: DataFrame, baseline: Baseline, table: DayTable, run_config: RunConfig
) -> StreamingQuery:
    """Upsert an alert per window and class with an unusually high count. Counts only grow, so alerts are never retracted."""
    return run_config.start_aggregation(
        detect_count_alerts(windows, baseline),
        partial(table.upsert, keys=_WINDOW_CLASS_KEYS),
        "update",
    )


def monitor_bands(
    windows: DataFrame, bands: PredictionBands, table: DayTable, run_config: RunConfig
) -> StreamingQuery:
    """Upsert one row per window and class, with its count and the prediction band derived from the history."""
    return run_config.start_aggregation(
        bands.around(windows), partial(table.upsert, keys=_WINDOW_CLASS_KEYS), "update"
    )


def compare_by_hour(
    windows: DataFrame,
    history_windows: DataFrame,
    table: DayTable,
    run_config: RunConfig,
) -> StreamingQuery:
    """Upsert each live window with the historical means for the same hour of the day."""
    hour = hour_of_day("start")
    baseline = KeyedBaseline(history_windows.withColumn("hour", hour), "hour")
    return run_config.start_aggregation(
        baseline.compare(windows.withColumn("hour", hour)), table.upsert, "update"
    )


def monitor_sentiment_reversals(
    windows: DataFrame, sink: Sink, run_config: RunConfig
) -> StreamingQuery:
    """Emit all sentiment reversals after every trigger, since a late record can create or invalidate any of them."""
    return run_config.start_aggregation(
        windows,
        lambda batch_df, token: sink(find_sentiment_reversals(batch_df), token),
        "complete",
    )


def monitor_prediction_error(
    windows: DataFrame,
    models: CountModels,
    baseline: Baseline,
    sink: Sink,
    run_config: RunConfig,
) -> StreamingQuery:
    """Emit the daily RMSE per class of the models and the historical-mean baseline after every trigger."""
    residuals = explode_by_class(
        lambda name: {
            "model": col(name) - models[name].predict(),
            "baseline": col(name) - baseline.mean(name),
        }
    )
    rmse_aggs = [
        sqrt(avg(col(name) ** 2)).alias(f"{name}_rmse")
        for name in ("model", "baseline")
    ]

    def emit_daily_rmse(batch_df: DataFrame, token: str) -> None:
        residuals_df = drop_missing_features(batch_df).select(
            utc_date("start").alias("post_day"), residuals
        )
        sink(
            residuals_df.groupBy("post_day", "sentiment_class").agg(
                count("*").alias("windows"), *rmse_aggs
            ),
            token,
        )

    return run_config.start_aggregation(windows, emit_daily_rmse, "complete")


def monitor_topic_health(
    messages: DataFrame,
    table: DayTable,
    run_config: RunConfig,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> StreamingQuery:
    """Upsert hourly counts of late messages and of messages that the live job silently drops."""
    return run_config.start_aggregation(
        build_arrival_report(messages, windowing), table.upsert, "update"
    )


def emit_board_snapshots(
    messages: DataFrame,
    sink: Sink,
    run_config: RunConfig,
    num_windows: int = BOARD_WINDOWS,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> StreamingQuery:
    """Emit a dashboard snapshot after every trigger: the latest windows, with ``as_of`` set to the last arrival time."""
    # Messages without an event time are kept in their own group because they also advance as_of.
    totals = totals_by(
        decode_records(messages, "payload"),
        [windowing.start()],
        [F.max("appended_at").alias("as_of")],
        windowing.neutral_band,
    )

    def emit_snapshot(batch_df: DataFrame, token: str) -> None:
        as_of, windows_seen = batch_df.agg(
            unix_micros(F.max("as_of")), count("start")
        ).first()
        leading_columns = [
            timestamp_micros(lit(as_of)).alias("as_of"),
            "start",
            "rank_no",
            lit(windows_seen).cast("long").alias("windows_seen"),
        ]
        sink(
            select_metrics(
                get_latest_windows(batch_df.dropna(subset=["start"]), num_windows),
                "_stream",
                leading_columns,
            ),
            token,
        )

    return run_config.start_aggregation(totals, emit_snapshot, "complete")
