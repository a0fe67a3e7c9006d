"""Streaming window metrics for the topic, optionally compared with historical means and model predictions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from moodtide.batch.offline import analyze_history
from moodtide.functions.sentiment import SENTIMENT_CLASSES, count_column_name
from moodtide.models.count_models import FEATURES, CountModels, fit_linear
from moodtide.operators.baselines import Baseline, mean_comparison_columns
from moodtide.operators.records import decode_records
from moodtide.operators.windows import (
    DEFAULT_WINDOWING,
    STATISTICS,
    Keys,
    Windowing,
    watermarked_window_totals,
    window_totals,
)
from moodtide.sources.history import History
from moodtide.streaming.runner import RunConfig, Sink


@dataclass(frozen=True)
class LiveJob:
    """Streaming job that emits window metrics. ``models`` and ``baseline`` are optional and independent."""

    models: CountModels | None = None
    baseline: Baseline | None = None
    windowing: Windowing = DEFAULT_WINDOWING

    def emit_all(
        self, messages: DataFrame, sink: Sink, run_config: RunConfig
    ) -> StreamingQuery:
        """Emit all windows after every trigger, newest first. Late records are never dropped.

        The state holds one row per window, so it grows with the time range rather than the number of posts.
        The result is small enough to sort in a single partition without a shuffle.
        """

        def emit_sorted(batch_df: DataFrame, token: str) -> None:
            sink(batch_df.coalesce(1).sortWithinPartitions(desc("start")), token)

        return run_config.start_aggregation(
            self.view(self._totals(messages)), emit_sorted, "complete"
        )

    def emit_changes(
        self, messages: DataFrame, sink: Sink, run_config: RunConfig
    ) -> StreamingQuery:
        """Emit the windows updated by each trigger, with their record count and latest arrival time."""
        totals = self._totals(messages, F.max("appended_at").alias("last_appended_at"))
        return run_config.start_aggregation(
            self.view(totals, ["start", "records", "last_appended_at"]), sink, "update"
        )

    def emit_closed(
        self, messages: DataFrame, sink: Sink, run_config: RunConfig
    ) -> StreamingQuery:
        """Emit each window once, after the watermark passes it, and evict it to keep the state bounded."""
        totals = watermarked_window_totals(
            decode_records(messages, "payload"), self.windowing
        )
        return run_config.start_aggregation(self.view(totals), sink, "append")

    def view(self, totals: DataFrame, leading_columns: Keys = ("start",)) -> DataFrame:
        """Select the output columns from streaming or batch window totals."""
        statistics = FEATURES if self.models and not self.baseline else STATISTICS
        return totals.select(
            *leading_columns,
            *statistics,
            *(column for name in SENTIMENT_CLASSES for column in self._columns(name))
        )

    def _totals(self, messages: DataFrame, *extra_aggs: Column) -> DataFrame:
        return window_totals(
            decode_records(messages, "payload"), self.windowing, extras=extra_aggs
        )

    def _columns(self, class_name: str) -> list[Column]:
        count = col(class_name).alias(count_column_name(class_name, "_stream"))
        columns = (
            mean_comparison_columns(class_name, self.baseline.mean(class_name))
            if self.baseline
            else [count]
        )
        if self.models:
            columns.append(
                self.models[class_name]
                .predict()
                .alias(count_column_name(class_name, "_pred"))
            )
        return columns


def compare_with_history(
    history: History,
    messages: DataFrame,
    sink: Sink,
    run_config: RunConfig,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> StreamingQuery:
    """Run the main job: fit models and baseline means on the history, then compare every live window with both."""
    history_windows = analyze_history(history, windowing)
    return LiveJob(
        fit_linear(history_windows), Baseline.of(history_windows), windowing
    ).emit_all(messages, sink, run_config)
