"""Streaming predictions with daily retraining: each day's models are trained on all data available before that day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, max_by, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from moodtide.functions.clock import utc_date
from moodtide.functions.expressions import constant
from moodtide.models.grouped import (
    MODEL_TYPE,
    build_class_examples,
    aggregate_moments,
    prediction,
    fit_from_moments_row,
)
from moodtide.operators.records import decode_records
from moodtide.operators.windows import (
    DEFAULT_WINDOWING,
    Windowing,
    merge_totals,
    window_totals,
)
from moodtide.sources.tables import AppendTable
from moodtide.streaming.runner import RunConfig, Sink
from moodtide.support.frames import create_small_df
from moodtide.support.settings import pin_settings, get_column_settings

_MODEL_SCHEMA = f"model_day DATE, live_records BIGINT, sentiment_class STRING, train_windows BIGINT, model {MODEL_TYPE}"


class DailyModels:
    """Count models for each UTC day, stored in a table by ``model_day``.

    A day's models are trained on the union of the history and the live records that arrived before that day,
    limited to event times before that day. They are fitted when the day's first window appears. If records that
    arrived before the day are read later, the models are retrained as a new version, identified by ``live_records``.
    The latest versions (three small rows per day) are also cached in memory.
    """

    def __init__(self, history_windows: DataFrame, table: AppendTable):
        pin_settings(table.folder, get_column_settings(history_windows))
        self._history = history_windows.withColumn("known_on", utc_date("start"))
        self._table = table
        self._newest: dict[tuple[date, str], dict] = {}
        self._live_records: dict[date, int] = {}
        if table.exists():
            latest_models = (
                table.read()
                .groupBy("model_day", "sentiment_class")
                .agg(max_by(struct("*"), "live_records"))
            )
            self._remember(
                [
                    model.asDict(recursive=True)
                    for _, _, model in latest_models.collect()
                ]
            )

    def refresh(self, live_totals: DataFrame, token: str) -> None:
        """Fit and save all missing or stale models using a single aggregation.

        ``live_totals`` holds window totals grouped by ``known_on``, the later of the event date and the arrival date.
        """
        if not (stale_days := self._stale_days(live_totals)):
            return
        training_totals = (
            self._history.unionByName(live_totals)
            .withColumn("model_day", explode(constant(list(stale_days), "ARRAY<DATE>")))
            .filter(col("known_on") < col("model_day"))
        )
        examples = build_class_examples(
            merge_totals(training_totals, ["model_day", "start"]), ["model_day"]
        )
        models = [
            {
                "model_day": moments.model_day,
                "live_records": stale_days[moments.model_day],
                "sentiment_class": moments.sentiment_class,
                "train_windows": moments.n,
                "model": fit_from_moments_row(moments),
            }
            for moments in aggregate_moments(
                examples, ["model_day", "sentiment_class"]
            ).collect()
        ]
        self._table.append(
            create_small_df(live_totals.sparkSession, models, _MODEL_SCHEMA),
            token,
            ["model_day"],
        )
        self._remember(models)
        self._live_records.update(stale_days)

    def predict(self, windows: DataFrame) -> DataFrame:
        """Return the actual and predicted count per window and class, using the latest model for the window's day."""
        models = create_small_df(
            windows.sparkSession, self._newest.values(), _MODEL_SCHEMA
        )
        examples = build_class_examples(
            windows, ["start", utc_date("start").alias("model_day")]
        )
        return examples.join(models, ["model_day", "sentiment_class"], "left").select(
            "start",
            "sentiment_class",
            col("y").alias("actual"),
            zeroifnull("train_windows").alias("train_windows"),
            prediction().alias("predicted"),
        )

    def _remember(self, models: list[dict]) -> None:
        for model in models:
            self._newest[model["model_day"], model["sentiment_class"]] = model
            self._live_records[model["model_day"]] = model["live_records"]

    def _stale_days(self, live_totals: DataFrame) -> dict[date, int]:
        """Map each day with missing or stale models to the number of live records available to train them."""
        record_counts = (
            live_totals.groupBy(utc_date("start"), "known_on")
            .agg(F.sum("records"))
            .collect()
        )
        days = {day for day, _, _ in record_counts}
        available_counts = {
            day: sum(count for _, known_on, count in record_counts if known_on < day)
            for day in days
        }
        return {
            day: count
            for day, count in available_counts.items()
            if self._live_records.get(day) != count
        }


def predict_with_daily_models(
    messages: DataFrame,
    models: DailyModels,
    sink: Sink,
    run_config: RunConfig,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> StreamingQuery:
    """Emit all live windows with predictions after every trigger. Retraining does not affect the streaming state."""
    known_on = utc_date(greatest("timestamp", "appended_at")).alias("known_on")

    def refresh_and_predict(live_totals: DataFrame, token: str) -> None:
        models.refresh(live_totals, token)
        sink(models.predict(merge_totals(live_totals, ["start"])), token)

    totals = window_totals(decode_records(messages, "payload"), windowing, [known_on])
    return run_config.start_aggregation(totals, refresh_and_predict, "complete")
