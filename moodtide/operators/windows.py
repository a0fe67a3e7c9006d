"""Aggregate sentiment by event-time window, using the same logic for batch and streaming.

Jobs represent windows as *totals*: ``start``, ``records``, the min, sum, mean and max sentiment,
and the counts ``pos``, ``neutral`` and ``neg``. Totals are mergeable, so even high-volume windows are partially
aggregated before the shuffle, and rollups to longer periods never rescan the records.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
)

from moodtide.functions.clock import floor_time, shift
from moodtide.functions.sentiment import (
    SENTIMENT_CLASSES,
    NEUTRAL_BAND,
    class_predicates,
    count_column_name,
)
from moodtide.support.settings import Settings, alias_with_settings

STATISTICS = ("min_sentiment", "avg_sentiment", "max_sentiment")

Keys = Sequence[Column | str]


@dataclass(frozen=True)
class Windowing:
    """Window aggregation settings: duration, allowed lateness for watermarked streams, and the neutral band."""

    seconds: int = 30
    lateness_seconds: int = 10
    neutral_band: float = NEUTRAL_BAND

    def __post_init__(self):
        if self.seconds <= 0 or self.lateness_seconds < 0 or self.neutral_band < 0:
            raise ValueError(
                f"windows need a positive length, and lateness and band must not be negative: {self}"
            )

    def start(self) -> Column:
        """Return the ``start`` of the epoch-aligned window that contains a record's ``timestamp``."""
        return self.as_start(floor_time("timestamp", self.seconds))

    def as_start(self, timestamp: Column, **extra_settings: int) -> Column:
        """Alias ``timestamp`` as ``start`` and attach the settings as column metadata."""
        return alias_with_settings(
            timestamp, "start", {**self.settings(), **extra_settings}
        )

    def settings(self) -> Settings:
        """Return the settings that must match across totals and models trained on them. Allowed lateness may differ."""
        return {"window_length": self.seconds, "neutral_band": self.neutral_band}


DEFAULT_WINDOWING = Windowing()


def filter_timestamped(records: DataFrame) -> DataFrame:
    """Return the records with a non-null timestamp."""
    return records.filter(col("timestamp").isNotNull())


def filter_scored(records: DataFrame) -> DataFrame:
    """Return the records with a non-null sentiment score."""
    return records.filter(col("sentiment").isNotNull())


def _with_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "avg_sentiment", expr("try_divide(sum_sentiment, pos + neutral + neg)")
    )


def totals_by(
    records: DataFrame,
    keys: Keys,
    extras: Sequence[Column] = (),
    band: float = NEUTRAL_BAND,
) -> DataFrame:
    """Aggregate records into totals grouped by ``keys``, including any additional aggregates in ``extras``."""
    totals = records.groupBy(*keys).agg(
        count("*").alias("records"),
        F.min("sentiment").alias("min_sentiment"),
        F.sum("sentiment").alias("sum_sentiment"),
        F.max("sentiment").alias("max_sentiment"),
        *(
            count_if(predicate).alias(name)
            for name, predicate in class_predicates(col("sentiment"), band).items()
        ),
        *extras,
    )
    return _with_mean(totals)


def merge_totals(
    totals: DataFrame, keys: Keys, extras: Sequence[Column] = ()
) -> DataFrame:
    """Merge totals by ``keys``, which is equivalent to aggregating their underlying records together."""
    merged = totals.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        F.min("min_sentiment").alias("min_sentiment"),
        F.sum("sum_sentiment").alias("sum_sentiment"),
        F.max("max_sentiment").alias("max_sentiment"),
        *(F.sum(name).alias(name) for name in SENTIMENT_CLASSES),
        *extras,
    )
    return _with_mean(merged)


def window_totals(
    records: DataFrame,
    windowing: Windowing = DEFAULT_WINDOWING,
    keys: Keys = (),
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Compute totals for each non-empty window of a batch or stream. Late records are never dropped."""
    # Drop the null-timestamp group after aggregating. Filtering the records first would parse every timestamp twice.
    timestamp_count = count("timestamp").alias("_with_time")
    totals = totals_by(
        records,
        [*keys, windowing.start()],
        [*extras, timestamp_count],
        windowing.neutral_band,
    )
    return totals.filter("_with_time > 0").drop("_with_time")


def watermarked_window_totals(
    records: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Compute watermarked streaming totals. A window closes and its state is evicted after the allowed lateness."""
    watermarked = filter_timestamped(records).withWatermark(
        "timestamp", f"{windowing.lateness_seconds} seconds"
    )
    window = F.window("timestamp", f"{windowing.seconds} seconds")
    totals = totals_by(watermarked, [window], band=windowing.neutral_band)
    return totals.select("*", windowing.as_start(col("window.start"))).drop("window")


def sliding_window_totals(
    windows: DataFrame, length_seconds: int, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Merge totals into sliding windows that advance by one base window. Only totals are replicated, not records."""
    if length_seconds <= 0 or length_seconds % windowing.seconds:
        raise ValueError(
            f"a sliding window must last a multiple of {windowing.seconds} seconds"
        )
    offsets = sequence(
        lit(0), lit(length_seconds - windowing.seconds), lit(windowing.seconds)
    )
    exploded = windows.withColumn("lead", explode(offsets))
    return merge_totals(
        exploded,
        [windowing.as_start(shift("start", -col("lead")), span=length_seconds)],
    )


def count_columns(suffix: str = "") -> list[Column]:
    """Return the three sentiment class count columns, aliased to their output names."""
    return [
        col(name).alias(count_column_name(name, suffix)) for name in SENTIMENT_CLASSES
    ]


def select_metrics(
    totals: DataFrame, suffix: str = "", leading: Keys = ("start",)
) -> DataFrame:
    """Select the output columns: ``leading``, the min, mean and max sentiment, and the three class counts."""
    return totals.select(*leading, *STATISTICS, *count_columns(suffix))


def sort_newest_first(windows: DataFrame) -> DataFrame:
    """Sort windows by descending ``start`` for display."""
    return windows.orderBy(desc("start"))


def get_latest_windows(windows: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` windows with their ``rank_no``. A per-partition top-N avoids a full sort."""
    latest = sort_newest_first(windows).limit(n)
    return latest.withColumn(
        "rank_no", row_number().over(Window.orderBy(desc("start")))
    )
