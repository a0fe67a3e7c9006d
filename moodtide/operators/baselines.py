"""What is usual for a window's class counts, and how far a window is from it."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
)

from moodtide.functions.sentiment import (
    SENTIMENT_CLASSES,
    count_column_name,
    explode_by_class,
)
from moodtide.operators.windows import Keys
from moodtide.support.frames import broadcast_if_small, materialize, create_small_df

# A count is unusual beyond this many standard deviations from the mean.
SIGMAS = 3

_SUMMARY_AGGREGATES = {
    "count": F.count,
    "mean": avg,
    "stddev": stddev_samp,
    "min": F.min,
    "max": F.max,
}


def summarize_counts(windows: DataFrame) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum of each class count: five rows of numbers."""
    rows = [
        struct(
            lit(label).alias("summary"),
            *(
                statistic(name).cast("double").alias(count_column_name(name, "_batch"))
                for name in SENTIMENT_CLASSES
            ),
        )
        for label, statistic in _SUMMARY_AGGREGATES.items()
    ]
    return windows.agg(array(*rows).alias("rows")).select(inline("rows"))


@dataclass(frozen=True)
class Baseline:
    """Mean and sample standard deviation of each class count over a set of windows; None where undefined.

    These six numbers enter a live job as constants, so it needs no join and never reads the history again.
    """

    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    @classmethod
    def of(cls, windows: DataFrame) -> "Baseline":
        """Summarise ``windows`` now."""
        row = windows.agg(
            *(avg(name) for name in SENTIMENT_CLASSES),
            *(stddev_samp(name) for name in SENTIMENT_CLASSES),
        ).first()
        return cls(
            dict(zip(SENTIMENT_CLASSES, row[: len(SENTIMENT_CLASSES)])),
            dict(zip(SENTIMENT_CLASSES, row[len(SENTIMENT_CLASSES) :])),
        )

    def mean(self, sentiment_class: str) -> Column:
        """The mean count of a class."""
        return lit(self.means[sentiment_class]).cast("double")

    def deviation(self, sentiment_class: str) -> Column:
        """The standard deviation of a class count."""
        return lit(self.deviations[sentiment_class]).cast("double")


def mean_comparison_columns(sentiment_class: str, mean: Column) -> list[Column]:
    """The history's ``mean``, the live count and their difference, under their output names."""
    count = col(sentiment_class)
    values = {"_batch": mean, "_stream": count, "_diff": count - mean}
    return [
        value.alias(count_column_name(sentiment_class, suffix))
        for suffix, value in values.items()
    ]


class KeyedBaseline:
    """The mean counts for each value of a key, such as the hour of the day or the subject."""

    def __init__(self, windows: DataFrame, key: str):
        means = windows.groupBy(key).agg(
            F.count("*").alias("history_windows"),
            *(avg(name).alias(f"mean_{name}") for name in SENTIMENT_CLASSES),
        )
        self._key = key
        self._means = broadcast_if_small(materialize(means))

    def compare(self, windows: DataFrame, leading: Keys = ("start",)) -> DataFrame:
        """Set each window beside the means of its key. A window whose key has no history stays, with nulls."""
        return windows.join(self._means, self._key, "left").select(
            *leading,
            coalesce("history_windows", lit(0)).alias("history_windows"),
            *(
                column
                for name in SENTIMENT_CLASSES
                for column in mean_comparison_columns(name, col(f"mean_{name}"))
            ),
        )


def detect_count_alerts(
    windows: DataFrame, baseline: Baseline, sigmas: float = SIGMAS
) -> DataFrame:
    """A row for each window and class whose count lies more than ``sigmas`` deviations above the mean."""
    by_class = explode_by_class(
        lambda name: {
            "live_count": col(name),
            "history_mean": baseline.mean(name),
            "history_stddev": baseline.deviation(name),
        }
    )
    z_score = try_divide(col("live_count") - col("history_mean"), "history_stddev")
    return (
        windows.select("start", by_class)
        .withColumn("z_score", z_score)
        .filter(col("z_score") > sigmas)
    )


@dataclass(frozen=True)
class _CountSums:
    """Exact sums over a set of counts. Whole numbers keep a count of exactly ``sigmas`` deviations inside."""

    windows: int = 0
    total: int = 0
    squares: int = 0

    def mean(self) -> float | None:
        return self.total / self.windows if self.windows else None

    def deviation(self) -> float | None:
        return (
            math.sqrt(self._scatter() / (self.windows * (self.windows - 1)))
            if self.windows > 1
            else None
        )

    def usual_range(self, sigmas: int) -> tuple[int, int]:
        reach = math.isqrt(
            sigmas**2 * self.windows * self._scatter() // (self.windows - 1)
        )
        return (
            -((reach - self.total) // self.windows),
            (self.total + reach) // self.windows,
        )

    def _scatter(self) -> int:
        return self.windows * self.squares - self.total**2


def _sum_counts_in_ranges(
    histogram: DataFrame, ranges: Mapping[str, Sequence[int]]
) -> dict[str, _CountSums]:
    sums = [
        f"coalesce(sum(CAST(windows AS DECIMAL(38)) * {term}) "
        f"FILTER (WHERE sentiment_class = '{name}' AND posts BETWEEN {low} AND {high}), 0)"
        for name, (low, high) in ranges.items()
        for term in ("1", "posts", "posts * posts")
    ]
    values = iter(int(value) for value in histogram.selectExpr(*sums).first())
    return {
        name: _CountSums(next(values), next(values), next(values)) for name in ranges
    }


def clipped_baseline(windows: DataFrame, sigmas: int = SIGMAS) -> DataFrame:
    """Mean and deviation of each class count after dropping outlying windows again and again until none is left.

    The windows are read once, into a histogram of their counts. Each pass is one aggregation over that.
    """
    counts = windows.select(explode_by_class(lambda name: {"posts": col(name)}))
    histogram = materialize(
        counts.groupBy("sentiment_class", "posts").agg(F.count("*").alias("windows"))
    )
    ranges = dict.fromkeys(SENTIMENT_CLASSES, (0, 2**63 - 1))
    initial = _sum_counts_in_ranges(histogram, ranges)
    kept = dict(initial)
    passes = dict.fromkeys(SENTIMENT_CLASSES, 0)
    shrinking = list(SENTIMENT_CLASSES)
    while shrinking := [name for name in shrinking if kept[name].windows > 1]:
        for name in shrinking:
            low, high = kept[name].usual_range(sigmas)
            ranges[name] = max(low, ranges[name][0]), min(high, ranges[name][1])
        remaining = _sum_counts_in_ranges(
            histogram, {name: ranges[name] for name in shrinking}
        )
        shrinking = [name for name in shrinking if remaining[name] != kept[name]]
        kept.update(remaining)
        passes.update({name: passes[name] + 1 for name in shrinking})

    rows = (
        {
            "sentiment_class": name,
            "windows": initial[name].windows,
            "kept_windows": kept[name].windows,
            "rounds": passes[name],
            "mean_count": kept[name].mean(),
            "stddev_count": kept[name].deviation(),
        }
        for name in SENTIMENT_CLASSES
    )
    schema = "sentiment_class STRING, windows BIGINT, kept_windows BIGINT, rounds INT, mean_count DOUBLE"
    return create_small_df(windows.sparkSession, rows, f"{schema}, stddev_count DOUBLE")
