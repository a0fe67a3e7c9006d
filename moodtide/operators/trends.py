"""Time series analysis of window totals: rollups, moving averages, gaps, surges, sentiment reversals and bursts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    raise_error,
    sequence,
    struct,
    unix_seconds,
    when,
)

from moodtide.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_time,
    seconds_between,
    shift,
)
from moodtide.functions.expressions import constant
from moodtide.functions.sentiment import SENTIMENT_CLASSES, count_column_name
from moodtide.operators.baselines import SIGMAS, Baseline
from moodtide.operators.series import (
    merge_runs,
    with_running_extreme,
    smooth_exponentially,
    with_previous,
)
from moodtide.operators.windows import (
    DEFAULT_WINDOWING,
    Windowing,
    count_columns,
    merge_totals,
    select_metrics,
    filter_timestamped,
)
from moodtide.support.frames import materialize

GRAINS = {"5 minutes": 300, "1 hour": SECONDS_PER_HOUR, "1 day": SECONDS_PER_DAY}


def roll_up(windows: DataFrame, grains: Mapping[str, int] = GRAINS) -> DataFrame:
    """Roll up window metrics to each time ``grain``.

    ``grains`` maps names to durations in seconds, which must be multiples of the window duration.
    Means weight all records equally. ``peak_records`` is the largest record count of any window in the period.
    """
    grain_specs = [
        {"grain": grain, "seconds": seconds} for grain, seconds in grains.items()
    ]
    exploded = windows.select(
        "*",
        inline(constant(grain_specs, "ARRAY<STRUCT<grain: STRING, seconds: BIGINT>>")),
    )
    periods = merge_totals(
        exploded,
        ["grain", floor_time("start", col("seconds")).alias("start")],
        [count("*").alias("windows"), F.max("records").alias("peak_records")],
    )
    return select_metrics(
        periods, leading=["grain", "start", "records", "windows", "peak_records"]
    )


def compare_with_trailing(
    windows: DataFrame, seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compare each window's class counts with their means over the non-empty windows in the preceding ``seconds``.

    Partitions by day for parallelism, replicating each day's last windows into the next partition for the lookback.
    """
    chunk_seconds = max(SECONDS_PER_DAY, seconds)
    epoch = unix_seconds("start")
    chunk = floor(epoch / chunk_seconds)
    exploded = windows.withColumn(
        "chunk", explode(sequence(chunk, floor((epoch + seconds) / chunk_seconds)))
    )
    trailing_window = (
        Window.partitionBy("chunk").orderBy("second").rangeBetween(-seconds, -1)
    )
    trailing_means = {
        f"mean_{name}": avg(name).over(trailing_window) for name in SENTIMENT_CLASSES
    }
    with_means = exploded.withColumn("second", epoch).withColumns(
        {"trailing_windows": count("*").over(trailing_window), **trailing_means}
    )
    columns = [
        value.alias(count_column_name(name, suffix))
        for name, mean in zip(SENTIMENT_CLASSES, trailing_means)
        for suffix, value in (
            ("", col(name)),
            ("_mean", col(mean)),
            ("_diff", col(name) - col(mean)),
        )
    ]
    return with_means.filter(col("chunk") == chunk).select(
        "start", "trailing_windows", *columns
    )


def smooth_counts(
    windows: DataFrame, alpha: float = 0.1, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Return each class count with its exponential moving average. Empty windows are skipped and cause no decay."""
    levels = {name: count_column_name(name, "_level") for name in SENTIMENT_CLASSES}
    smoothed = smooth_exponentially(
        windows.select("start", *SENTIMENT_CLASSES), levels, alpha, windowing.seconds
    )
    return smoothed.select(
        "start",
        *(column for pair in zip(count_columns(), levels.values()) for column in pair),
    )


def fill_gaps(
    windows: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Add the missing windows of each day that has records, with zero counts and a forward-filled mean sentiment."""
    if SECONDS_PER_DAY % windowing.seconds:
        raise ValueError("gaps can only be filled with windows that divide a day")
    totals = materialize(
        windows.select("start", "records", *SENTIMENT_CLASSES, "avg_sentiment")
    )
    offsets = sequence(lit(0), lit(SECONDS_PER_DAY - 1), lit(windowing.seconds))
    time_spine = (
        totals.select(floor_time("start", SECONDS_PER_DAY).alias("midnight"))
        .distinct()
        .withColumn("second", explode(offsets))
        .select(shift("midnight", col("second")).alias("start"))
    )
    filled = time_spine.join(totals, "start", "left").fillna(
        0, ["records", *SENTIMENT_CLASSES]
    )
    observed = when(col("avg_sentiment").isNotNull(), struct("start", "avg_sentiment"))
    return with_running_extreme(
        filled, unix_seconds("start"), observed, F.max, "last"
    ).select(
        "start",
        "records",
        *count_columns(),
        "avg_sentiment",
        col("last.avg_sentiment").alias("last_avg_sentiment"),
    )


def find_outages(records: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive record timestamps.

    No such gap fits in a time bucket of that length, so each bucket is pre-aggregated to its min and max timestamp.
    """
    buckets = (
        filter_timestamped(records)
        .groupBy(floor_time("timestamp", threshold_seconds))
        .agg(
            F.min("timestamp").alias("first_after"),
            F.max("timestamp").alias("last_before"),
        )
    )
    gap_bounds = with_previous(buckets, "first_after", ["last_before"]).select(
        "previous.last_before", "first_after"
    )
    gaps = gap_bounds.withColumn(
        "gap_seconds", seconds_between("last_before", "first_after")
    )
    return gaps.filter(col("gap_seconds") > threshold_seconds)


def find_negative_surges(
    windows: DataFrame, sigmas: float = SIGMAS, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Find runs of adjacent windows whose negative count is more than ``sigmas`` standard deviations above the mean."""
    counts = materialize(windows.select("start", *SENTIMENT_CLASSES))
    baseline = Baseline.of(counts)
    surge_windows = counts.filter(
        col("neg") > baseline.mean("neg") + sigmas * baseline.deviation("neg")
    ).select(
        col("start").alias("first_at"),
        col("start").alias("last_at"),
        lit(1).alias("windows"),
        col("neg").alias("neg_posts"),
        struct((-col("neg")).alias("depth"), "start").alias("peak"),
    )
    aggregates = [
        F.sum("windows").alias("windows"),
        F.sum("neg_posts").alias("neg_posts"),
        F.min("peak").alias("peak"),
    ]
    return merge_runs(surge_windows, windowing.seconds, aggregates).select(
        col("first_at").alias("episode_start"),
        shift("last_at", windowing.seconds).alias("episode_end"),
        "windows",
        "neg_posts",
        (-col("peak.depth")).alias("peak_count"),
        col("peak.start").alias("peak_start"),
    )


def find_sentiment_reversals(windows: DataFrame, min_margin: int = 3) -> DataFrame:
    """Find windows where ``pos - neg`` changes sign, ignoring those with an absolute margin below ``min_margin``."""
    classified = (
        windows.select("start", (col("pos") - col("neg")).alias("margin"))
        .filter(F.abs("margin") >= min_margin)
        .withColumn("mood", when(col("margin") > 0, "pos").otherwise("neg"))
    )
    reversals = with_previous(classified, "start", ["start", "mood"]).filter(
        col("previous.mood") != col("mood")
    )
    return reversals.select(
        "start", col("previous.start").alias("previous_start"), "mood", "margin"
    )


def bursts(
    subject_windows: DataFrame, gap_seconds: int = 30, min_posts: int = 5
) -> DataFrame:
    """Sessionize each subject's posts into bursts of at least ``min_posts`` posts with gaps of at most ``gap_seconds``.

    Expects window totals with ``first_at`` and ``last_at``. A window no longer than the gap falls within a single
    burst, so bursts are merged from pre-aggregated windows, which avoids skew from high-volume subjects.
    """
    error = raise_error(
        f"bursts with pauses of {gap_seconds} seconds need windows that are no longer than that"
    )
    last_at = when(
        seconds_between("first_at", "last_at") > gap_seconds, error
    ).otherwise(col("last_at"))
    sums = [F.sum(name).alias(name) for name in ("records", "sum_sentiment")]
    intervals = subject_windows.withColumn("last_at", last_at)
    runs = merge_runs(intervals, gap_seconds, sums, keys=["subject"]).filter(
        col("records") >= min_posts
    )
    mean = col("sum_sentiment") / col("records")
    return runs.select(
        "subject",
        "first_at",
        "last_at",
        col("records").alias("posts"),
        mean.alias("avg_sentiment"),
    )
