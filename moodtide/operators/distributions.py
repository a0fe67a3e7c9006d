"""Sentiment score distribution statistics: thresholds, quantiles, extremes, drift and correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from moodtide.functions.clock import SECONDS_PER_HOUR, floor_time, utc_date
from moodtide.functions.sentiment import SENTIMENT_CLASSES, class_predicates
from moodtide.operators.windows import (
    DEFAULT_WINDOWING,
    Windowing,
    count_columns,
    filter_scored,
    filter_timestamped,
)
from moodtide.support.sieve import BloomFilter

THRESHOLD_HUNDREDTHS = (0, 5, 10, 20, 30, 50)
PERCENTILES = (5, 25, 50, 75, 95)

# Means of equal scores can differ by floating-point error, so a relative range this small is treated as zero.
_ROUNDING_TOLERANCE = 1e-12


def is_varying(column: str) -> Column:
    """Return an aggregate expression that is true if a numeric column varies by more than rounding error."""
    return F.max(column) - F.min(column) > _ROUNDING_TOLERANCE * greatest(
        F.max(F.abs(column)), lit(1.0)
    )


def sweep_thresholds(
    records: DataFrame, threshold_hundredths: Sequence[int] = THRESHOLD_HUNDREDTHS
) -> DataFrame:
    """Compute daily class counts for several neutral thresholds in a single pass."""
    threshold_counts = [
        struct(
            lit(threshold).alias("threshold_hundredths"),
            *(
                count_if(predicate).alias(name)
                for name, predicate in class_predicates(
                    col("sentiment"), threshold / 100
                ).items()
            ),
        )
        for threshold in threshold_hundredths
    ]
    daily_counts = (
        filter_scored(filter_timestamped(records))
        .groupBy(utc_date("timestamp").alias("post_day"))
        .agg(array(*threshold_counts).alias("splits"))
    )
    net_share = expr("(pos - neg) / (pos + neutral + neg)").alias("net_share")
    return daily_counts.select("post_day", inline("splits")).select(
        "post_day", "threshold_hundredths", *count_columns(), net_share
    )


def compute_hourly_quantiles(
    records: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Approximate hourly sentiment quantiles with a mergeable sketch. Relative rank error is at most 1/``accuracy``."""
    approx_quantiles = percentile_approx(
        "sentiment", [percent / 100 for percent in percentiles], accuracy
    )
    hourly_quantiles = (
        filter_scored(filter_timestamped(records))
        .groupBy(floor_time("timestamp", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(count("*").alias("posts"), approx_quantiles.alias("quantiles"))
    )
    quantile_cols = [
        col("quantiles")[index].alias(f"p{percent:02d}")
        for index, percent in enumerate(percentiles)
    ]
    return hourly_quantiles.select("hour_start", "posts", *quantile_cols)


def find_extreme_posts(
    archive: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Return the lowest- and highest-scoring post in each window, breaking ties by the smallest ``record_id``.

    Aggregating over text forces a sort-based aggregation in Spark. To keep the sort small, the extreme scores are
    computed first without the text, and a Bloom filter built from them removes nearly all other posts.
    """
    fields = ("record_id", "text", "sentiment")
    posts = filter_scored(filter_timestamped(archive)).select(
        windowing.start(), *fields
    )
    extremes = posts.groupBy("start").agg(
        array(F.min("sentiment"), F.max("sentiment")).alias("scores")
    )
    candidates = (
        BloomFilter(extremes.select("start", explode("scores")))
        .mark(posts, "start", "sentiment")
        .filter("passes")
    )
    sort_keys = {"min": col("sentiment"), "max": -col("sentiment")}
    agg_exprs = [
        F.min(struct(sort_key.alias("order"), *fields)).alias(prefix)
        for prefix, sort_key in sort_keys.items()
    ]
    windows = candidates.groupBy("start").agg(*agg_exprs)
    return windows.select(
        "start",
        *(
            col(prefix)[name].alias(f"{prefix}_{name}")
            for prefix in sort_keys
            for name in fields
        ),
    )


def drift(history: DataFrame, live: DataFrame, bins_per_unit: int = 8) -> DataFrame:
    """Compute the population stability index (PSI) term of live versus historical scores for each bin from -1 to 1.

    Add-one smoothing is applied to both distributions so that empty bins have a finite term.
    """
    num_bins = 2 * bins_per_unit
    sources = {"history": history, "live": live}
    clamped_score = greatest(
        lit(-1.0), least("sentiment", lit(1 - 0.5 / bins_per_unit))
    )
    bin_index = (
        (floor(clamped_score * bins_per_unit) + bins_per_unit)
        .cast("int")
        .alias("bin_no")
    )

    binned = history.sparkSession.range(num_bins, numPartitions=1).select(
        col("id").cast("int").alias("bin_no")
    )
    for source, records in sources.items():
        tagged = filter_scored(filter_timestamped(records)).select(
            bin_index, lit(source).alias("side")
        )
        binned = binned.unionByName(tagged, allowMissingColumns=True)
    counts = binned.groupBy("bin_no").agg(
        *(
            count_if(col("side") == source).alias(f"{source}_count")
            for source in sources
        )
    )

    def smoothed_share(source: str) -> Column:
        smoothed_count = col(f"{source}_count") + 1
        return smoothed_count / F.sum(smoothed_count).over(Window.partitionBy())

    shares = counts.withColumns(
        {f"{source}_share": smoothed_share(source) for source in sources}
    )
    return shares.withColumn(
        "drift", expr("(live_share - history_share) * ln(live_share / history_share)")
    )


def compute_feature_correlations(windows: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of model features and labels; null where either is constant."""
    measures = {name: f"{name}_sentiment" for name in ("avg", "max", "min")} | {
        name: name for name in SENTIMENT_CLASSES
    }
    stddevs = {
        name: when(is_varying(column), stddev_pop(column))
        for name, column in measures.items()
    }
    pairs = [
        struct(
            lit(a).alias("measure_a"),
            lit(b).alias("measure_b"),
            count("*").alias("windows"),
            try_divide(
                covar_pop(measures[a], measures[b]), stddevs[a] * stddevs[b]
            ).alias("correlation"),
        )
        for a, b in combinations(measures, 2)
    ]
    return (
        windows.filter("avg_sentiment IS NOT NULL")
        .agg(array(*pairs).alias("pairs"))
        .select(inline("pairs"))
    )
