"""Time series operations that avoid sorting the whole series in a single task.

Each operation processes UTC days in parallel, then combines results across days in a second pass over at most
two rows per day. The input has at most a few rows per window, so daily partitions stay small at any post volume.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    floor,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    zip_with,
)

from moodtide.functions.clock import (
    SECONDS_PER_DAY,
    floor_time,
    seconds_between,
    shift,
    utc_date,
)
from moodtide.support.frames import materialize

# Cap smoothing weights at e**500, well within the range of a double.
_MAX_LOG_WEIGHT = 500


def with_previous(df: DataFrame, time_col: str, columns: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns``, regardless of time gaps; null for the first row."""
    value = struct(*columns)
    day_window = Window.partitionBy(utc_date(time_col)).orderBy(time_col)
    lagged_df = df.withColumns(
        {
            "previous": lag(value).over(day_window),
            "_next": lead(time_col).over(day_window),
        }
    )
    is_interior_row = col("previous").isNotNull() & col("_next").isNotNull()
    cross_day_window = Window.partitionBy(
        when(is_interior_row, utc_date(time_col))
    ).orderBy(time_col)
    return lagged_df.withColumn(
        "previous", coalesce("previous", lag(value).over(cross_day_window))
    ).drop("_next")


def merge_runs(
    intervals_df: DataFrame,
    gap_seconds: int,
    aggregates: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Merge disjoint intervals (``first_at`` to ``last_at``) that are at most ``gap_seconds`` apart.

    Input intervals must not cross midnight. The ``aggregates`` are applied twice, so each must be aliased to its
    input column and support re-aggregation, as sum and max do.
    """

    def merge_within_chunks(df: DataFrame, chunk_key: Column) -> DataFrame:
        chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("first_at")
        gap = seconds_between(lag("last_at").over(chunk_window), "first_at")
        return (
            df.withColumn("_chunk", chunk_key)
            .withColumn("_opens", gap > gap_seconds)
            .withColumn("_run", count_if("_opens").over(chunk_window))
            .groupBy(*keys, "_chunk", "_run")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                *aggregates,
            )
            .drop("_chunk", "_run")
        )

    day = utc_date("first_at")
    is_far_from_midnight = utc_date(shift("first_at", -gap_seconds)) == utc_date(
        shift("last_at", gap_seconds)
    )
    return merge_within_chunks(
        merge_within_chunks(intervals_df, day), when(is_far_from_midnight, day)
    )


def with_running_extreme(
    df: DataFrame,
    epoch_seconds: Column,
    value: Column,
    agg_func: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    """Add the running minimum or maximum of ``value``, ordered by ``epoch_seconds``. ``agg_func`` is ``F.min`` or ``F.max``."""
    day_window = Window.partitionBy("_day").orderBy(epoch_seconds)
    intraday_df = materialize(
        df.withColumn("_day", floor(epoch_seconds / SECONDS_PER_DAY)).withColumn(
            output_col, agg_func(value).over(day_window)
        )
    )
    prior_days_window = Window.orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_extremes_df = (
        intraday_df.groupBy("_day")
        .agg(agg_func(col(output_col)).alias("_carried"))
        .withColumn("_carried", agg_func(col("_carried")).over(prior_days_window))
    )
    combine_func = {F.min: least, F.max: greatest}[agg_func]
    return (
        intraday_df.join(prior_extremes_df, "_day")
        .withColumn(output_col, combine_func(output_col, "_carried"))
        .drop("_day", "_carried")
    )


def smooth_exponentially(
    windows_df: DataFrame,
    level_cols: Mapping[str, str],
    weight: float,
    window_seconds: int,
) -> DataFrame:
    """Apply exponential smoothing in ascending ``start`` order. ``level_cols`` maps input columns to output columns.

    The first level is the first value; each later one is ``weight * value + (1 - weight) * previous level``.
    Within a chunk of up to a day, the recurrence is a running weighted sum. Because it is linear, each chunk's
    initial level can be added afterwards; the initial levels are computed by folding over one row per chunk.
    """
    if not 0 < weight < 1:
        raise ValueError(f"the smoothing weight must lie between 0 and 1, not {weight}")
    decay = 1 - weight
    chunk_seconds = min(
        SECONDS_PER_DAY, window_seconds * int(_MAX_LOG_WEIGHT / -math.log(decay))
    )
    chunk_window = Window.partitionBy("_chunk").orderBy("start")
    decay_factor = col("_fade")
    partial_df = materialize(
        windows_df.withColumn("_chunk", floor_time("start", chunk_seconds))
        .withColumn("_fade", F.pow(lit(decay), row_number().over(chunk_window)))
        .withColumns(
            {
                output_col: weight
                * decay_factor
                * F.sum(col(input_col) / decay_factor).over(chunk_window)
                for input_col, output_col in level_cols.items()
            }
        )
    )
    chunks_df = partial_df.groupBy("_chunk").agg(
        F.min(decay_factor).alias("fade"),
        min_by(array(*level_cols).cast("array<double>"), "start").alias("first"),
        max_by(array(*level_cols.values()), "start").alias("own"),
    )

    def append_next_levels(acc: Column, chunk: Column) -> Column:
        next_levels = zip_with(
            element_at(acc, -1),
            chunk["own"],
            lambda initial, partial: chunk["fade"] * initial + partial,
        )
        return array_append(acc, next_levels)

    initial_levels = aggregate(
        "chunks", array(get("chunks", 0)["first"]), append_next_levels
    )
    initial_levels_df = (
        chunks_df.agg(sort_array(collect_list(struct("*"))).alias("chunks"))
        .select(col("chunks._chunk"), initial_levels.alias("_entry"))
        .select(inline(arrays_zip("_chunk", "_entry")))
    )
    smoothed_levels = {
        output_col: col(output_col) + decay_factor * col("_entry")[index]
        for index, output_col in enumerate(level_cols.values())
    }
    return (
        partial_df.join(initial_levels_df, "_chunk")
        .withColumns(smoothed_levels)
        .drop("_chunk", "_fade", "_entry")
    )
