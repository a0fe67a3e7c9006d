"""Data quality reports on records lost in the collector's filters, the history files and the topic."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from moodtide.functions.clock import (
    SECONDS_PER_HOUR,
    floor_time,
    seconds_between,
    shift,
    utc_date,
)
from moodtide.functions.expressions import with_pushdown_barrier
from moodtide.functions.status import (
    ENGLISH,
    body,
    is_flagged_repost,
    is_in_language,
    has_repost_marker,
)
from moodtide.functions.text import digest
from moodtide.operators.records import BLANK, MALFORMED, NO_TIME, decode_records
from moodtide.operators.series import with_running_extreme
from moodtide.operators.tracking import Tracker
from moodtide.operators.windows import DEFAULT_WINDOWING, Windowing, filter_timestamped
from moodtide.support.frames import BROADCAST_ROWS, materialize, materialize_to_parquet
from moodtide.support.skew import skew_join

LATENESS_CHOICES = (0, 10, 30, 60, 300, 3600)

_ARRIVAL_ORDER = ("appended_at", "partition_id", "msg_offset")
_VALIDATION_STATUSES = (BLANK, MALFORMED, NO_TIME, "no_sentiment", "usable")


def _first_matching_label(conditions: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def _count_by_value(column: str, values: Sequence[str]) -> list[Column]:
    return [count_if(col(column) == value).alias(value) for value in values]


def _decode_and_validate(df: DataFrame, column: str) -> DataFrame:
    """Decode records and add each row's validation status as ``verdict``."""
    validation_status = coalesce(
        "problem", when(col("sentiment").isNull(), "no_sentiment").otherwise("usable")
    )
    return decode_records(df, column).withColumn("verdict", validation_status)


def build_file_report(lines_df: DataFrame) -> DataFrame:
    """Report line counts by validation status, the duplicate count and the time range for each history file."""
    is_usable = col("verdict") == "usable"
    validated_df = _decode_and_validate(lines_df, "raw_line")
    return validated_df.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        *_count_by_value("verdict", _VALIDATION_STATUSES),
        (
            count_if(is_usable) - count_distinct(when(is_usable, digest("raw_line")))
        ).alias("repeated"),
        F.min(when(is_usable, col("timestamp"))).alias("first_time"),
        F.max(when(is_usable, col("timestamp"))).alias("last_time"),
    )


def build_arrival_report(
    messages_df: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Report message counts by validation status and the maximum delay per arrival hour, for a batch or a stream.

    A record is ``overdue`` if the delay between its event time and its arrival exceeds the allowed lateness.
    """
    delay = seconds_between("timestamp", "appended_at")
    validated_df = _decode_and_validate(messages_df, "payload")
    return validated_df.groupBy(
        floor_time("appended_at", SECONDS_PER_HOUR).alias("start")
    ).agg(
        count("*").alias("messages"),
        *_count_by_value("verdict", _VALIDATION_STATUSES),
        count_if(delay > windowing.lateness_seconds).alias("overdue"),
        F.max(delay).alias("max_delay_seconds"),
    )


def compute_filter_funnel(
    statuses_df: DataFrame, tracker: Tracker, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Count each day's statuses by the first collector filter that drops them."""
    stages = {
        "untracked": ~col("tracked"),
        "other_language": ~is_in_language(languages),
        "flagged_repost": is_flagged_repost(),
        "no_text": col("text").isNull(),
        "marked_repost": has_repost_marker(),
        "kept": lit(True),
    }
    flagged_df = tracker.flag(statuses_df.withColumn("body", body()), "body")
    classified_df = flagged_df.withColumn(
        "stage", with_pushdown_barrier(_first_matching_label(stages))
    )
    period = coalesce(utc_date("created_at").cast("string"), lit("unknown")).alias(
        "period"
    )
    return classified_df.groupBy(period).agg(
        count("*").alias("received"),
        *_count_by_value("stage", list(stages)),
        count_distinct(when(col("stage") == "kept", col("status_id"))).alias(
            "kept_distinct"
        ),
    )


def audit_partitions(messages_df: DataFrame) -> DataFrame:
    """Report missing offsets, unusable messages, duplicate records and the maximum delay per topic partition.

    Duplicates are pre-aggregated within each partition, so ranking a payload involves at most one row per
    partition, no matter how often it was sent.
    """
    payload_hash = when(col("timestamp").isNotNull(), digest("payload")).alias(
        "content"
    )
    payload_stats_df = (
        decode_records(messages_df, "payload")
        .groupBy("partition_id", payload_hash)
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("appended_at").alias("appended_at"),
            F.max(seconds_between("timestamp", "appended_at")).alias("delay"),
        )
    )
    arrival_rank = row_number().over(
        Window.partitionBy("content").orderBy("appended_at", "partition_id")
    )
    ranked_df = payload_stats_df.withColumn(
        "originals", (arrival_rank == 1).cast("int")
    )
    is_usable = col("content").isNotNull()
    message_count = col("messages")
    return ranked_df.groupBy("partition_id").agg(
        F.sum(message_count).alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.max("last_offset") - F.min("first_offset") + 1 - F.sum(message_count)).alias(
            "missing_offsets"
        ),
        F.sum(when(is_usable, 0).otherwise(message_count)).alias("unusable"),
        F.sum(when(is_usable, message_count - col("originals")).otherwise(0)).alias(
            "resent"
        ),
        F.max("delay").alias("max_delay_seconds"),
    )


def _compute_window_close_times(
    arrivals_df: DataFrame, thresholds: Sequence[int], windowing: Windowing
) -> DataFrame:
    """For each window and lateness threshold, find the first arrival with event time >= window end + threshold."""
    bucket_seconds = math.gcd(windowing.seconds, *thresholds)
    buckets_df = arrivals_df.groupBy(
        floor_time("timestamp", bucket_seconds).alias("timestamp")
    ).agg(F.min("arrival").alias("arrival"))
    # Emit one row at each bucket's event time, plus a row with a null arrival at each close time of its window.
    is_bucket_row = col("lateness").isNull()
    timeline_df = buckets_df.select(
        "*", windowing.start(), explode(lit([None, *thresholds])).alias("lateness")
    ).select(
        "start",
        "lateness",
        coalesce(
            shift("start", windowing.seconds + col("lateness")), "timestamp"
        ).alias("moment"),
        when(is_bucket_row, col("arrival")).alias("arrival"),
    )
    deadlines_df = with_running_extreme(
        timeline_df, -unix_seconds("moment"), col("arrival"), F.min, "deadline"
    )
    return deadlines_df.groupBy("start").agg(
        *(
            F.min(when(col("lateness") == threshold, col("deadline"))).alias(
                f"after_{threshold}"
            )
            for threshold in thresholds
        )
    )


def sweep_lateness(
    messages_df: DataFrame,
    thresholds: Sequence[int] = LATENESS_CHOICES,
    windowing: Windowing = DEFAULT_WINDOWING,
    broadcast_limit: int = BROADCAST_ROWS,
) -> DataFrame:
    """Count late records and affected windows for each allowed lateness threshold.

    A record is late if it arrives after its window's deadline. Deadlines are computed from time buckets of a few
    seconds, avoiding a global sort by arrival. They are broadcast for up to ``broadcast_limit`` windows; above
    that, a skew join spreads hot windows across tasks.
    """
    records_df = filter_timestamped(decode_records(messages_df, "payload"))
    arrivals_df = materialize_to_parquet(
        records_df.select("timestamp", struct(*_ARRIVAL_ORDER).alias("arrival"))
    )
    deadlines_df = materialize(
        _compute_window_close_times(arrivals_df, thresholds, windowing)
    )
    windowed_df = arrivals_df.select(windowing.start(), "arrival")
    can_broadcast = deadlines_df.count() <= broadcast_limit
    joined_df = (
        windowed_df.join(broadcast(deadlines_df), "start")
        if can_broadcast
        else skew_join(windowed_df, deadlines_df, "start")
    )
    late_cols = {threshold: f"late_{threshold}" for threshold in thresholds}
    window_counts_df = joined_df.groupBy("start").agg(
        count("*").alias("records"),
        *(
            count_if(col("arrival") > col(f"after_{threshold}")).alias(name)
            for threshold, name in late_cols.items()
        ),
    )
    threshold_stats = [
        struct(
            lit(threshold).alias("lateness_seconds"),
            zeroifnull(F.sum("records")).alias("records"),
            zeroifnull(F.sum(name)).alias("late_records"),
            count_if(col(name) > 0).alias("windows_affected"),
            try_divide(F.sum(name), F.sum("records")).alias("late_share"),
        )
        for threshold, name in late_cols.items()
    ]
    return window_counts_df.agg(array(*threshold_stats).alias("settings")).select(
        inline("settings")
    )
