"""Audience metrics for subjects, phrases, reposts, duplicate texts and authors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    size,
    struct,
    transform,
    unix_date,
    when,
)

from moodtide.functions.clock import SECONDS_PER_HOUR, floor_time, utc_date
from moodtide.functions.status import ENGLISH, body, is_in_language, is_original
from moodtide.functions.text import digest
from moodtide.operators.baselines import KeyedBaseline
from moodtide.operators.collector import Collector, clean_and_score
from moodtide.operators.tracking import Tracker
from moodtide.operators.windows import (
    DEFAULT_WINDOWING,
    Windowing,
    count_columns,
    filter_timestamped,
    totals_by,
    window_totals,
)

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per subject and day.
_SKETCH_BITS = 14


def _hour_start() -> Column:
    return floor_time("timestamp", SECONDS_PER_HOUR).alias("hour_start")


def match_status_subjects(statuses: DataFrame, tracker: Tracker) -> DataFrame:
    """Return one row per distinct status and matching subject, with the matched phrase count and lowest phrase ID."""

    def summarize_matches(subject: Column) -> Column:
        phrase_ids = F.filter("matches", lambda match: match["subject"] == subject)[
            "phrase_id"
        ]
        return struct(
            subject.alias("subject"),
            size(phrase_ids).cast("long").alias("phrases_matched"),
            array_min(phrase_ids).alias("first_phrase_id"),
        )

    tagged = tracker.tag(statuses.select("status_id", body().alias("body")), "body")
    return tagged.select(
        "status_id",
        inline(transform(array_distinct("matches.subject"), summarize_matches)),
    ).distinct()


def compute_phrase_yield(
    statuses: DataFrame, tracker: Tracker, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Count each phrase's matching statuses: in total, kept by the collector, and kept with no other matching phrase."""
    passes_filters = is_in_language(languages) & is_original()
    posts = statuses.select(
        "status_id", body().alias("body"), passes_filters.alias("keep")
    )
    phrase_matches = tracker.tag(posts, "body").select(
        "status_id",
        "keep",
        (size("matches") == 1).alias("alone"),
        explode("matches.phrase_id").alias("phrase_id"),
    )
    counts = (
        phrase_matches.distinct()
        .groupBy("phrase_id")
        .agg(
            count("*").alias("matched"),
            count_if("keep").alias("kept"),
            count_if(col("keep") & col("alone")).alias("kept_only"),
        )
    )
    return (
        tracker.phrases.select("phrase_id", "subject")
        .join(counts, "phrase_id", "left")
        .fillna(0)
    )


def summarize_daily_subjects(records: DataFrame, tracker: Tracker) -> DataFrame:
    """Compute post count, share of tracked posts, sentiment and day-over-day volume change per subject and day."""
    # To avoid double counting, a post with several subjects contributes to the daily total only under its first one.
    daily_totals = totals_by(
        tracker.by_subject(filter_timestamped(records), "text"),
        ["subject", utc_date("timestamp").alias("post_day")],
        [count_if(col("subject_no") == 0).alias("firsts")],
    )
    post_count = col("records")
    previous_day_window = (
        Window.partitionBy("subject")
        .orderBy(unix_date("post_day"))
        .rangeBetween(-1, -1)
    )
    return daily_totals.select(
        "subject",
        "post_day",
        post_count.alias("posts"),
        (post_count / F.sum("firsts").over(Window.partitionBy("post_day"))).alias(
            "voice_share"
        ),
        "avg_sentiment",
        *count_columns(),
        (
            post_count - coalesce(F.sum(post_count).over(previous_day_window), lit(0))
        ).alias("posts_change"),
    )


def compute_subject_baseline(
    records: DataFrame, tracker: Tracker, windowing: Windowing = DEFAULT_WINDOWING
) -> KeyedBaseline:
    """Compute each subject's mean class counts over its own non-empty windows."""
    return KeyedBaseline(
        window_totals(tracker.by_subject(records, "text"), windowing, ["subject"]),
        "subject",
    )


def estimate_subject_reach(statuses: DataFrame, tracker: Tracker) -> DataFrame:
    """Count posts and approximate distinct authors per subject, for each day and overall (period 'all').

    The overall estimate is the union of the daily HyperLogLog sketches, so the statuses are scanned once.
    """
    posts = statuses.dropna(subset=["created_at", "user_id"]).select(
        utc_date("created_at").alias("day"), "user_id", body().alias("body")
    )
    daily_sketches = (
        tracker.by_subject(posts, "body")
        .groupBy("subject", "day")
        .agg(
            count("*").alias("posts"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("authors"),
        )
    )
    period_sketches = daily_sketches.withColumn(
        "period", explode(array(col("day").cast("string"), lit("all")))
    )
    return period_sketches.groupBy("subject", "period").agg(
        F.sum("posts").alias("posts"),
        hll_sketch_estimate(hll_union_agg("authors")).alias("authors"),
    )


def compute_repost_effect(statuses: DataFrame, collector: Collector) -> DataFrame:
    """Compute hourly volume and mean sentiment for originals and reposts, plus their combined mean sentiment."""
    posts = statuses.filter(
        is_in_language(collector.languages) & col("text").isNotNull()
    ).select(
        col("created_at").alias("timestamp"),
        is_original().alias("original"),
        body().alias("body"),
    )
    records = clean_and_score(
        collector.tracker.keep(filter_timestamped(posts), "body"), collector.scorer
    )
    original = col("original")
    sentiment = col("sentiment")
    return records.groupBy(_hour_start()).agg(
        count_if(original).alias("originals"),
        count_if(~original).alias("reposts"),
        avg(when(original, sentiment)).alias("avg_original"),
        avg(when(~original, sentiment)).alias("avg_repost"),
        avg(sentiment).alias("avg_all"),
    )


def compute_duplicate_text_effect(records: DataFrame) -> DataFrame:
    """Compute daily mean sentiment over posts and over distinct texts, plus the post count of the most frequent text.

    Text copied by many accounts is not caught by the repost filter. Each distinct text contributes its mean score.
    """
    text_totals = (
        records.dropna(subset=["timestamp", "text", "sentiment"])
        .groupBy(utc_date("timestamp").alias("post_day"), digest("text"))
        .agg(count("*").alias("copies"), F.sum("sentiment").alias("total"))
    )
    return text_totals.groupBy("post_day").agg(
        F.sum("copies").alias("posts"),
        count("*").alias("texts"),
        F.max("copies").alias("top_text_posts"),
        (F.sum("total") / F.sum("copies")).alias("avg_sentiment"),
        avg(col("total") / col("copies")).alias("per_text_sentiment"),
    )


def compute_author_balance(records: DataFrame) -> DataFrame:
    """Compute hourly mean sentiment over posts and over equally weighted authors, and find the most active author."""
    author_totals = (
        records.dropna(subset=["timestamp", "user_id"])
        .groupBy(_hour_start(), "user_id")
        .agg(count("*").alias("written"), F.sum("sentiment").alias("total"))
    )
    return author_totals.groupBy("hour_start").agg(
        F.sum("written").alias("posts"),
        count("*").alias("authors"),
        (F.sum("total") / F.sum("written")).alias("avg_sentiment"),
        avg(col("total") / col("written")).alias("balanced_sentiment"),
        F.min(struct(-col("written"), "user_id"))["user_id"].alias("top_user_id"),
        (F.max("written") / F.sum("written")).alias("top_share"),
    )
