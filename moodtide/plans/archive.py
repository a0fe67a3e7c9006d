"""Queries on the typed archive of historical posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit

from moodtide.batch.offline import MAX_DISPLAY_WINDOWS
from moodtide.batch.upkeep import rescore
from moodtide.operators import distributions, trends, words
from moodtide.operators.audience import (
    compute_duplicate_text_effect,
    summarize_daily_subjects,
)
from moodtide.operators.hashtags import propagate_sentiment
from moodtide.operators.windows import select_metrics, get_latest_windows
from moodtide.plans.workspace import Workspace
from moodtide.sources.tables import SnapshotTable, new_write_token
from moodtide.sources.topic import FolderTopic, to_messages


def newest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's latest 50 windows with their sentiment statistics and class counts."""
    return select_metrics(
        get_latest_windows(
            Workspace(spark, data_dir).archive_windows(), MAX_DISPLAY_WINDOWS
        ),
        "_batch",
        ["start", "rank_no"],
    )


def rollup_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up window metrics to five-minute, hourly and daily grains."""
    return trends.roll_up(Workspace(spark, data_dir).archive_windows())


def trailing_baseline_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's class counts with their means over the preceding hour."""
    return trends.compare_with_trailing(Workspace(spark, data_dir).archive_windows())


def smoothed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's class counts with their exponential moving averages."""
    return trends.smooth_counts(Workspace(spark, data_dir).archive_windows())


def gap_filled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill empty windows with zero counts to give a continuous series for charts and unbiased means."""
    return trends.fill_gaps(Workspace(spark, data_dir).archive_windows())


def negative_surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of adjacent windows with negative post counts far above the baseline."""
    return trends.find_negative_surges(Workspace(spark, data_dir).archive_windows())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily class counts for a range of neutral band thresholds."""
    return distributions.sweep_thresholds(Workspace(spark, data_dir).archive())


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly sentiment quantiles, which are more informative than min and max for high-volume windows."""
    return distributions.compute_hourly_quantiles(Workspace(spark, data_dir).archive())


def window_extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts with the minimum and maximum sentiment in each window."""
    return distributions.find_extreme_posts(Workspace(spark, data_dir).archive())


def subject_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracked subject's daily share of voice, sentiment and day-over-day change in volume."""
    workspace = Workspace(spark, data_dir)
    return summarize_daily_subjects(workspace.archive(), workspace.tracker)


def pasted_text_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate texts, which repost filters do not catch, shift each day's mean sentiment."""
    return compute_duplicate_text_effect(Workspace(spark, data_dir).archive())


def daily_driver_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten positive and top ten negative lexicon tokens by absolute total valence."""
    workspace = Workspace(spark, data_dir)
    return words.find_strongest_tokens(workspace.archive(), workspace.lexicon())


def hourly_rising_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top five trending tokens, ranked by observed minus expected post count."""
    return words.find_trending_tokens(Workspace(spark, data_dir).archive())


def lexicon_gap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tokens missing from the lexicon, with sentiment metrics for the posts that contain them."""
    workspace = Workspace(spark, data_dir)
    return words.find_lexicon_gaps(workspace.archive(), workspace.lexicon())


def propagate_hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment per hashtag, smoothing the scores of rare hashtags toward those they co-occur with."""
    return propagate_sentiment(Workspace(spark, data_dir).archive())


def rescore_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the archive into a new table using the current lexicon, and return each post's old and new class."""
    workspace = Workspace(spark, data_dir)
    table = SnapshotTable(spark, workspace.place("rescored"))
    rescore(workspace.archive(), workspace.scorer, table)
    return table.read().select("record_id", "sentiment", "old_class", "new_class")


def replay_posts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a topic, keyed by ``record_id``, so streaming jobs can replay historical records."""
    workspace = Workspace(spark, data_dir)
    topic = FolderTopic(spark, workspace.place("topic"))
    topic.publish(to_messages(workspace.archive(), key="record_id"), new_write_token())
    return topic.read().select(
        col("message_key").cast("string").cast("long").alias("record_id"),
        lit(topic.name).alias("topic"),
        get_json_object(col("payload").cast("string"), "$.timestamp").alias(
            "timestamp_text"
        ),
        "payload",
    )
