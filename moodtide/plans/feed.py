"""Queries on the raw status feed: collector pipelines, their individual stages, and ingestion reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from moodtide.batch.offline import history_windows
from moodtide.functions.sentiment import classify
from moodtide.functions.status import body
from moodtide.functions.text import clean_text, count_links, remove_links
from moodtide.models.count_models import fit_linear
from moodtide.operators import audience
from moodtide.operators.agreement import count_class_transitions
from moodtide.operators.baselines import Baseline
from moodtide.operators.collector import Collector, filter_original_posts
from moodtide.operators.full_rules import FullRuleScorer
from moodtide.operators.quality import compute_filter_funnel
from moodtide.operators.records import decode_records
from moodtide.operators.scoring import RuleScorer
from moodtide.operators.statuses import STATUS_SCHEMA
from moodtide.operators.trends import bursts
from moodtide.operators.windows import select_metrics
from moodtide.plans.workspace import Workspace
from moodtide.sources.history import HistoryFolder
from moodtide.sources.tables import DayTable, HourTable
from moodtide.sources.topic import FolderTopic
from moodtide.streaming.collectors import (
    collect_both,
    collect_history,
    collect_to_topic,
    collect_unique,
)
from moodtide.streaming.live import LiveJob
from moodtide.streaming.replay import replay, replay_files
from moodtide.streaming.tallies import tally_feed_subjects
from moodtide.support.folder import temporary_folder


def _bodies_without_links(ws: Workspace) -> DataFrame:
    return ws.statuses().select("status_id", remove_links(body()).alias("text"))


def _publish(ws: Workspace, feed: DataFrame, path: str) -> FolderTopic:
    topic = FolderTopic(ws.spark, path)
    collect_to_topic(feed, ws.collector, topic, ws.run("publish")).awaitTermination()
    return topic


def _run_through_topic(ws: Workspace, feed: DataFrame, job: LiveJob) -> DataFrame:
    with temporary_folder(ws.spark) as temp_dir:
        return ws.final_board(job, _publish(ws, feed, temp_dir.path).stream())


def _subject_windows(ws: Workspace) -> DataFrame:
    table = DayTable(ws.spark, ws.place("subject_windows"))
    tally_feed_subjects(ws.feed(), ws.collector, table, ws.run()).awaitTermination()
    return table.read()


def filter_original_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return English statuses with their full text, excluding reposts."""
    posts = filter_original_posts(Workspace(spark, data_dir).statuses())
    return posts.select(
        "status_id", col("timestamp").alias("created_at"), "body", "is_extended"
    )


def match_tracked_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct status and tracked subject whose phrases it matches."""
    ws = Workspace(spark, data_dir)
    return audience.match_status_subjects(ws.statuses(), ws.tracker)


def clean_status_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip links and normalize whitespace in each status, and count the links removed."""
    statuses = Workspace(spark, data_dir).statuses()
    return statuses.select(
        "status_id",
        clean_text(body()).alias("clean_text"),
        count_links(body()).alias("links_removed"),
    )


def score_status_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon hits, sentiment score and sentiment class of each status."""
    ws = Workspace(spark, data_dir)
    scored = ws.scorer.score_with_hits(_bodies_without_links(ws), "text")
    return scored.select(
        "status_id",
        "hits",
        "sentiment",
        classify(col("sentiment")).alias("sentiment_class"),
    )


def score_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each status with the rules for negation, degree modifiers, all caps, 'but' and exclamation marks."""
    ws = Workspace(spark, data_dir)
    return (
        RuleScorer(ws.lexicon(), ws.modifiers())
        .score(_bodies_without_links(ws), "text")
        .drop("text")
    )


def score_full_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each status with all rules, including emoticons, emoji, idioms and question marks."""
    ws = Workspace(spark, data_dir)
    scored = FullRuleScorer(ws.lexicon(), ws.modifiers()).score(
        _bodies_without_links(ws), "text"
    )
    return scored.select(
        "status_id", "sentiment", classify(col("sentiment")).alias("sentiment_class")
    )


def scoring_rule_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collected statuses that would change class if the collectors enabled the main scoring rules."""
    ws = Workspace(spark, data_dir)
    tracked_posts = ws.tracker.keep(filter_original_posts(ws.statuses()), "body")
    texts = tracked_posts.select(remove_links(col("body")).alias("text"))
    return count_class_transitions(
        texts, ws.scorer, RuleScorer(ws.lexicon(), ws.modifiers())
    )


def collect_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history collector on the feed and read back its JSON Lines output."""
    ws = Workspace(spark, data_dir)
    history = HistoryFolder(spark, ws.place("history"))
    collect_history(ws.feed(), ws.collector, history, ws.run()).awaitTermination()
    return history.records(with_text=True).select("timestamp", "text", "sentiment")


def collect_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live collector on the feed and decode the published messages."""
    ws = Workspace(spark, data_dir)
    topic = _publish(ws, ws.feed(), ws.place("topic"))
    return decode_records(topic.read(), "payload", with_text=True).select(
        lit(topic.name).alias("topic"), "timestamp_text", "text", "sentiment"
    )


def collect_with_full_rules(
    spark: SparkSession, data_dir: str, triggers: int = 3
) -> DataFrame:
    """Ingest the feed into the history and the topic with all scoring rules, restarting after the first trigger."""
    ws = Workspace(spark, data_dir)
    collector = Collector(ws.tracker, FullRuleScorer(ws.lexicon(), ws.modifiers()))
    history = HistoryFolder(spark, ws.place("history"))
    topic = FolderTopic(spark, ws.place("topic"))
    with replay(ws.statuses(), pmod(xxhash64("status_id"), lit(triggers))) as feed:
        feed.release(0)
        collect_both(
            feed.stream, collector, history, topic, ws.run()
        ).awaitTermination()
        feed.play(collect_both(feed.stream, collector, history, topic, ws.steady_run()))
    columns = "timestamp", "text", "sentiment"
    history_df = history.records(with_text=True).select(
        lit("history").alias("destination"), *columns
    )
    return history_df.union(
        decode_records(topic.read(), "payload", with_text=True).select(
            lit("topic"), *columns
        )
    )


def collect_without_redeliveries(
    spark: SparkSession, data_dir: str, triggers: int = 3
) -> DataFrame:
    """Ingest the feed into a table, deduplicating statuses across multiple triggers."""
    ws = Workspace(spark, data_dir)
    table = HourTable(spark, ws.place("statuses"))
    with replay_files(
        spark, ws.table_path("statuses"), STATUS_SCHEMA, triggers
    ) as feed:
        collect_unique(feed, ws.collector, table, ws.run()).awaitTermination()
    return table.read().drop("hour")


def feed_to_live_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish statuses to a topic with the live collector, then compute window metrics with the live job."""
    ws = Workspace(spark, data_dir)
    return _run_through_topic(ws, ws.feed(), LiveJob())


def feed_to_comparison(
    spark: SparkSession,
    data_dir: str,
    live_from: datetime = datetime(2024, 3, 15, tzinfo=UTC),
) -> DataFrame:
    """Run end to end: collect and train on statuses before ``live_from``, then compare and predict on the rest."""
    ws = Workspace(spark, data_dir)
    is_history = col("created_at") < live_from
    with temporary_folder(spark) as temp_dir:
        history = HistoryFolder(spark, temp_dir.path)
        collect_history(
            ws.feed().filter(is_history), ws.collector, history, ws.run("collect")
        ).awaitTermination()
        windows = history_windows(history)
    return _run_through_topic(
        ws,
        ws.feed().filter(~is_history),
        LiveJob(fit_linear(windows), Baseline.of(windows)),
    )


def live_subject_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window metrics per tracked subject from a single stream of the raw feed."""
    return select_metrics(
        _subject_windows(Workspace(spark, data_dir)), "_stream", ["subject", "start"]
    )


def live_subject_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect activity bursts per subject in the streamed feed, with their time range, volume and mean sentiment."""
    return bursts(_subject_windows(Workspace(spark, data_dir)))


def collector_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statuses dropped by each collector filter per day."""
    ws = Workspace(spark, data_dir)
    return compute_filter_funnel(ws.statuses(), ws.tracker)


def track_phrase_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per tracked phrase. A phrase with ``kept_only`` 0 can be removed without losing statuses."""
    ws = Workspace(spark, data_dir)
    return audience.compute_phrase_yield(ws.statuses(), ws.tracker)


def repost_filter_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how filtering out reposts changes hourly volume and mean sentiment."""
    ws = Workspace(spark, data_dir)
    return audience.compute_repost_effect(ws.statuses(), ws.collector)


def author_balanced_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sentiment with authors weighted equally, to reveal bias from high-volume accounts."""
    ws = Workspace(spark, data_dir)
    return audience.compute_author_balance(
        ws.collector.records(ws.collector.screen(ws.statuses()))
    )


def approx_subject_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct author count for each subject, per day and overall."""
    ws = Workspace(spark, data_dir)
    return audience.estimate_subject_reach(ws.statuses(), ws.tracker)
