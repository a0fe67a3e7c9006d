"""Streaming jobs that convert the status feed to scored records and archive the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from moodtide.operators.collector import Collector, clean_and_score
from moodtide.sources.history import HistoryFolder
from moodtide.sources.record_table import RecordTable
from moodtide.sources.tables import HourTable
from moodtide.sources.topic import Topic, to_messages
from moodtide.streaming.runner import RunConfig
from moodtide.support.frames import broadcast_if_small, cached, materialize


def collect_history(
    feed: DataFrame, collector: Collector, history: HistoryFolder, run_config: RunConfig
) -> StreamingQuery:
    """Append a JSON line to the history folder for each status that passes the collector's filters."""
    return run_config.start(
        collector.screen(feed),
        lambda batch_df, token: history.append(collector.records(batch_df), token),
    )


def collect_to_topic(
    feed: DataFrame, collector: Collector, topic: Topic, run_config: RunConfig
) -> StreamingQuery:
    """Publish a JSON message, keyed by status ID, for each status that passes the collector's filters."""

    def publish_batch(batch_df: DataFrame, token: str) -> None:
        topic.publish(to_messages(collector.records(batch_df), key="status_id"), token)

    return run_config.start(collector.screen(feed), publish_batch)


def collect_both(
    feed: DataFrame,
    collector: Collector,
    history: HistoryFolder,
    topic: Topic,
    run_config: RunConfig,
) -> StreamingQuery:
    """Write to both the history and the topic, scoring each status once. Each sink handles batch retries itself."""

    def write_batch(batch_df: DataFrame, token: str) -> None:
        with cached(collector.records(batch_df)) as records:
            history.append(records, token)
            topic.publish(to_messages(records, key="status_id"), token)

    return run_config.start(collector.screen(feed), write_batch)


def collect_unique(
    feed: DataFrame, collector: Collector, table: HourTable, run_config: RunConfig
) -> StreamingQuery:
    """Store the statuses that pass the collector's filters, deduplicated by ID no matter how late duplicates arrive.

    Deduplicating against the target table avoids unbounded streaming state. Duplicates share a timestamp, so each
    micro-batch reads only the IDs stored in its own time ranges. Only IDs are shuffled to detect duplicates.
    """

    def append_new_posts(batch_df: DataFrame, token: str) -> None:
        with cached(collector.tracker.keep(batch_df, "body")) as matched_posts:
            ids = matched_posts.select("status_id", lit(False).alias("is_stored"))
            if table.exists():
                ids = ids.union(
                    table.around(matched_posts).select("status_id", lit(True))
                )
            id_counts = ids.groupBy("status_id").agg(
                count("*").alias("n"), bool_or("is_stored").alias("is_stored")
            )
            duplicate_ids = materialize(id_counts.filter("n > 1").drop("n"))
            flagged_posts = matched_posts.join(
                broadcast_if_small(duplicate_ids), "status_id", "left"
            )
            deduplicated_posts = flagged_posts.filter("NOT is_stored").dropDuplicates(
                ["status_id"]
            )
            new_posts = flagged_posts.filter("is_stored IS NULL").union(
                deduplicated_posts
            )
            table.add(
                clean_and_score(new_posts.drop("is_stored"), collector.scorer), token
            )

    posts = collector.screen(feed).select(
        "status_id", col("timestamp").alias("created_at"), "body"
    )
    return run_config.start(posts, append_new_posts)


def archive_topic(
    messages: DataFrame, table: RecordTable, run_config: RunConfig
) -> StreamingQuery:
    """Store each message once, either as a typed record or in quarantine with its raw payload and rejection reason."""
    payloads = messages.select("partition_id", "msg_offset", "payload")
    return run_config.start(
        payloads, lambda batch_df, token: table.store(batch_df, "payload", token)
    )
