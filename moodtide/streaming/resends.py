"""Deduplicate records resent by producers and forward the result to another topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from moodtide.functions.clock import MICROS_PER_SECOND
from moodtide.functions.text import digest
from moodtide.operators.records import decode_records
from moodtide.operators.windows import filter_timestamped
from moodtide.sources.tables import SnapshotTable
from moodtide.sources.topic import Topic
from moodtide.streaming.runner import RunConfig
from moodtide.support.frames import cached

DEDUP_WINDOW_SECONDS = 600


def drop_resends(
    messages: DataFrame,
    target: Topic,
    state_table: SnapshotTable,
    run_config: RunConfig,
    memory_seconds: int = DEDUP_WINDOW_SECONDS,
) -> StreamingQuery:
    """Publish each timestamped record unchanged, unless the same payload was published within ``memory_seconds``.

    ``state_table`` retains digests only for that window of arrival time, so the job can run indefinitely. Unlike
    watermarked state, this does not drop messages from lagging partitions, and duplicates are merged before the shuffle.
    """

    def deduplicate_and_publish(batch_df: DataFrame, token: str) -> None:
        by_digest = filter_timestamped(decode_records(batch_df, "payload")).groupBy(
            digest("payload").alias("digest")
        )
        first_arrival = F.min(
            struct(
                unix_micros("appended_at").alias("seen_at"), "message_key", "payload"
            )
        ).alias("first")
        with cached(
            by_digest.agg(first_arrival).select("digest", "first.*")
        ) as deduped_df:
            seen_df = (
                state_table.read()
                if state_table.exists()
                else deduped_df.select("digest", "seen_at").limit(0)
            )
            new_df = deduped_df.join(seen_df, "digest", "left_anti")
            target.publish(new_df, token)
            max_seen_at = deduped_df.agg(F.max("seen_at")).first()[0]
            is_recent = (
                lit(True)
                if max_seen_at is None
                else col("seen_at") >= max_seen_at - memory_seconds * MICROS_PER_SECOND
            )
            state_table.replace(
                seen_df.union(new_df.select(seen_df.columns)).filter(is_recent), token
            )

    return run_config.start(
        messages.select("appended_at", "message_key", "payload"),
        deduplicate_and_publish,
    )
