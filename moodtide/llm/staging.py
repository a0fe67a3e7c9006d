"""Materialize narrow intermediate results and use them to filter documents without shuffling the full corpus text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from moodtide.session import changed_settings
from moodtide.support.frames import materialize_to_parquet
from moodtide.support.sieve import BloomFilter

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so it survives executor loss, and let Spark clean up shuffle files."""
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_to_parquet(df)


def store_with_row_ids(df: DataFrame) -> DataFrame:
    """Like ``store``, but add a ``row`` id column that is unique even for duplicate rows and stable once written."""
    return store(df.withColumn("row", monotonically_increasing_id()))


def row_key() -> Column:
    """Return a join key that identifies a document across reads, even if its id is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def filter_documents(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` marked as kept in the materialized ``filter_results`` (``row_key``, ``kept``).

    Kept rows are deduplicated deterministically by id and text. Only rows that match a Bloom filter of the rejected
    or duplicated keys are shuffled; all others go straight from the scan to the output.
    """
    key_stats = filter_results.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_keys = store(key_stats.filter(~col("kept") | (col("rows") > 1)))
    marked_docs = BloomFilter(flagged_keys.select("row_key")).mark(
        docs.select(struct("*").alias("doc"), row_key()), "row_key"
    )
    deduplicated_docs = (
        marked_docs.filter("passes")
        .groupBy("row_key")
        .agg(min_by("doc", xxhash64(col("doc").cast("string"))).alias("doc"))
        .join(flagged_keys.filter(~col("kept")), "row_key", "left_anti")
    )
    return (
        marked_docs.filter(~col("passes"))
        .select("doc")
        .union(deduplicated_docs.select("doc"))
        .select("doc.*")
    )
