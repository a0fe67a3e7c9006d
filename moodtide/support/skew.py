"""Aggregations and joins that use salting to handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from moodtide.support.frames import BROADCAST_ROWS

ROWS_PER_KEY = 1_000_000

_SALT_BUCKETS = 4096


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(_SALT_BUCKETS)).cast("short")
    )


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, *aggs: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function partitioned by ``key``.

    Unlike a window, this never shuffles a whole group to one task: totals are partially aggregated before the shuffle,
    then joined back with a salt derived from ``salt_by``. They are replicated only for salts that occur, so small
    groups add no overhead. ``df`` is read twice, and rows with a null key are dropped.
    """
    salted_df = _add_salt(df, salt_by)
    totals_df = salted_df.groupBy(key).agg(*aggs, collect_set("salt").alias("salt"))
    return salted_df.join(
        totals_df.withColumn("salt", explode("salt")), [key, "salt"]
    ).drop("salt")


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per ``join_key``, salting on ``salt_by`` to spread each key across tasks."""
    salted_df = _add_salt(df, salt_by)
    replicated_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "salt"], "left").drop("salt")


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    how: str = "inner",
    rows_per_key: int = ROWS_PER_KEY,
) -> DataFrame:
    """Run an inner or left shuffle join, salting each skewed key of ``left_df`` into buckets of about ``rows_per_key`` rows.

    The salt comes from the source partition ID, so even identical rows can be split, and only the skewed keys are
    replicated in ``right_df``. The list of skewed keys is broadcast, so it is capped at the ``BROADCAST_ROWS`` most
    frequent. Any other key is a tiny fraction of the rows and is not split. ``left_df`` is read twice.
    """
    bucket_counts = (
        left_df.groupBy(join_key)
        .agg(ceil(count("*") / rows_per_key).alias("_shares"))
        .filter("_shares > 1")
    )
    skewed_keys = broadcast(
        bucket_counts.orderBy(desc("_shares"), join_key).limit(BROADCAST_ROWS)
    )
    num_buckets = coalesce("_shares", lit(1))
    salted_df = left_df.join(skewed_keys, join_key, "left").withColumn(
        "_share", spark_partition_id() % num_buckets
    )
    replicated_df = right_df.join(skewed_keys, join_key, "left").withColumn(
        "_share", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted_df.drop("_shares")
        .join(replicated_df.drop("_shares"), [join_key, "_share"], how)
        .drop("_share")
    )
