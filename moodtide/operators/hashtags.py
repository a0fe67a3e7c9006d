"""Daily frequent hashtags in bounded space, and sentiment propagation over the hashtag co-occurrence graph."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from moodtide.functions.clock import SECONDS_PER_DAY, floor_time, utc_date
from moodtide.functions.text import hashtags
from moodtide.operators.windows import filter_scored, filter_timestamped
from moodtide.support.frames import materialize, materialize_to_parquet
from moodtide.support.skew import salted_lookup

# A hashtag in more sets than this is salted across several join keys.
SETS_PER_KEY = 100_000

_MASK_BITS = 64
_STEPS_PER_CHECKPOINT = 5
# Hashtags are never empty, so the empty string is a safe sentinel key for the daily total.
_TOTAL_USES_KEY = ""


@dataclass(frozen=True)
class FrequentHashtags:
    """Lossy counting (Manku and Motwani, VLDB 2002) of each day's hashtags.

    Every hashtag with at least ``share`` of the day's uses is reported, none with less than ``share - error``,
    and counts are underestimated by at most ``error`` of the day's uses. The long tail is pruned after each
    merge, so the number of counters per day stays on the order of ``1 / error`` regardless of cardinality.
    Each counter stores ``uses``, the count since it was created, and ``missed``, an upper bound on earlier uses.
    """

    share: float = 0.01
    error: float = 0.002

    @staticmethod
    def count(records_df: DataFrame) -> DataFrame:
        """Compute exact counters for new records, keyed by hashtag and the ``start`` of the day."""
        exploded_df = filter_timestamped(records_df).select(
            floor_time("timestamp", SECONDS_PER_DAY).alias("start"),
            explode(hashtags("text")),
        )
        uses_df = exploded_df.select(
            "start", explode(array("col", lit(_TOTAL_USES_KEY))).alias("hashtag")
        )
        return uses_df.groupBy("start", "hashtag").agg(
            F.count("*").alias("uses"), lit(0).cast("long").alias("missed")
        )

    def merge(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Merge new counters into the stored ones and prune those at or below the error bound."""
        combined_df = stored_df.unionByName(
            new_df.drop("missed"), allowMissingColumns=True
        )
        is_total = col("hashtag") == _TOTAL_USES_KEY
        stored_uses = when(col("missed").isNotNull(), col("uses")).otherwise(0)
        # Only one row per day, so this is small enough to broadcast.
        error_bounds_df = (
            combined_df.filter(is_total)
            .groupBy("start")
            .agg(
                floor(self.error * F.sum(stored_uses)).alias("slack_before"),
                floor(self.error * F.sum("uses")).alias("slack"),
            )
        )
        return (
            combined_df.groupBy("start", "hashtag")
            .agg(F.sum("uses").alias("uses"), F.max("missed").alias("missed"))
            .join(broadcast(error_bounds_df), "start")
            .withColumn("missed", coalesce("missed", "slack_before"))
            .filter(col("uses") + col("missed") > col("slack"))
        )

    def report(self, counters_df: DataFrame) -> DataFrame:
        """Return the frequent hashtags for each day."""
        is_total = col("hashtag") == _TOTAL_USES_KEY
        day_uses = F.max(when(is_total, col("uses"))).over(Window.partitionBy("start"))
        is_frequent = (col("uses") + col("missed")) / col("day_uses") >= self.share
        frequent_df = counters_df.withColumn("day_uses", day_uses).filter(
            ~is_total & is_frequent
        )
        return frequent_df.select(
            utc_date("start").alias("post_day"), "hashtag", "uses", "day_uses"
        )


def _build_memberships(records_df: DataFrame) -> DataFrame:
    """Return one row per hashtag in each distinct hashtag set, with the number of ``posts`` using exactly that set."""
    tagged_df = filter_scored(records_df).filter(col("text").contains("#"))
    tag_sets_df = tagged_df.groupBy(sort_array(hashtags("text")).alias("tags")).agg(
        F.count("*").alias("posts"), F.sum("sentiment").alias("total")
    )
    return materialize_to_parquet(
        tag_sets_df.withColumn("set_id", monotonically_increasing_id()).select(
            "set_id",
            "posts",
            "total",
            size("tags").alias("size"),
            posexplode("tags").alias("place", "hashtag"),
        )
    )


def build_neighbour_masks(memberships_df: DataFrame) -> DataFrame:
    """For each hashtag in multiple sets, return each set's bitmap as ``word`` and ``mask`` rows, indexed by ``number``.

    A set needs one word per block of 64 hashtag numbers that it touches. The cost is therefore quadratic in set size
    only if its hashtags all recur, each in different sets, and come from a vocabulary over 64 times as large.
    """
    bit = expr(f"shiftleft(1L, int(number % {_MASK_BITS}))")
    masks_df = memberships_df.groupBy(
        "set_id", expr(f"number DIV {_MASK_BITS} AS word")
    ).agg(bit_or(bit).alias("mask"))
    return (
        memberships_df.filter("sets > 1")
        .join(masks_df, "set_id")
        .select("hashtag", "word", "mask")
    )


def _count_neighbours(memberships_df: DataFrame) -> DataFrame:
    """Count each hashtag's distinct co-occurring hashtags exactly, as the size of the union of its sets minus one."""
    merged_masks_df = (
        build_neighbour_masks(memberships_df)
        .groupBy("hashtag", "word")
        .agg(bit_or("mask").alias("mask"))
    )
    counts_df = merged_masks_df.groupBy("hashtag").agg(
        (F.sum(bit_count("mask")) - 1).alias("neighbours")
    )
    return counts_df.union(
        memberships_df.filter("sets = 1").select("hashtag", col("size") - 1)
    )


def build_hashtag_graph(
    records_df: DataFrame, sets_per_key: int = SETS_PER_KEY
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return per-hashtag totals and the set memberships of hashtags that have neighbours.

    Hashtags are numbered by frequency, so that common ones share bitmap words. Ties are broken by position in the
    hashtag's largest set, so that long lists and their variations share words too.
    """
    memberships_df = _build_memberships(records_df)
    totals_df = memberships_df.groupBy("hashtag").agg(
        F.sum("posts").alias("posts"),
        (F.sum("total") / F.sum("posts")).alias("own_sentiment"),
        F.count("*").alias("sets"),
        ceil(F.count("*") / sets_per_key).alias("keys"),
        F.max(struct("size", "set_id", "place")).alias("home"),
    )
    tags_df = materialize_to_parquet(
        totals_df.orderBy(-floor(log2("sets")), "home").withColumn(
            "number", monotonically_increasing_id()
        )
    )
    connected_tags_df = tags_df.filter(col("home.size") > 1).select(
        "hashtag", "sets", "keys", "number"
    )
    joined_df = salted_lookup(
        memberships_df, connected_tags_df, "hashtag", "set_id"
    ).filter(col("keys").isNotNull())
    return tags_df, materialize_to_parquet(
        joined_df.withColumn("salt", pmod(xxhash64("set_id"), "keys"))
    )


def _sum_neighbour_scores(memberships_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Run one propagation step. Within a set, neighbours contribute the set's total score minus the hashtag's own."""
    salted_df = scores_df.select(
        "hashtag", "score", explode(sequence(lit(0), col("keys") - 1)).alias("salt")
    )
    neighbour_sum = F.sum("score").over(Window.partitionBy("set_id")) - col("score")
    contributions_df = memberships_df.join(salted_df, ["hashtag", "salt"]).withColumn(
        "others", neighbour_sum
    )
    return contributions_df.groupBy("hashtag").agg(
        expr("sum(total + posts * others) / sum(posts * size)").alias("score"),
        F.max("keys").alias("keys"),
    )


def propagate_sentiment(
    records_df: DataFrame, steps: int = 10, sets_per_key: int = SETS_PER_KEY
) -> DataFrame:
    """Compute sentiment per hashtag, smoothing rare hashtags towards those they co-occur with.

    Each step updates a score to the weighted mean of the hashtag's own post sentiments and its neighbours'
    scores, weighting each neighbour by co-occurrence count. The pairwise edge list is never built: each step
    operates on the distinct hashtag sets and is linear in their size.
    """
    tags_df, memberships_df = build_hashtag_graph(records_df, sets_per_key)
    scores_df = tags_df.filter(col("home.size") > 1).select(
        "hashtag", col("own_sentiment").alias("score"), "keys"
    )
    for step in range(steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            scores_df = materialize(scores_df)
        scores_df = _sum_neighbour_scores(memberships_df, scores_df)

    return tags_df.join(
        _count_neighbours(memberships_df).join(scores_df, "hashtag"), "hashtag", "left"
    ).select(
        "hashtag",
        "posts",
        zeroifnull("neighbours").alias("neighbours"),
        "own_sentiment",
        coalesce("score", "own_sentiment").alias("smoothed_sentiment"),
    )
