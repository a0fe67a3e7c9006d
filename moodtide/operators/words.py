"""Token-level sentiment and trend analysis. Texts are aggregated to token counts before any join or ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    count,
    explode,
    lit,
    row_number,
    when,
)

from moodtide.functions.clock import SECONDS_PER_HOUR, floor_time, utc_date
from moodtide.functions.text import tokens
from moodtide.operators.windows import filter_scored, totals_by
from moodtide.support.frames import materialize_to_parquet

# Tokens are never empty, so the empty string is a safe sentinel for counting total posts in the same pass.
_TOTAL_POSTS_KEY = ""


def _top_n_per_group(
    df: DataFrame, group_cols: list[str], score: Column, n: int
) -> DataFrame:
    """Return the top ``n`` tokens per group by ``score``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(score.desc(), "token")
    )
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def find_strongest_tokens(
    records: DataFrame, lexicon: DataFrame, n: int = 10
) -> DataFrame:
    """Return each day's top ``n`` positive and top ``n`` negative lexicon tokens by absolute total valence."""
    occurrences = records.dropna(subset=["timestamp"]).select(
        utc_date("timestamp").alias("post_day"), explode(tokens("text")).alias("token")
    )
    total_valence = col("total_tenths")
    contributions = (
        occurrences.groupBy("post_day", "token")
        .agg(count("*").alias("occurrences"))
        .join(lexicon.filter(col("valence_tenths") != 0), "token")
        .withColumn("total_tenths", col("occurrences") * col("valence_tenths"))
        .withColumn("direction", when(total_valence > 0, "pos").otherwise("neg"))
    )
    ranked = _top_n_per_group(
        contributions, ["post_day", "direction"], F.abs(total_valence), n
    )
    return ranked.select(
        "post_day", "direction", "rank_no", "token", "occurrences", "total_tenths"
    )


def find_trending_tokens(
    records: DataFrame, n: int = 5, min_posts: int = 5, min_ratio: int = 2
) -> DataFrame:
    """Return each hour's top ``n`` tokens by post count in excess of that expected from their overall frequency."""
    occurrences = records.dropna(subset=["timestamp", "text"]).select(
        floor_time("timestamp", SECONDS_PER_HOUR).alias("hour_start"),
        explode(array_union(tokens("text"), lit([_TOTAL_POSTS_KEY]))).alias("token"),
    )
    counts = materialize_to_parquet(
        occurrences.groupBy("hour_start", "token").agg(count("*").alias("posts"))
    )
    is_post_count = col("token") == _TOTAL_POSTS_KEY
    hourly_totals = counts.filter(is_post_count).select(
        "hour_start", col("posts").alias("hour_posts")
    )
    total_posts = hourly_totals.agg(F.sum("hour_posts")).first()[0] or 1
    token_totals = counts.groupBy("token").agg(
        F.sum("posts").alias("token_posts"), F.max("posts").alias("peak")
    )

    # Scale both counts by the total number of posts so the comparison uses exact integer arithmetic.
    observed = col("posts").cast("decimal(18)") * total_posts
    expected = col("hour_posts").cast("decimal(18)") * col("token_posts").cast(
        "decimal(18)"
    )
    candidates = (
        counts.filter(~is_post_count & (col("posts") >= min_posts))
        .join(token_totals.filter(col("peak") >= min_posts), "token")
        .join(hourly_totals, "hour_start")
        .filter(observed > min_ratio * expected)
    )
    return _top_n_per_group(candidates, ["hour_start"], observed - expected, n).select(
        "hour_start",
        "rank_no",
        "token",
        "posts",
        (expected.cast("double") / total_posts).alias("expected_posts"),
    )


def find_lexicon_gaps(
    records: DataFrame, lexicon: DataFrame, min_posts: int = 20
) -> DataFrame:
    """Find frequent tokens missing from the lexicon, with sentiment metrics for the posts that contain them."""
    occurrences = filter_scored(records).select(
        "sentiment", explode(array_distinct(tokens("text"))).alias("token")
    )
    frequent_tokens = totals_by(occurrences, ["token"]).filter(
        col("records") >= min_posts
    )
    # Avoid an anti join: Catalyst would push it below the aggregation and run it on every token occurrence.
    unmatched_tokens = frequent_tokens.join(lexicon, "token", "left").filter(
        col("valence_tenths").isNull()
    )
    return unmatched_tokens.selectExpr(
        "token",
        "records AS posts",
        "avg_sentiment",
        "pos AS pos_posts",
        "neg AS neg_posts",
        "(pos - neg) / records AS lean",
    )
