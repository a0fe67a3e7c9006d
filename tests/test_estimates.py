"""Check approximate query results against exact SQL results, within error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from moodtide.functions.sentiment import SENTIMENT_CLASSES
from moodtide.operators.hashtags import FrequentHashtags
from moodtide.plans import archive, feed, feed_sql, live, live_sql, shared_sql
from moodtide.support.frames import materialize
from tests.helpers import at, collect_rows, run_sql


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = f"""
        SELECT {shared_sql.bucket(3600)} AS hour_start, list(sentiment ORDER BY sentiment) AS scores
        FROM {shared_sql.ARCHIVE} WHERE ts IS NOT NULL AND sentiment IS NOT NULL GROUP BY ALL"""
    scores_by_hour = {
        row["hour_start"]: row["scores"] for row in run_sql(query, data_dir)
    }
    rows = collect_rows(archive.approx_sentiment_quantiles(spark, data_dir))
    assert {row["hour_start"]: row["posts"] for row in rows} == {
        hour: len(scores) for hour, scores in scores_by_hour.items()
    }
    for row in rows:
        scores, rank_tolerance = (
            scores_by_hour[row["hour_start"]],
            0.001 * row["posts"] + 1,
        )
        for percentile in (5, 25, 50, 75, 95):
            estimate = row[f"p{percentile:02d}"]
            min_rank = bisect_left(scores, estimate) + 1
            max_rank = bisect_right(scores, estimate)
            assert min_rank <= max_rank, "the estimate is no score of that hour"
            assert (
                min_rank - rank_tolerance
                <= percentile / 100 * row["posts"]
                <= max_rank + rank_tolerance
            )


def test_approx_reach_is_close_to_distinct_author_count(spark, data_dir):
    exact = {
        (row["subject"], row["period"]): row
        for row in run_sql(feed_sql.EXACT_SUBJECT_REACH, data_dir)
    }
    rows = collect_rows(feed.approx_subject_reach(spark, data_dir))
    assert len(rows) == len(exact)
    for row in rows:
        expected = exact[row["subject"], row["period"]]
        assert row["posts"] == expected["posts"]
        assert row["authors"] == pytest.approx(expected["authors"], rel=0.03)


def test_frequent_hashtags_are_all_found(spark, data_dir):
    exact = {
        (row["post_day"], row["hashtag"]): row
        for row in run_sql(live_sql.EXACT_HASHTAG_USES, data_dir)
    }
    reported = {
        (row["post_day"], row["hashtag"]): row
        for row in collect_rows(live.live_frequent_hashtags(spark, data_dir))
    }
    assert reported.keys() >= {
        key for key, row in exact.items() if 100 * row["uses"] >= row["day_uses"]
    }
    for key, row in reported.items():
        assert row["day_uses"] == exact[key]["day_uses"]
        assert exact[key]["uses"] >= 0.008 * row["day_uses"]
        assert 0 <= exact[key]["uses"] - row["uses"] <= 0.002 * row["day_uses"]


def test_hashtag_counters_prune_rare_tags_and_keep_newly_frequent_tags(spark):
    rng, frequent_hashtags, exact_counts, counters_df = (
        random.Random(3),
        FrequentHashtags(share=0.1, error=0.02),
        Counter(),
        None,
    )
    for late_tag_count in (1, 1, 200):
        tags = (
            [f"rare{rng.randrange(10**6)}" for _ in range(300)]
            + ["steady"] * 60
            + ["late"] * late_tag_count
        )
        exact_counts.update(tags)
        posts_df = spark.createDataFrame(
            [(at("10:00"), f"#{tag}") for tag in tags],
            "timestamp TIMESTAMP, text STRING",
        )
        batch_counts_df = frequent_hashtags.count(posts_df)
        counters_df = materialize(
            frequent_hashtags.merge(
                batch_counts_df.limit(0) if counters_df is None else counters_df,
                batch_counts_df,
            )
        )
    assert counters_df.count() == 3
    reported = {
        row["hashtag"]: row["uses"]
        for row in collect_rows(frequent_hashtags.report(counters_df))
    }
    assert reported.keys() == {"steady", "late"}
    assert all(
        0 <= exact_counts[tag] - estimate <= 0.02 * exact_counts.total()
        for tag, estimate in reported.items()
    )


def test_closed_windows_drop_only_late_records(spark, data_dir):
    bounds = {
        (row.pop("bound"), row["start"]): row
        for row in run_sql(live_sql.CLOSED_WINDOW_BOUNDS, data_dir)
    }
    rows = collect_rows(live.live_closed_windows(spark, data_dir))
    window_starts = {row["start"] for row in rows}
    assert len(window_starts) == len(rows)
    assert window_starts >= {start for bound, start in bounds if bound == "least"}
    for row in rows:
        lower_bound = bounds.get(("least", row["start"]), {})
        upper_bound = bounds["most", row["start"]]
        for count_col in (
            f"{sentiment}_tweet_count_stream" for sentiment in SENTIMENT_CLASSES
        ):
            assert (
                lower_bound.get(count_col, 0)
                <= row[count_col]
                <= upper_bound[count_col]
            )
        if lower_bound == upper_bound:
            assert list(row.values())[1:] == pytest.approx(
                list(upper_bound.values())[1:]
            )
