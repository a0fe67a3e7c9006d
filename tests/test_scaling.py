"""Test that physical plans stay scalable and that code paths for large inputs produce the same results."""

import random
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from moodtide.operators.collector import Collector
from moodtide.operators.distributions import find_extreme_posts
from moodtide.operators.full_rules import FullRuleScorer
from moodtide.operators.hashtags import (
    build_hashtag_graph,
    build_neighbour_masks,
    propagate_sentiment,
)
from moodtide.operators.quality import sweep_lateness
from moodtide.operators.scoring import LexiconScorer
from moodtide.operators.tracking import Tracker
from moodtide.plans import archive, archive_sql, feed, feed_sql, history, live_sql
from moodtide.plans.workspace import Workspace
from moodtide.session import changed_settings
from moodtide.sources.dataset import FEED_TASKS
from moodtide.sources.history import HistoryFolder
from moodtide.sources.words import LEXICON_SCHEMA
from moodtide.streaming.collectors import collect_history
from moodtide.support.frames import broadcast_if_small
from moodtide.support.sieve import BloomFilter
from moodtide.support.skew import skew_join
from tests.helpers import assert_same_rows, collect_rows, run_sql

# These settings make Spark plan a few thousand rows the way it would plan billions on a large cluster.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
}


def _explain_plan(df: DataFrame) -> str:
    with changed_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        with redirect_stdout(StringIO()) as stdout:
            df.explain()
    return stdout.getvalue()


def test_collector_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    work = Workspace(spark, sample_dir)
    plan = _explain_plan(work.collector.records(work.collector.screen(work.statuses())))
    assert not re.search("Exchange|Python|Join", plan)
    assert re.search(r"PushedFilters: \[.*EqualTo\(lang,en\)", plan)


@pytest.mark.parametrize(
    "query",
    [feed.score_status_sentiment, feed.score_with_rules, feed.score_full_rule_set],
)
def test_scoring_tokenizes_once_without_shuffle(spark, sample_dir, query):
    plan = _explain_plan(query(spark, sample_dir))
    assert not re.search("Exchange|Python|Join", plan)
    assert len(re.findall(r"(?:regexp_extract_all|split)\((?!lambda)", plan)) == 1


def test_feed_is_repartitioned_only_when_configured(spark, sample_dir):
    with changed_settings(spark, {FEED_TASKS: 4}):
        repartitioned_df = feed.score_status_sentiment(spark, sample_dir)
    assert _explain_plan(repartitioned_df).count("Exchange") == 1
    assert_same_rows(
        collect_rows(repartitioned_df),
        collect_rows(feed.score_status_sentiment(spark, sample_dir)),
    )


def test_full_rule_plan_inlines_lexicon_once(spark, awkward_dir):
    lexicon_df = spark.createDataFrame([("telltale", 10)], LEXICON_SCHEMA)
    work = Workspace(spark, awkward_dir)
    assert (
        _explain_plan(
            FullRuleScorer(lexicon_df, work.modifiers()).score(work.archive(), "text")
        ).count("telltale")
        == 1
    )


def test_history_lines_are_parsed_once_and_aggregated_before_shuffle(spark, sample_dir):
    plan = _explain_plan(history.history_count_summary(spark, sample_dir))
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert plan.count("from_json(") == 1
    assert "partial_count" in pre_shuffle_plan
    assert "ReadSchema: struct<raw_line:string>" in pre_shuffle_plan


def test_newest_windows_prunes_text_column_and_avoids_global_sort(spark, sample_dir):
    plan = _explain_plan(archive.newest_windows(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "ReadSchema: struct<created_at:timestamp,sentiment:double>" in plan


def test_table_is_broadcast_only_within_row_limit(spark):
    with changed_settings(spark, LARGE_SCALE_CONF):
        assert "Broadcast" in _explain_plan(
            spark.range(100).join(broadcast_if_small(spark.range(10), limit=10), "id")
        )
        assert "Broadcast" not in _explain_plan(
            spark.range(100).join(broadcast_if_small(spark.range(11), limit=10), "id")
        )


def test_lexicon_join_splits_skewed_partitions(spark, awkward_dir):
    posts_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 50 > 0, 'good', 'bad ' || id) AS text"
    )
    with changed_settings(spark, LARGE_SCALE_CONF):
        scored_df = LexiconScorer(
            Workspace(spark, awkward_dir).lexicon(), inline_limit=0
        ).score(posts_df, "text")
        rows = scored_df.collect()
    assert len(rows) == 30_000 and all(
        (row.sentiment > 0) == (row.text == "good") for row in rows
    )
    assert "skew=true" in _explain_plan(scored_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_splits_hot_key_without_adaptive_execution(spark, how):
    skewed_df = spark.range(32_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 101, 7)) AS key"
    )
    lookup_df = spark.range(160).selectExpr("id % 80 AS key", "id AS value")
    settings = {
        **LARGE_SCALE_CONF,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 64,
    }
    with changed_settings(spark, settings):
        joined_df = skew_join(skewed_df, lookup_df, "key", how, rows_per_key=500)
        partition_sizes = [
            row["count"]
            for row in collect_rows(
                joined_df.select(spark_partition_id().alias("n")).groupBy("n").count()
            )
        ]
        assert_same_rows(
            collect_rows(joined_df), collect_rows(skewed_df.join(lookup_df, "key", how))
        )
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_lateness_sweep_without_broadcast_matches_reference_sql(spark, awkward_dir):
    sweep_df = sweep_lateness(
        Workspace(spark, awkward_dir).messages(), broadcast_limit=0
    )
    assert_same_rows(
        collect_rows(sweep_df), run_sql(live_sql.LATENESS_SWEEP, awkward_dir)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_df = (
        BloomFilter(spark.range(100), words=100)
        .mark(spark.range(10_000), "id")
        .filter("passes")
    )
    assert matched_df.filter("id < 100").count() == 100 and matched_df.count() < 400


def test_window_extremes_treat_signed_zeros_as_equal(spark):
    posts_df = spark.createDataFrame(
        [(0, 2, 0.0), (0, 1, -0.0), (30, 4, -0.0), (30, 3, 0.0)],
        "at INT, id INT, s DOUBLE",
    )
    columns = (
        "timestamp_seconds(at) AS timestamp",
        "id AS record_id",
        "'' AS text",
        "s AS sentiment",
    )
    extremes_df = find_extreme_posts(posts_df.coalesce(1).selectExpr(*columns)).orderBy(
        "start"
    )
    assert [
        (row["min_record_id"], row["max_record_id"])
        for row in collect_rows(extremes_df)
    ] == [(1, 1), (3, 3)]


def test_collector_streams_with_lookup_tables_too_large_to_inline(spark, awkward_dir):
    work = Workspace(spark, awkward_dir)
    collector = Collector(
        Tracker(work.phrases(), inline_limit=0),
        LexiconScorer(work.lexicon(), inline_limit=0),
    )
    folder = HistoryFolder(spark, work.place("history"))
    collect_history(work.feed(), collector, folder, work.run()).awaitTermination()
    records_df = folder.records(with_text=True).select("timestamp", "text", "sentiment")
    assert_same_rows(
        collect_rows(records_df), run_sql(feed_sql.COLLECTED_RECORDS, awkward_dir)
    )


def test_salting_frequent_hashtags_preserves_results(spark, awkward_dir):
    with changed_settings(spark, LARGE_SCALE_CONF):
        salted_rows = collect_rows(
            propagate_sentiment(Workspace(spark, awkward_dir).archive(), sets_per_key=2)
        )
    assert_same_rows(salted_rows, run_sql(archive_sql.HASHTAG_SENTIMENT, awkward_dir))


def test_post_with_thousands_of_hashtags_is_not_exploded_into_pairs(spark):
    text = " ".join(f"#tag{i}" for i in range(5000))
    posts_df = spark.createDataFrame(
        [(text, 0.5), ("#tag1 #other", 0.5)], "text STRING, sentiment DOUBLE"
    )
    rows_by_hashtag = {
        row["hashtag"]: row
        for row in collect_rows(propagate_sentiment(posts_df, steps=2))
    }
    assert [
        rows_by_hashtag[tag]["neighbours"] for tag in ("tag0", "tag1", "other")
    ] == [4999, 5000, 1]
    assert all(
        row["smoothed_sentiment"] == pytest.approx(0.5)
        for row in rows_by_hashtag.values()
    )


def test_distinct_hashtag_sets_share_bitmask_words(spark):
    sample = random.Random(0).sample
    posts = [
        (" ".join(f"#tag{i}" for i in sample(range(1000), 200)), 0.5)
        for _ in range(600)
    ]
    _, members_df = build_hashtag_graph(
        spark.createDataFrame(posts, "text STRING, sentiment DOUBLE")
    )
    # 1,000 hashtags need 16 bitmask words, plus up to one per sorted partition. Pairs would need 200 rows per member.
    assert build_neighbour_masks(members_df).count() <= 600 * 200 * 24
