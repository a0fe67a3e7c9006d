"""Test exact deduplication against the reference SQL and on edge cases."""

import re

from pyspark.sql.functions import col

from moodtide.llm import queries, queries_sql
from moodtide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from moodtide.llm.staging import BloomFilter
from tests.helpers import assert_same_rows, collect_rows, run_sql
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, bag, documents

COMMON_PREFIX = "the same beginning " * 10
NEAR_DUPLICATES = [
    (20, "a b c"),
    (21, "a\tb\nc"),
    (22, "abc"),
    (23, "a\xa0bc"),
    (24, "A b c"),
    (25, f"{COMMON_PREFIX}x"),
    (26, f"{COMMON_PREFIX}y"),
    (27, f"{COMMON_PREFIX} y"),
]


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    documents(spark, EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (sample_dir, str(tmp_path)):
        assert_same_rows(
            collect_rows(queries.exact_duplicate_groups(spark, data_dir)),
            run_sql(queries_sql.EXACT_DUPLICATE_GROUPS_SQL, data_dir),
        )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = documents(
        spark,
        [
            *NEAR_DUPLICATES,
            (20, "a b c"),
            (20, "other"),
            (None, "a b c"),
            (1, None),
            (2, " "),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.schema == docs.schema
    assert bag(deduped_df, "doc_id") == {
        (2,): 1,
        (20,): 2,
        (23,): 1,
        (24,): 1,
        (25,): 1,
        (27,): 1,
    }


def test_handles_skewed_group_without_python_udfs_or_window_functions(spark, capsys):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, string(id), 'copy') AS text"
    )
    result = find_exact_duplicates(docs)
    assert bag(result, "group_size", "kept") == {
        (1, True): 10_000,
        (20_000, True): 1,
        (20_000, False): 19_999,
    }
    result.explain()
    assert not re.search("Python|Arrow|Window", capsys.readouterr().out)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_until_saturated(
    spark,
):
    for num_words, expected_false_positives in ((1 << 20, range(3)), (1, [9000])):
        marked_df = BloomFilter(spark.range(1000), num_words).mark(
            spark.range(10_000), "id"
        )
        hit_counts = bag(marked_df.filter("passes").select(col("id") < 1000))
        assert (
            hit_counts[True,] == 1000 and hit_counts[False,] in expected_false_positives
        )


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
