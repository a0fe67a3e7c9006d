"""Test the base quality rules against a Python reference and the likelihood ratio against held-out labels."""

import math
from collections import Counter

import pytest

from moodtide.llm import queries
from moodtide.llm.labels import is_held_out, sample_labelled_texts
from moodtide.llm.quality import QualityFilter, ngram_buckets
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    bag,
    documents,
    generate_text,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BOUNDARY_DOCUMENTS = [
    (30, generate_text(6, 19)),
    (31, generate_text(6, 20)),
    (32, "a " * 8),
    (33, "a " * 9),
    (34, f"{generate_text(7, 9)} {generate_text(8, 42)} {generate_text(7, 9)}"),
    (35, f"{generate_text(7, 9)} {generate_text(8, 41)} {generate_text(7, 9)}"),
    (36, "one\none\n one\none\r\n \n \n\n\nOne #*$%&|<> @!"),
]


def _expected_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_quality_query_matches_reference_metrics_and_held_out_labels(
    spark, sample_dir, sample_rows
):
    results_df = queries.quality_results(spark, sample_dir)
    assert bag(results_df, *BASE_COLUMNS) == Counter(
        _expected_base_metrics(*row) for row in sample_rows
    )
    held_out_df = results_df.join(
        queries.read_corpus_table(spark, sample_dir, "labels").filter(is_held_out()),
        "doc_id",
    )
    assert bag(held_out_df.filter("NOT base_failed"), "quality", "kept").keys() == {
        (1, True),
        (0, False),
    }


def test_only_base_rules_apply_without_trusted_documents(spark, no_docs):
    docs = documents(spark, EDGE_CASE_DOCUMENTS + BOUNDARY_DOCUMENTS)
    model = QualityFilter.fit(no_docs, docs)
    expected = [
        _expected_base_metrics(*row) for row in EDGE_CASE_DOCUMENTS + BOUNDARY_DOCUMENTS
    ]
    assert bag(model.judge(docs)) == Counter(
        (*metrics, not metrics[-1], 0.0) for metrics in expected
    )
    assert bag(model.keep_good(docs), "doc_id") == Counter(
        metrics[:1] for metrics in expected if not metrics[-1]
    )
    assert QualityFilter.fit(docs, no_docs).judge(no_docs).isEmpty()


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    good_texts = [generate_text(seed, 200) for seed in range(4)]
    junk_text = " | ".join(generate_text(9, 400).split())
    raw_df = documents(spark, enumerate([*good_texts, junk_text]))
    model = QualityFilter.fit(raw_df.filter("doc_id < 3"), raw_df, buckets=4096)

    def count_buckets(*texts: str) -> Counter:
        return Counter(
            bucket
            for text in texts
            for bucket in ngram_buckets(text.encode(), 4096).tolist()
        )

    trusted_counts = count_buckets(*good_texts[:3])
    raw_counts = count_buckets(*good_texts, junk_text)
    scale = trusted_counts.total() / raw_counts.total()
    for row, text in zip(
        collect_rows(model.judge(raw_df).orderBy("doc_id")),
        [*good_texts, junk_text],
        strict=True,
    ):
        log_ratios = [
            math.log((trusted_counts[b] + 10) / (raw_counts[b] * scale + 10))
            for b in count_buckets(text).elements()
        ]
        assert (row["log_ratio"], row["kept"]) == (
            pytest.approx(sum(log_ratios) / len(log_ratios)),
            text != junk_text,
        )


def test_labelled_sample_respects_max_examples_and_ignores_nulls(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = spark.range(2000).selectExpr(
        "nullif(id DIV 2, 0) AS doc_id", "if(id < 1000, id % 2, NULL) AS quality"
    )
    assert bag(sample_labelled_texts(docs, labels, "quality"), "label") == {
        (True,): 499
    }
    assert sample_labelled_texts(
        docs, labels, "quality", max_examples=50
    ).count() in range(25, 51)
