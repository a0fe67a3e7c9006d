"""Test the corpus pipeline per stage and end to end. The toxic text is synthetic test data."""

import pytest

import corpus_pipeline
from moodtide.llm.queries import read_corpus_table
from moodtide.llm.staging import store
from tests.helpers import collect_column, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, bag, documents
from tests.llm.test_packing import assert_valid_packing

STAGES = dict(corpus_pipeline.STAGES)
# The IDs each stage keeps when given all the edge-case documents. None of the documents is in a trusted language.
EXPECTED_EDGE_CASE_IDS = {
    "toxicity": [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS],
    "quality": [],
    "exact_dedup": [3, 4, -5, 6, 6, None, 7, 2**62, 8],
    "near_dedup": [1, 2, 3, 4, -5, 6, 6, None, None, 7, 2**62, 8],
}


@pytest.fixture(scope="module")
def good_texts(spark, sample_dir) -> list[str]:
    labelled_df = read_corpus_table(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    clean_df = labelled_df.filter(
        "quality = 1 AND toxic = 0 AND n_chars > 2000"
    ).orderBy("n_chars")
    return collect_column(clean_df, "text")[::20]


def test_each_stage_removes_only_its_target_document(spark, sample_dir, good_texts):
    first, second, third, *_ = good_texts
    bad_doc_by_stage = {
        "toxicity": (100, f"{first} you stupid 1d10t, worthless scum, pathetic moron"),
        "quality": (101, " | ".join(second.split())),
        "exact_dedup": (102, third.replace(" ", "", 1)),
        "near_dedup": (103, f"{first} and one more line"),
    }
    docs = documents(spark, [*enumerate(good_texts), *bad_doc_by_stage.values()])
    for name, (doc_id, _) in bad_doc_by_stage.items():
        filtered_df = store(STAGES[name](spark, docs, sample_dir))
        assert filtered_df.schema == docs.schema and bag(filtered_df) == bag(
            docs.filter(docs.doc_id != doc_id)
        )
        docs = filtered_df


@pytest.mark.parametrize("name", EXPECTED_EDGE_CASE_IDS)
def test_stage_handles_edge_cases_and_empty_input(
    spark, sample_dir, odd_docs, no_docs, name
):
    actual_ids = collect_column(STAGES[name](spark, odd_docs, sample_dir), "doc_id")
    assert sorted(actual_ids, key=str) == sorted(EXPECTED_EDGE_CASE_IDS[name], key=str)
    assert STAGES[name](spark, no_docs, sample_dir).collect() == []


def test_pipeline_packs_deduplicated_high_quality_documents(
    spark, sample_dir, sample_rows
):
    rows = collect_rows(corpus_pipeline.run(spark, sample_dir))
    packed_ids = {row["doc_id"] for row in rows}
    retained_docs = [
        (doc_id, text) for doc_id, text in sample_rows if doc_id in packed_ids
    ]
    assert_valid_packing(rows, retained_docs)
    assert (
        len({text for _, text in retained_docs})
        == len(retained_docs)
        > len(sample_rows) / 2
    )
    assert packed_ids.isdisjoint(
        collect_column(
            read_corpus_table(spark, sample_dir, "labels").filter("quality = 0"),
            "doc_id",
        )
    )
