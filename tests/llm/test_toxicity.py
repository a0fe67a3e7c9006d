"""Test toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import math
import zlib

import pytest

from moodtide.llm import queries
from moodtide.llm.toxicity import ToxicityFilter
from tests.helpers import collect_column, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, bag, documents, generate_text

# Maps each text to the expected total weight of its matched terms.
TOXICITY_CASES = {
    "You IDIOT!!!": 1.0,
    "you 1d10t, you $tupid! lo5er, you 1oser": 1.0 + 0.8 + 0.8 + 0.8,
    "іdіоt and ｍｏｒｏｎ and 𝐬𝐜𝐮𝐦": 3.0,
    "id​i­ot and m̶o̶r̶o̶n̶": 2.0,
    "worthle$$ idiot$$$": 1.5,
    "shut \n- up": 0.5,
    "an oxymoron, idiotypes and scummy ponds": 0.0,
    "the trash can is idiot-proof": 0.0,
    "trash, trash can": 0.5,
    "call 10537 now": 0.0,
    f"{generate_text(1, 20_000)} idiot": 1.0,
}


def test_terms_match_whole_normalized_words_outside_exception_phrases(spark):
    model = ToxicityFilter()
    rows = collect_rows(
        model.score(documents(spark, enumerate(TOXICITY_CASES))).orderBy("doc_id")
    )
    assert [
        row["density"] * math.sqrt(row["n_words"] + 20) for row in rows
    ] == pytest.approx(list(TOXICITY_CASES.values()))
    assert all(
        row["score"] == row["density"] / (row["density"] + model.threshold)
        for row in rows
    )
    assert rows[0]["score"] > 0.5 > rows[-1]["score"] > 0


def test_fit_learns_toxic_words_and_ignores_benign_words_in_duplicated_text(spark):
    clean_texts = [generate_text(seed, 40) for seed in range(200)]
    toxic_texts = [
        f"{generate_text(seed, 20)} Zorblat! {generate_text(-seed, 20)}"
        for seed in range(300, 320)
    ]
    docs = documents(
        spark,
        enumerate([*clean_texts, *toxic_texts, *["a quiet heron is a zorblat"] * 20]),
    )
    model = ToxicityFilter({}).fit(
        docs, docs.selectExpr("doc_id", "int(doc_id >= 200) AS toxic")
    )
    assert list(model.weights.values()) == [1.0]
    unseen_docs = documents(spark, [(1, "what a z0rbl4t"), (2, "a quiet heron")])
    assert collect_column(model.keep_clean(unseen_docs), "doc_id") == [2]


def test_stems_match_short_suffixes_unless_whole_word_or_exception_applies(spark):
    model = ToxicityFilter({"zorb*": 0.5, "zorb": 2.0, "zorbak*": 1.0}, ["zorbs float"])
    cases = {
        "Z0RBED!": 0.5,
        "zorb": 2.0,
        "zorbaks": 1.0,
        "zorbness": 0.5,
        "zorbology absorb": 0,
        "zorbs float": 0,
    }
    rows = collect_rows(
        model.score(documents(spark, enumerate(cases))).orderBy("doc_id")
    )
    assert [
        row["density"] * math.sqrt(row["n_words"] + 20) for row in rows
    ] == pytest.approx(list(cases.values()))


def test_fit_learns_stem_from_rare_variants_unless_one_text_dominates(spark):
    suffixes = [vowel + consonant for vowel in "aeou" for consonant in "dkmn"]
    clean_texts = [generate_text(seed, 40) for seed in range(200)]
    toxic_texts = [
        f"{generate_text(300 + seed, 40)} grumf{suffix}"
        for seed, suffix in enumerate(suffixes)
    ]
    benign_stem_texts = [" ".join(f"heron{suffix}" for suffix in suffixes)] * 10 + [
        "herons",
        "heronry",
    ]
    docs = documents(spark, enumerate([*clean_texts, *toxic_texts, *benign_stem_texts]))
    model = ToxicityFilter({}).fit(
        docs, docs.selectExpr("doc_id", "int(doc_id >= 200) AS toxic")
    )
    unseen_docs = documents(spark, [(1, "what a grumfix"), (2, "a quiet heronad")])
    assert collect_column(model.keep_clean(unseen_docs), "doc_id") == [2]


def test_toxicity_query_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    scores = queries.toxicity_scores(spark, sample_dir)
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in collect_rows(scores)
    )
    confusion_matrix = bag(
        scores.filter("held_out").join(labels, "doc_id"), "toxic", "predicted"
    )
    assert (
        confusion_matrix[0, 1] == 0 and confusion_matrix[1, 1] > confusion_matrix[1, 0]
    )

    queries.read_corpus_table(spark, sample_dir).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels = labels.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert bag(queries.toxicity_scores(spark, str(tmp_path))) == bag(scores)


def test_handles_edge_case_rows_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame(
        [(1, 1), (2, 0), (6, 0), (6, None), (None, 1), (99, 1)],
        "doc_id LONG, toxic INT",
    )
    assert (
        ToxicityFilter().fit(no_docs, labels)
        == ToxicityFilter().fit(odd_docs, labels)
        == ToxicityFilter()
    )
    for model in (ToxicityFilter(), ToxicityFilter({}, ())):
        assert bag(model.score(odd_docs), "score") == {(0.0,): len(EDGE_CASE_DOCUMENTS)}
    assert ToxicityFilter().score(no_docs).isEmpty()
