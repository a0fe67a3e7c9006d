"""Test token counts and n-best segmentations against exhaustive search and SentencePiece's unigram encoder."""

from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql.functions import size
from sentencepiece import SentencePieceProcessor

from moodtide.llm import n_best, queries
from moodtide.llm.piece_model import (
    SCORE_UNIT,
    ForwardTrie,
    PieceModel,
    get_piece_model,
)
from moodtide.llm.token_counts import count_tokens
from tests.helpers import collect_column, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, bag, documents

SHORT_TEXTS = [
    "",
    "a",
    "\n",
    "😀\x00",
    "the cat sat",
    "unbelievable",
    "to to to to",
    "  né,  là\n",
    "a b c d e f 1.",
]


@pytest.fixture(scope="module")
def model(piece_file) -> PieceModel:
    return get_piece_model(piece_file.read_bytes())


@pytest.fixture(scope="module")
def unigram_file(model, piece_file, tmp_path_factory):
    """Write a unigram model with the same pieces and log probabilities, so SentencePiece segments with Viterbi."""
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model_proto = model_pb2.ModelProto.FromString(piece_file.read_bytes())
    model_proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(model_proto.pieces, model.scores):
        piece.score = score * SCORE_UNIT
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model_proto.SerializeToString())
    return path


def _enumerate_segmentations(text: str, model: PieceModel) -> Iterator[list[int]]:
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        piece = text[:length]
        if piece in model.ids or length == 1:
            prefix_ids = (
                [model.ids[piece]]
                if piece in model.ids
                else [model.byte_ids[byte] for byte in piece.encode()]
            )
            yield from (
                prefix_ids + suffix_ids
                for suffix_ids in _enumerate_segmentations(text[length:], model)
            )


@pytest.mark.parametrize("n", [1, 3, 12])
def test_n_best_matches_exhaustive_search(spark, model, piece_file, n):
    encodings = n_best.encode(documents(spark, enumerate(SHORT_TEXTS)), piece_file, n)
    rows = collect_rows(
        n_best.explode_segmentations(encodings)
        .withColumn("text", n_best.decode_ids("ids", piece_file))
        .orderBy("rank")
    )
    for doc_id, text in enumerate(SHORT_TEXTS):
        paths = _enumerate_segmentations(text and f" {text}", model)
        scores = {
            tuple(path): sum(model.scores[piece] for piece in path) * SCORE_UNIT
            for path in paths
        }
        doc_rows = [row for row in rows if row["doc_id"] == doc_id]
        assert [row["score"] for row in doc_rows] == sorted(
            scores.values(), reverse=True
        )[:n]
        assert all(
            (scores.pop(tuple(row["ids"])), text) == (row["score"], row["text"])
            for row in doc_rows
        )


def test_queries_match_sentencepiece_unigram_encoder(
    spark, sample_dir, sample_rows, model, unigram_file
):
    processor = SentencePieceProcessor(model_file=str(unigram_file))
    rows = collect_rows(queries.best_segmentations(spark, sample_dir).orderBy("doc_id"))
    counts = collect_column(
        queries.document_token_counts(spark, sample_dir).orderBy("doc_id"), "n_tokens"
    )
    assert counts == [len(row["ids"]) for row in rows] and all(
        row["round_trip"] for row in rows
    )
    reference_ids = [processor.encode(text) for _, text in sample_rows]
    # SentencePiece sums scores in single precision, so it may pick a slightly suboptimal path for long texts.
    for row, ids in zip(rows, reference_ids, strict=True):
        assert (
            0
            <= row["score"] - sum(model.scores[piece] for piece in ids) * SCORE_UNIT
            < 0.1
        )
    assert sum(
        count == len(ids) for count, ids in zip(counts, reference_ids)
    ) > 0.99 * len(rows)


def test_loading_unigram_model_preserves_scores(model, unigram_file):
    assert PieceModel(unigram_file.read_bytes()).scores == pytest.approx(
        model.scores, abs=2
    )


def test_trie_scores_shared_prefix_once(model):
    trie = ForwardTrie(model)
    nodes = trie.terminals([" walk", " walking", " walked", " walk"])
    assert len(trie) == 1 + len(" walking") + len("ed") and nodes[0] == nodes[3]
    assert [trie.counts[node] for node in nodes] == [1, 1, 1, 1]


def test_edge_cases_round_trip_and_token_counts_match_with_minimal_trie(
    odd_docs, piece_file
):
    encodings = n_best.encode(odd_docs, piece_file)
    decoded_df = encodings.select(
        "doc_id", n_best.decode_ids("ids", piece_file).alias("text")
    )
    assert bag(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    counts = count_tokens(odd_docs, piece_file, trie_nodes=1)
    assert bag(counts, "doc_id", "n_tokens") == bag(
        encodings.select("doc_id", size("ids"))
    )


def test_decode_handles_nulls_control_ids_and_truncated_utf8(spark, model, piece_file):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, 2],), ([model.byte_ids[0xC3]],)], "ids ARRAY<INT>"
    ).coalesce(1)
    assert collect_column(
        ids_df.select(n_best.decode_ids("ids", piece_file).alias("text")), "text"
    ) == [None, "", "", "�"]


def test_handles_empty_input(no_docs, piece_file):
    assert (
        n_best.encode(no_docs, piece_file).collect()
        == count_tokens(no_docs, piece_file).collect()
        == []
    )
