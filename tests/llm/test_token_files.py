"""Test directly addressable codes, and check the word-by-word encoder and token files against the tokenizers library."""

import mmap
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from moodtide.llm import queries, token_ids
from moodtide.llm.addressable_codes import DirectlyAddressableCodes, encode
from moodtide.llm.token_files import Shard, TokenStore
from moodtide.llm.token_ids import DocumentTokenizer, resolve_tokenizer_path
from tests.helpers import collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, bag, reference_token_ids

TRICKY_PARTS = [
    *" .,'\n\x1c\xa0́aAsTéÉßΣİ1_",
    "'re",
    "<|endoftext|>",
    "<|EndOfText|>",
    "word",
]


@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=64,
    ),
    st.sampled_from([1, 8, 33]),
    st.sampled_from([None, [32], [8, 8, 8, 8], [1, 2, 13, 16]]),
)
def test_codes_round_trip_with_random_access(numbers, repeats, widths):
    values = np.array(numbers * repeats, np.uint32)
    codes = DirectlyAddressableCodes(encode(values, widths))
    indices = np.random.default_rng(0).permutation(len(values))
    assert len(codes) == len(values)
    assert np.array_equal(codes.at(indices), values[indices])
    assert np.array_equal(
        codes.between(len(values) // 3, len(values)), values[len(values) // 3 :]
    )


def test_codes_compress_small_values_and_reject_invalid_input():
    values = (
        np.random.default_rng(0).zipf(1.5, 100_000).clip(max=50_000).astype(np.uint32)
    )
    assert len(encode(values)) < len(encode(values, [8, 8])) / 1.5
    with pytest.raises(ValueError, match="does not fit"):
        encode(values, [4, 4])
    with pytest.raises(IndexError):
        DirectlyAddressableCodes(encode(values)).at([100_000])


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_WORDS", 50)
    tokenizer = DocumentTokenizer.from_file(resolve_tokenizer_path(name), end_id=7)
    encoder = tokenizer.encoder()
    reference = Tokenizer.from_str(tokenizer.definition)

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TRICKY_PARTS) | st.text(max_size=2)).map("".join),
            max_size=3,
        )
    )
    def assert_matches_reference(texts):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder([text.encode() for text in texts])
        ]
        assert actual == [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    assert_matches_reference()


def test_token_file_digests_match_reference_tokenizer(spark, sample_dir, sample_rows):
    expected_ids = reference_token_ids((text for _, text in sample_rows), end_id=2)
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert bag(queries.token_file_digests(spark, sample_dir)) == Counter(
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, _), ids, offset in zip(sample_rows, expected_ids, offsets)
    )


def test_token_store_sorts_edge_case_rows_and_supports_random_access(
    spark, odd_docs, tmp_path
):
    store = TokenStore(spark, str(tmp_path / "tokens [1]")).write(
        odd_docs, queries.load_word_tokenizer(2), shard_tokens=300
    )
    rows = collect_rows(store.read().orderBy("start"))
    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    assert [row["doc_id"] for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert Counter((r["doc_id"], *r["ids"]) for r in rows) == Counter(
        (doc_id, *ids) for doc_id, ids in zip(doc_ids, reference_token_ids(texts, 2))
    )
    assert [row["start"] for row in rows[1:]] == list(
        accumulate(row["n_tokens"] for row in rows[:-1])
    )

    all_tokens = [token for row in rows for token in row["ids"]]
    positions_df = spark.range(-7, len(all_tokens) + 50, 7).toDF("position")
    assert bag(store.tokens_at(positions_df.union(positions_df))) == Counter(
        list(enumerate(all_tokens))[::7]
    )
    for shard in collect_rows(store.index()):
        with (tmp_path / "tokens [1]" / "shards" / shard["file"]).open("rb") as file:
            codes = Shard(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)).codes
        assert codes.at([len(codes) // 2]) == [
            all_tokens[shard["first"] + shard["tokens"] // 2]
        ]


def test_empty_input_writes_empty_store_that_rejects_overwrite(
    spark, no_docs, tmp_path
):
    store = TokenStore(spark, str(tmp_path / "tokens")).write(
        no_docs, queries.load_word_tokenizer(2)
    )
    assert store.read().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(no_docs, queries.load_word_tokenizer(2))
