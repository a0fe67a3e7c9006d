"""Test that sequence packing keeps every token, leaves no gaps and uses a near-optimal number of sequences."""

import math
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtide.llm import queries
from moodtide.llm.island import Island
from moodtide.llm.packing import EvolutionConfig, pack_documents, pack_pieces
from tests.helpers import collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, reference_token_ids

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def count_sequences(rows: list[dict], capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sorted_rows = sorted(rows, key=lambda row: (row["sequence_id"], row["offset"]))
    sequences = [
        list(pieces)
        for _, pieces in groupby(sorted_rows, lambda row: row["sequence_id"])
    ]
    for pieces in sequences:
        *offsets, end = accumulate((piece["length"] for piece in pieces), initial=0)
        assert [piece["offset"] for piece in pieces] == offsets and end <= capacity
    return len(sequences)


def assert_valid_packing(
    rows: list[dict], docs: list[tuple], capacity: int = 2048
) -> None:
    """Assert that the rows hold exactly the documents' pieces, in at most 1% more sequences than the lower bound."""
    expected = Counter()
    for (doc_id, _), ids in zip(
        docs, reference_token_ids((text for _, text in docs), end_id=0)
    ):
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = np.array(ids[start : start + capacity], "<u4")
            expected[doc_id, piece, start, len(chunk), zlib.crc32(chunk)] += 1
    assert (
        Counter(tuple(row[name] for name in PIECE_COLUMNS) for row in rows) == expected
    )
    assert count_sequences(rows, capacity) <= math.ceil(
        1.01 * sum(row["length"] for row in rows) / capacity
    )


def _best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining_capacities = sorted([*remaining_capacities, capacity])
        remaining_capacities[
            next(
                i
                for i, remaining in enumerate(remaining_capacities)
                if remaining >= length
            )
        ] -= length
        remaining_capacities = [
            remaining for remaining in remaining_capacities if remaining < capacity
        ]
    return len(remaining_capacities)


def _optimal_bin_count(lengths: list[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*bin_loads[:i], load + length, *bin_loads[i + 1 :]]))
            for bin_loads in packings
            for i, load in enumerate([*bin_loads, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9), st.integers(0, 99))
def test_offspring_are_valid_and_lower_bound_never_exceeds_optimum(lengths, seed):
    island = Island(np.array(lengths), 20, np.random.default_rng(seed))
    population = island.settle(3)
    bin_loads = island.fills(island.breed(population[0], population[-1]))
    assert (
        bin_loads.sum() == sum(lengths)
        and 0 < bin_loads.min()
        and bin_loads.max() <= 20
    )
    num_bins, _ = island.cost(island.evolve(population, 3, 10)[0])
    assert (
        island.fewest_bins()
        <= _optimal_bin_count(lengths, 20)
        <= num_bins
        <= _best_fit_decreasing(lengths, 20)
    )


def test_island_model_is_deterministic_and_beats_best_fit_decreasing_on_hard_input(
    spark,
):
    lengths = np.random.default_rng(0).integers(250, 500, 600).tolist()
    pieces = spark.createDataFrame(enumerate(lengths), "row LONG, length LONG")
    first, second = (
        collect_rows(
            pack_pieces(pieces, 1000, EvolutionConfig(pool_pieces=300)).orderBy("row")
        )
        for _ in range(2)
    )
    assert [row["length"] for row in first] == lengths and first == second
    assert count_sequences(first, 1000) < 0.97 * _best_fit_decreasing(lengths, 1000)


def test_query_packs_entire_corpus(spark, sample_dir, sample_rows):
    assert_valid_packing(
        collect_rows(queries.packed_sequences(spark, sample_dir)), sample_rows
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_valid_packing(
        collect_rows(
            pack_documents(odd_docs, queries.load_word_tokenizer(0), capacity=64)
        ),
        EDGE_CASE_DOCUMENTS,
        64,
    )
    assert pack_documents(no_docs, queries.load_word_tokenizer(0)).collect() == []
