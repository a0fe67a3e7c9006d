"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtide.llm import queries, queries_sql
from moodtide.llm.components import connected_components
from moodtide.llm.jaccard_join import JaccardJoin
from moodtide.llm.partenum import PartEnum
from tests.helpers import assert_same_rows, collect_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    bag,
    documents,
    generate_text,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def _shingles(text: str | None) -> frozenset:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def _find_similar_pairs(sets: list[frozenset]) -> dict[tuple[int, int], float]:
    pairs = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )
    return {
        (i, j): overlap / (size_sum - overlap)
        for i, j, overlap, size_sum in pairs
        if overlap and 100 * overlap >= 75 * (size_sum - overlap)
    }


def _find_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return component_by_node


def expected_components(rows: list[tuple]) -> Counter:
    """Compute the expected ``(doc_id, n_shingles, component_id)`` of each row by brute force."""
    sets = [_shingles(text) for _, text in rows]
    components = _find_connected_components(range(len(rows)), _find_similar_pairs(sets))
    component_ids = (
        min({rows[member][0] for member in components[i]} - {None}, default=None)
        for i in range(len(rows))
    )
    return Counter(zip((doc_id for doc_id, _ in rows), map(len, sets), component_ids))


def _make_near_duplicate_texts() -> list[str]:
    """Generate edited, truncated and extended copies near the similarity threshold.

    Also includes a chain of overlapping texts, and texts that are mostly shared boilerplate.
    """
    rng, texts = random.Random(1), []
    for seed, (length, num_copies) in enumerate(
        [(6, 10), (12, 20), (36, 30), (68, 30), (130, 120), (600, 10)]
    ):
        for _ in range(num_copies):
            words = generate_text(
                seed, length + rng.randint(-length // 5 - 1, length // 5 + 1)
            ).split()
            for _ in range(rng.randint(0, length // 30)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["the", "of", str(rng.random())]
                )
            texts.append(" ".join(words))
    source_words = generate_text(20, 600).split()
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 500, 12)
    ]
    texts += [
        f"{generate_text(30, 40)} {generate_text(seed, seed % 15)}"
        for seed in range(100, 160)
    ]
    rng.shuffle(texts)
    return [*texts, "Few Words", "few  words", "few words more", "É", "é"]


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 300),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(9, 10), Fraction(1)]),
    st.sampled_from([(3, 1), (1, 0), (4, 1), (5, 2)]),
    st.sampled_from([0, 3, 20]),
    st.integers(0, 2**32),
)
def test_pair_at_threshold_shares_signature_within_bounds(
    overlap, threshold, scheme_params, skew_bits, seed
):
    rng = np.random.default_rng(seed)
    scheme = PartEnum(threshold, *scheme_params)
    union_size = int(overlap / threshold)
    shingles = rng.integers(2 ** (64 - skew_bits), size=union_size, dtype=np.uint64)
    counts = rng.integers(1, 5, union_size)
    counts[:overlap] += 1 + seed % 9
    in_left = rng.random(union_size) < rng.random()
    signature_bounds, allowance = [], 0
    for members in (
        in_left | (np.arange(union_size) < overlap),
        ~in_left | (np.arange(union_size) < overlap),
    ):
        shared = members & (counts > 1)
        signature_bounds.append(
            dict(
                zip(*scheme.sign(shingles[shared], counts[shared], int(members.sum())))
            )
        )
        allowance += scheme.allowance(members.sum(), shared.sum())
    left, right = signature_bounds
    assert any(
        max(left[signature], right[signature]) <= allowance
        for signature in left.keys() & right.keys()
    )


def test_finds_all_similar_pairs_with_small_blocks_and_tiles(spark):
    rows = list(enumerate(_make_near_duplicate_texts()))
    join = JaccardJoin(documents(spark, rows), block_shingles=500, tile_rows=4)
    assert bag(join.components(), *RESULT_COLUMNS) == expected_components(rows)

    set_id_by_doc = {
        row["doc_id"]: row["set_id"] for row in collect_rows(join.membership())
    }
    pairs = _find_similar_pairs([_shingles(text) for _, text in rows]).items()
    expected = {
        (*sorted([set_id_by_doc[a], set_id_by_doc[b]]), similarity)
        for (a, b), similarity in pairs
        if similarity < 1
    }
    assert 0.75 in {similarity for *_, similarity in expected} and bag(
        join.links()
    ) == Counter(expected)


def test_handles_large_duplicate_groups_with_shared_boilerplate(spark):
    boilerplate = generate_text(1, 12)
    base_text = generate_text(2, 60)
    texts = [
        f"{boilerplate} {[generate_text(3, 40), f'{base_text} {n}', generate_text(n + 9, 12)][n % 3]}"
        for n in range(9000)
    ]
    components = JaccardJoin(documents(spark, enumerate(texts))).components()
    assert bag(components, "doc_id", "component_id") == Counter(
        (n, n if n % 3 == 2 else n % 3) for n in range(9000)
    )


def test_query_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_rows):
    assert bag(
        queries.near_duplicate_groups(spark, sample_dir), *RESULT_COLUMNS
    ) == expected_components(sample_rows)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert bag(
        JaccardJoin(documents(spark, rows)).components(), *RESULT_COLUMNS
    ) == expected_components(rows)


def test_connected_components_on_graph_split_across_tasks(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((-1, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(100)
    ]
    actual = defaultdict(set)
    for row in collect_rows(
        connected_components(
            spark.createDataFrame(edges, "a LONG, b LONG"), edges_per_task=100
        )
    ):
        actual[row["component"]].add(row["node"])
    expected = _find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert all(expected[component] == nodes for component, nodes in actual.items())
    assert sum(map(len, actual.values())) == len(expected)


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    documents(spark, EDGE_CASE_DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (sample_dir, str(tmp_path)):
        assert_same_rows(
            collect_rows(queries.near_duplicate_groups(spark, data_dir)),
            run_sql(queries_sql.NEAR_DUPLICATE_GROUPS_SQL, data_dir),
        )
