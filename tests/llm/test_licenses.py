"""Test patience alignment and license scanning on synthetic documents."""

from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from moodtide.llm import queries
from moodtide.llm.license_templates import TEMPLATES, LicenseTemplate
from moodtide.llm.licenses import scan_licenses
from moodtide.llm.patience import align, longest_increasing_subsequence
from tests.helpers import collect_column, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, bag, documents, generate_text

MIT = TEMPLATES[0].text
NOTICE = "Released under the MIT License."
# Maps each text to its expected licenses, best match first.
LICENSE_CASES = {
    "# "
    + MIT.upper().replace("\n", "\n# ").replace('"SOFTWARE"', "“SOFTWARE”"): ["MIT"],
    MIT.replace("Software", "Materials").replace(
        "free of charge", "at no cost at all"
    ): ["MIT"],
    "Distributed under the MIT licence": ["MIT"],
    f"{NOTICE} {NOTICE}\n{NOTICE}": ["MIT"] * 3,
    f"All rights reserved. {generate_text(1, 30_000)} Licensed under CC BY-NC 4.0": [
        "CC-BY-NC-4.0",
        TEMPLATES[10].license,
    ],
    "Released under the Zorvik License.": [],
    "Licensed under the Apache License, Version 1.0.": [],
    f" {generate_text(2, 9)} ".join(NOTICE.split()): [],
    " ".join(sorted(MIT.split())): [],
    MIT[: len(MIT) // 2]: [],
}


@given(st.lists(st.integers(0, 20), unique=True, max_size=9))
def test_longest_increasing_subsequence_is_valid_and_optimal(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(subsequence))
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignment_matches_equal_words_in_order_and_is_maximal(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    for (i, j), (next_i, next_j) in pairwise(
        [(-1, -1), *pairs, (len(left), len(right))]
    ):
        assert (
            i < next_i
            and j < next_j
            and not set(left[i + 1 : next_i]) & set(right[j + 1 : next_j])
        )
    assert len(align(left, left)) == len(left)


def test_alignment_prefers_unique_words_as_anchors():
    assert align("aaXbYb", "XbYbaa") == [(2, 0), (3, 1), (4, 2), (5, 3)]


def test_detects_each_template_with_correct_license_and_offset(spark):
    texts = [
        f"{generate_text(1, 50)} {template.text} {generate_text(2, 50)}"
        for template in TEMPLATES
    ]
    rows = collect_rows(
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    actual = [
        [
            (match["license"], match["coverage"], match["first_word"])
            for match in row["matches"]
        ]
        for row in rows
    ]
    assert actual == [[(template.license, 1.0, 50)] for template in TEMPLATES]


def test_detects_reworded_and_repeated_licenses_without_false_positives(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(LICENSE_CASES))).orderBy(
        "doc_id"
    )
    assert [
        [match["license"] for match in matches]
        for matches in collect_column(scanned_df, "matches")
    ] == list(LICENSE_CASES.values())


def test_query_finds_license_notices_in_sample_corpus(spark, sample_dir, sample_rows):
    notices = {template.text: template.license for template in TEMPLATES}
    notices = {" ".join(text.split()): name for text, name in notices.items()}
    actual = collect_column(
        queries.license_findings(spark, sample_dir).orderBy("doc_id"), "matches"
    )
    expected = [
        {name for notice, name in notices.items() if notice in text}
        for _, text in sample_rows
    ]
    assert (
        any(expected)
        and [
            {m["license"] for m in matches if m["coverage"] == 1} for matches in actual
        ]
        == expected
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert bag(scan_licenses(odd_docs), "license", "coverage") == {
        (None, 0.0): len(EDGE_CASE_DOCUMENTS)
    }
    assert bag(
        scan_licenses(odd_docs, [LicenseTemplate("Own", "the end")]).dropna(), "doc_id"
    ) == {(2**62,): 1}
    assert scan_licenses(no_docs).isEmpty()
