"""Tests for inline and join-based phrase matching against a pure Python reference implementation."""

import pytest

from moodtide.operators.tracking import Tracker
from moodtide.sources.dataset import Dataset
from moodtide.sources.words import phrases_from_list
from tests.awkward_dataset import PHRASES
from tests.helpers import collect_rows

PHRASE_LISTS = {
    "overlapping": [phrase for _, _, phrase in PHRASES]
    + ["xzorvikx", "zorvik good", "goodbad a", "😀", "e"],
    "only blank": [" ", ""],
}


@pytest.mark.parametrize("inline_limit", [100, 0], ids=["inline", "joined"])
@pytest.mark.parametrize("phrases", PHRASE_LISTS.values(), ids=PHRASE_LISTS)
def test_phrase_matches_when_text_contains_all_terms(
    spark, awkward_dir, phrases, inline_limit
):
    posts = Dataset(spark, awkward_dir).archive().select("text")
    tracker = Tracker(phrases_from_list(spark, phrases), inline_limit)

    def find_phrase_ids(text: str | None) -> list[int]:
        terms_by_id = {
            phrase_id: phrase.lower().split()
            for phrase_id, phrase in enumerate(phrases, 1)
        }
        return [
            phrase_id
            for phrase_id, terms in terms_by_id.items()
            if terms and text and all(t in text.lower() for t in terms)
        ]

    tagged = collect_rows(tracker.tag(posts, "text"))
    flagged = collect_rows(tracker.flag(posts, "text"))
    assert len(tagged) == len(flagged) == posts.count()
    assert all(
        sorted(match["phrase_id"] for match in row["matches"])
        == find_phrase_ids(row["text"])
        for row in tagged
    )
    assert all(row["tracked"] is bool(find_phrase_ids(row["text"])) for row in flagged)
