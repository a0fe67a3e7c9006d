"""Tests for the scoring rules against hand-computed scores, and for the join fallback used for large word tables."""

import math

import pytest

from moodtide.operators.full_rules import FullRuleScorer
from moodtide.operators.scoring import LexiconScorer, RuleScorer
from moodtide.sources.dataset import Dataset
from moodtide.sources.words import LEXICON_SCHEMA, MODIFIER_SCHEMA, read_lexicon
from tests.helpers import assert_same_rows, collect_rows

LEXICON = {
    "good": 20,
    "bad": -30,
    "kind": 24,
    "doubt": -15,
    "bomb": -22,
    "down": -5,
    "very": 2,
    "Bravo": 25,
}
LEXICON |= {
    ":)": 17,
    ":D": 24,
    ":-/": -9,
    "<3": 22,
    "gr8": 23,
    "well-made": 18,
    "naïve": -8,
    "let down": -17,
}
LEXICON |= {
    "😀": 19,
    "👍": 10,
    "❤️": 30,
    "crying": -21,
    "grinning": 5,
    ":d": 5,
    "out of this world": 31,
    "out of": -4,
}
LEXICON |= {":-))))))))))))": 28, ":DD": 26, "10/10": 27, "100%": 12, "‼️": 7, "🇳🇿": 9}
LEXICON |= {"what a mess": -16, "oh, no": -6}
MODIFIERS = {
    "not": "negator",
    "never": "negator",
    "without": "negator",
    "very": "booster",
    "barely": "dampener",
}

# Maps each text to its expected valence sum, before normalization.
MAIN_RULE_CASES = {
    "": 0,
    "nothing to see!!!": 0,
    "good": 2,
    "GOOD": 2,
    "GOOD day": 2.733,
    "BAD day": -3.733,
    "barely the good": 2 - 0.293 * 0.95,
    "not good": 2 * -0.74,
    "not never so-so bad": -3 * -0.74,
    "not one two three good": 2,
    "good but bad": 1 - 4.5,
    "good!!": 2 + 2 * 0.292,
    "bad!!!!!!": -3 - 4 * 0.292,
}
EXTENDED_RULE_CASES = {
    "good :) :D": 2 + 1.7 + 2.4,
    "hm :-/, <3!": -0.9 + 2.2 + 0.292,
    "gr8, well-made and NAÏVE": 2.3 + 1.8 - 0.8 - 0.733,
    "bravo": 2.5,
    "good😀😀": 2 + 2 * 1.9,
    "👍🏽": 1,
    "❤️ and ❤": 6,
    "😢 💣": -2.1 - 2.2,
    "not a b c good": 2 * -0.74,
    "so let down": -1.7,
    "it is the bomb": 3,
    "not the bomb": 3 * -0.74,
    "a bomb": -2.2,
    "kind of good": 2 - 0.293,
    "very good": 2.293,
    "VERY good": 2 + 0.293 + 0.733,
    "wouldn’t be good": 2 * -0.74,
    "least good": 2 * -0.74,
    "at least good": 2,
    "never so good": 2 * 1.25,
    "without doubt good": 2,
    "good?": 2,
    "good???": 2 + 3 * 0.18,
    "bad?????": -3 - 0.96,
    ":D": 2.4,
    ":d": 0.5,
    ":DD.": 2.6,
    ":-))))))))))))": 2.8,
    "10/10, 100%": 2.7 + 1.2,
    "10/11 100": 0,
    "so‼ 🇳🇿🇳🇿 🇿🇳": 0.7 + 2 * 0.9,
    ":)😀(good)": 1.7 + 1.9 + 2,
    "Out of this world!": 3.1 + 0.292,
    "out of this": -0.4,
    "what a mess, what mess": -1.6,
    "oh, no": -0.6,
}


@pytest.fixture(scope="module")
def words(spark):
    lexicon = spark.createDataFrame(LEXICON.items(), LEXICON_SCHEMA).coalesce(1).cache()
    return (
        lexicon,
        spark.createDataFrame(MODIFIERS.items(), MODIFIER_SCHEMA).coalesce(1).cache(),
    )


def _scores(spark, scorer, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in [*texts, None]], "text STRING")
    return {
        row["text"]: row["sentiment"] for row in collect_rows(scorer.score(df, "text"))
    }


def _normalize_scores(valence_sums: dict[str, float]) -> dict:
    return {
        text: total / math.sqrt(total**2 + 15) for text, total in valence_sums.items()
    } | {None: None}


def test_main_rules(spark, words):
    assert _scores(spark, RuleScorer(*words), MAIN_RULE_CASES) == pytest.approx(
        _normalize_scores(MAIN_RULE_CASES)
    )


@pytest.mark.parametrize("inline_limit", [100, 0], ids=["inline", "joined"])
def test_full_rule_set(spark, words, inline_limit):
    cases = {
        text: total for text, total in MAIN_RULE_CASES.items() if "-" not in text
    } | EXTENDED_RULE_CASES
    assert _scores(spark, FullRuleScorer(*words, inline_limit), cases) == pytest.approx(
        _normalize_scores(cases)
    )


def test_join_scoring_matches_inline_scoring(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    posts = dataset.archive()
    lexicon = dataset.lexicon()
    modifiers = dataset.modifiers()
    for score in (
        lambda inline_limit: LexiconScorer(lexicon, inline_limit).score(posts, "text"),
        lambda inline_limit: LexiconScorer(lexicon, inline_limit).score_with_hits(
            posts, "text"
        ),
        lambda inline_limit: RuleScorer(lexicon, modifiers, inline_limit).score(
            posts, "text"
        ),
    ):
        assert_same_rows(collect_rows(score(0)), collect_rows(score(100)))


def test_empty_lexicon_scores_zero(spark, words):
    assert _scores(spark, LexiconScorer(words[0].limit(0)), ["good"]) == {
        "good": 0,
        None: None,
    }


def test_read_lexicon_parses_tsv(spark, tmp_path):
    path = tmp_path / "lexicon.txt"
    path.write_text(
        'good\t1.9\t0.9\t[2, 1, 3]\n":(\t-2.25\nok\t1.2\nok\t1.6\n\nheading without a value\n'
    )
    entries = {
        row["token"]: row["valence_tenths"]
        for row in collect_rows(read_lexicon(spark, str(path)))
    }
    assert entries == {"good": 19, '":(': -23, "ok": 14}
