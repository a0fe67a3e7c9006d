"""Compare full rule set scores on whole datasets with a token-by-token reference implementation in Python."""

import math
import unicodedata
from itertools import groupby, zip_longest

import pytest
import regex

from moodtide.operators.full_rules import IDIOMS
from moodtide.plans import feed, feed_sql
from tests.helpers import assert_same_rows, collect_rows, run_sql

MAX_IDIOM_LENGTH = 9


def _is_emoji(character: str) -> bool:
    return unicodedata.category(character) == "So" or character in "‼⁉"


def _tokenize_piece(piece: str, lexicon: dict[str, int]) -> list[str]:
    """Return the piece as one token if it is in the lexicon; otherwise split it on emoji, then into words."""
    for candidate in (piece, piece.rstrip(".,!?")):
        if candidate in lexicon or candidate.lower() in lexicon:
            return [candidate]
    chunks = []
    for is_emoji, graphemes in groupby(
        regex.findall(r"\X", piece), lambda grapheme: _is_emoji(grapheme[0])
    ):
        chunks += graphemes if is_emoji else ["".join(graphemes)]
    if len(chunks) > 1:
        return [token for chunk in chunks for token in _tokenize_piece(chunk, lexicon)]
    return list(filter(_is_emoji, piece)) or regex.findall(
        r"[\p{L}\d]+(?:['-][\p{L}\d]+)*", piece
    )


def _lookup_valence_tenths(term: str, lexicon: dict[str, int]) -> int | None:
    if term not in lexicon and len(term) == 1 and _is_emoji(term):
        return sum(
            lexicon.get(word, 0)
            for word in regex.findall("[a-z]+", unicodedata.name(term).lower())
        )
    return lexicon.get(term, lexicon.get(term.lower()))


def _tokenize_with_valences(
    text: str, lexicon: dict[str, int]
) -> list[tuple[str, int]]:
    normalized = regex.sub("[\ufe0e\ufe0f🏻-🏿]", "", text.replace("’", "'"))
    remaining, scored = [
        token
        for piece in normalized.split()
        for token in _tokenize_piece(piece, lexicon)
    ], []
    while remaining:
        lengths = range(2, min(len(remaining), MAX_IDIOM_LENGTH) + 1)
        length = max(
            (n for n in lengths if " ".join(remaining[:n]).lower() in lexicon),
            default=1,
        )
        scored += zip_longest(
            remaining[:length],
            [_lookup_valence_tenths(" ".join(remaining[:length]), lexicon)],
        )
        del remaining[:length]
    return [
        (token, tenths or 0)
        for token, tenths in scored
        if len(token.encode()) > 1 or tenths is not None
    ]


def _negation_factor(
    prev_word: str, word: str, next_word: str, kind: str | None
) -> float:
    if word == "never" and next_word in ("so", "this"):
        return 1.25
    if (word, next_word) == ("without", "doubt") or (
        word == "least" and prev_word in ("at", "very")
    ):
        return 1
    return -0.74 if kind == "negator" or word == "least" or word.endswith("n't") else 1


def _reference_score(
    text: str, lexicon: dict[str, int], kinds: dict[str, str]
) -> float:
    tokens, valences = zip(
        *[("", 0)] * 4, *_tokenize_with_valences(text, lexicon), *[("", 0)] * 2
    )
    words = [word.lower() for word in tokens]
    all_caps = [
        bool(regex.search("[a-z]", text))
        and w == w.upper()
        and sum(map(str.isupper, w)) > 1
        for w in tokens
    ]
    but_idx = words.index("but") if "but" in words else None

    total = 0.0
    for i in range(4, len(words) - 2):
        tenths = 0 if kinds.get(words[i]) in ("booster", "dampener") else valences[i]
        magnitude = abs(tenths) / 10 + 0.733 * all_caps[i]
        factor = 1 if but_idx in (None, i) else 0.5 if i < but_idx else 1.5
        for j, decay in ((i - 1, 1), (i - 2, 0.95), (i - 3, 0.9)):
            kind = (
                "dampener"
                if words[j - 1 : j + 1] in (["kind", "of"], ["sort", "of"])
                else kinds.get(words[j])
            )
            magnitude += (
                decay
                * {"booster": 1, "dampener": -1}.get(kind, 0)
                * (0.293 + 0.733 * all_caps[j])
            )
            factor *= _negation_factor(*words[j - 1 : j + 2], kind)
        total += (tenths and math.copysign(1, tenths)) * magnitude * factor

    if abs(total) < 1e-9:
        return 0.0
    question_boost = [0, 0, 0.36, 0.54, 0.96][min(text.count("?"), 4)]
    total += math.copysign(0.292 * min(text.count("!"), 4) + question_boost, total)
    return total / math.sqrt(total**2 + 15)


def test_status_scores_match_reference_implementation(spark, data_dir):
    entries = run_sql("SELECT * FROM lexicon ORDER BY token = lower(token)", data_dir)
    lexicon = IDIOMS | {
        entry["token"].lower(): entry["valence_tenths"] for entry in entries
    }
    lexicon |= {entry["token"]: entry["valence_tenths"] for entry in entries}
    kinds = {
        row["word"]: row["kind"]
        for row in run_sql("SELECT * FROM modifier_words", data_dir)
    }
    statuses = run_sql(f"{feed_sql.CLEAN_TEXTS} ORDER BY status_id", data_dir)

    rows = sorted(
        collect_rows(feed.score_full_rule_set(spark, data_dir)),
        key=lambda row: row["status_id"],
    )
    for row, status in zip(rows, statuses, strict=True):
        text = status["clean_text"]
        expected = (
            None
            if text is None
            else pytest.approx(_reference_score(text, lexicon, kinds))
        )
        assert (row["status_id"], row["sentiment"]) == (
            status["status_id"],
            expected,
        ), text


def test_collector_scores_match_batch_across_triggers_and_restart(spark, awkward_dir):
    scores = {
        row["status_id"]: row["sentiment"]
        for row in collect_rows(feed.score_full_rule_set(spark, awkward_dir))
    }
    scores_by_text = {
        row["text"]: scores[row["status_id"]]
        for row in run_sql(feed_sql.UNIQUE_STATUSES, awkward_dir)
    }
    expected = [
        {
            "destination": destination,
            **record,
            "sentiment": scores_by_text[record["text"]],
        }
        for record in run_sql(feed_sql.COLLECTED_RECORDS, awkward_dir)
        for destination in ("history", "topic")
    ]
    assert_same_rows(
        collect_rows(feed.collect_with_full_rules(spark, awkward_dir)), expected
    )
