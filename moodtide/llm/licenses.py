"""Detect license texts and notices anywhere in a document, even when they are reworded, reflowed or repeated.

Each template is aligned with every window of the text that contains enough of its words. Coverage is the fraction of
the template's words that the patience alignment matches in that window.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit

from moodtide.llm.license_templates import TEMPLATES, LicenseTemplate
from moodtide.llm.patience import align
from moodtide.llm.tasks import apply_text_udf

MIN_COVERAGE = 0.8
MAX_SPAN_RATIO = 1.3

_SEPARATORS = string.punctuation.encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# No-break space, dashes, typographic quotes and the copyright sign separate words like their ASCII equivalents.
_MULTIBYTE_SEPARATORS = [char.encode() for char in " ‐‑–—‘’“”©"]
_MATCHES_TYPE = "ARRAY<STRUCT<license: STRING, coverage: DOUBLE, first_word: BIGINT, last_word: BIGINT>>"


def _words(text: bytes) -> list[bytes]:
    if b"\xc2" in text or b"\xe2" in text:
        for separator in _MULTIBYTE_SEPARATORS:
            text = text.replace(separator, b" ")
    return (
        text.lower()
        .replace(b"licenc", b"licens")
        .translate(_SEPARATORS_TO_SPACES)
        .split()
    )


class _Match(NamedTuple):
    fit: int
    license: str
    coverage: float
    first_word: int
    last_word: int


class _CompiledTemplate:
    """A tokenized template with the minimum word count and maximum span of a match."""

    def __init__(
        self, template: LicenseTemplate, min_coverage: float, max_span_ratio: float
    ):
        self._license = template.license
        self._words = _words(template.text.encode())
        self.bag = Counter(self._words)
        self.essential = set(_words(template.essential.encode()))
        self.needed = max(math.ceil(min_coverage * len(self._words) - 1e-9), 1)
        self._span = int(max_span_ratio * len(self._words))

    def matches(self, words: list[bytes]) -> Iterator[_Match]:
        """Yield matches from windows that start with a template word and contain enough template words."""
        positions = [pos for pos, word in enumerate(words) if word in self.bag]
        next_start = 0
        for start, min_end in zip(positions, positions[self.needed - 1 :]):
            if (
                start >= next_start
                and min_end < start + self._span
                and (match := self._match_from(words, start))
            ):
                yield match
                if match.fit == len(self._words) and match.first_word == start:
                    next_start = match.last_word + 1

    def _match_from(self, words: list[bytes], start: int) -> _Match | None:
        window = words[start : start + self._span]
        if (Counter(window) & self.bag).total() < self.needed:
            return None
        pairs = align(self._words, window)
        if len(pairs) < self.needed or not self.essential <= {
            self._words[pos] for pos, _ in pairs
        }:
            return None
        first = start + pairs[0][1]
        last = start + pairs[-1][1]
        missing = len(self._words) - len(pairs)
        inserted = last + 1 - first - len(pairs)
        return _Match(
            len(pairs) - missing - inserted,
            self._license,
            len(pairs) / len(self._words),
            first,
            last,
        )


class _LicenseScanner:
    def __init__(self, patterns: list[_CompiledTemplate]):
        self._patterns = patterns
        self._needed = np.array([pattern.needed for pattern in patterns])
        self._vocabulary = frozenset(
            word for pattern in patterns for word in pattern.bag
        )
        self._uses = {
            word: np.array([pattern.bag[word] for pattern in patterns])
            for word in self._vocabulary
        }

    def __call__(self, text: bytes) -> list[tuple]:
        words = _words(text)
        known_words = self._vocabulary.intersection(words)
        candidate_indices = np.flatnonzero(
            sum(self._uses[word] for word in known_words) >= self._needed
        )
        patterns = [self._patterns[i] for i in candidate_indices]
        matches = [
            match
            for pattern in patterns
            if pattern.essential <= known_words
            for match in pattern.matches(words)
        ]

        selected, covered = [], bytearray(len(words))
        for match in sorted(
            matches, key=lambda match: (-match.fit, match.first_word, match.license)
        ):
            span = slice(match.first_word, match.last_word + 1)
            if 2 * sum(covered[span]) < span.stop - span.start:
                covered[span] = b"\1" * (span.stop - span.start)
                selected.append(match[1:])
        return selected


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    max_span_ratio: float = MAX_SPAN_RATIO,
) -> DataFrame:
    """Return each row's ``doc_id``, the best match's ``license`` and ``coverage``, and all ``matches``, best first.

    A match must cover at least ``min_coverage`` of a template's words, including all essential ones, within a span of
    at most ``max_span_ratio`` times the template length. ``first_word`` and ``last_word`` are the span's word indices.
    Case and punctuation are ignored. Matches are ranked by matched words minus missing and inserted words, then by
    position and license name. A match that mostly overlaps higher-ranked matches is dropped.

    Texts with no match, including null and empty texts, get a null license and a coverage of 0. Duplicate rows get
    identical results.
    """
    patterns = [
        _CompiledTemplate(template, min_coverage, max_span_ratio)
        for template in templates
    ]
    scanned = docs.select(
        "doc_id",
        apply_text_udf("text", lambda: _LicenseScanner(patterns), _MATCHES_TYPE).alias(
            "matches"
        ),
    )
    best_match = get("matches", 0)
    coverage = coalesce(best_match["coverage"], lit(0.0))
    return scanned.select(
        "doc_id",
        best_match["license"].alias("license"),
        coverage.alias("coverage"),
        "matches",
    )
