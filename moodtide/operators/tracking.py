"""Match texts against the tracked phrases.

A phrase matches if it has at least one term and all of its space-separated terms are substrings of the text,
ignoring case and order. Special characters are matched literally. A null text matches nothing.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    forall,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from moodtide.functions.expressions import constant, with_pushdown_barrier
from moodtide.operators.lookup import join_lookup_entries
from moodtide.support.frames import collect_if_small

INLINE_PHRASES = 200

_MATCHES_TYPE = "ARRAY<STRUCT<phrase_id: BIGINT, subject: STRING>>"
_ANCHOR_LENGTH = 5


def _reduce_balanced(
    operator: Callable[[Column, Column], Column], predicates: Sequence[Column]
) -> Column:
    """Combine predicates in order into a balanced expression tree to keep the query plan shallow."""
    if len(predicates) == 1:
        return predicates[0]
    mid = len(predicates) // 2
    return operator(
        _reduce_balanced(operator, predicates[:mid]),
        _reduce_balanced(operator, predicates[mid:]),
    )


def _contains_all(terms: Sequence[str]) -> Column:
    return _reduce_balanced(
        and_, [col("_lowered").contains(term) for term in terms] or [lit(True)]
    )


def _group_by_key_term(phrases: Sequence[Row]) -> dict[str, list[tuple[Row, Column]]]:
    """Group phrases by a shared required term, so one substring check can rule out a whole group.

    Each phrase is paired with a predicate for its remaining terms.
    """
    longest_terms = [max(phrase.terms, key=len) for phrase in phrases]
    groups = defaultdict(list)
    for phrase, longest in zip(phrases, longest_terms):
        key_term = min((term for term in longest_terms if term in longest), key=len)
        groups[key_term].append(
            (phrase, _contains_all([term for term in phrase.terms if term != key_term]))
        )
    return groups


class Tracker:
    """Match a text column against the tracked phrases.

    Up to ``inline_limit`` phrases are inlined in the query plan as substring predicates. Longer lists use a join:
    a text is only checked against phrases whose anchor (a prefix of the phrase's longest term) it contains.
    """

    def __init__(self, phrases: DataFrame, inline_limit: int = INLINE_PHRASES):
        self.phrases = phrases
        terms = array_remove(split(lower("phrase"), " "), "")
        self._terms = phrases.select(
            "phrase_id", "subject", terms.alias("terms")
        ).filter(size("terms") > 0)
        self._inline = collect_if_small(self._terms, inline_limit)

    def flag(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a boolean ``tracked`` column that is true if any phrase matches ``text_col``."""
        if self._inline is None:
            return (
                self.tag(df, text_col)
                .withColumn("tracked", size("matches") > 0)
                .drop("matches")
            )
        return (
            self._lowered(df, text_col)
            .withColumn("tracked", self._any_inline_match)
            .drop("_lowered")
        )

    def keep(self, df: DataFrame, text_col: str) -> DataFrame:
        """Filter to rows where at least one phrase matches ``text_col``."""
        return self.flag(df, text_col).filter("tracked").drop("tracked")

    def tag(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a ``matches`` array with the ``phrase_id`` and ``subject`` of each phrase that matches ``text_col``."""
        lowercased = self._lowered(df, text_col)
        if self._inline is None:
            return self._tag_by_join(lowercased).drop("_lowered", "_candidates")
        return lowercased.withColumn(
            "matches", with_pushdown_barrier(self._inline_matches)
        ).drop("_lowered")

    def by_subject(self, df: DataFrame, text_col: str) -> DataFrame:
        """Explode to one row per distinct matching ``subject``, with its zero-based position as ``subject_no``."""
        subjects = posexplode(array_distinct("matches.subject")).alias(
            "subject_no", "subject"
        )
        return self.tag(df, text_col).select(*df.columns, subjects)

    @staticmethod
    def _lowered(df: DataFrame, text_col: str) -> DataFrame:
        return df.withColumn("_lowered", with_pushdown_barrier(lower(text_col)))

    @cached_property
    def _any_inline_match(self) -> Column:
        group_predicates = [
            _contains_all([key_term])
            & _reduce_balanced(or_, [has_other_terms for _, has_other_terms in group])
            for key_term, group in _group_by_key_term(self._inline).items()
        ]
        return coalesce(
            _reduce_balanced(or_, [*group_predicates, lit(False)]), lit(False)
        )

    @cached_property
    def _inline_matches(self) -> Column:
        # Concatenate arrays to keep the substring predicates in codegen; an array filter would be interpreted.
        empty_array = constant([], _MATCHES_TYPE)
        group_matches = []
        for key_term, group in _group_by_key_term(self._inline).items():
            matches = [
                when(
                    has_other_terms, constant([phrase.asDict()], _MATCHES_TYPE)
                ).otherwise(empty_array)
                for phrase, has_other_terms in group
            ]
            group_matches.append(
                when(_contains_all([key_term]), concat(*matches)).otherwise(empty_array)
            )
        return concat(empty_array, *group_matches)

    @cached_property
    def _anchored(self) -> DataFrame:
        longest = array_max(
            transform("terms", lambda term: struct(length(term), term.alias("term")))
        )["term"]
        return self._terms.withColumn("key", substring(longest, 1, _ANCHOR_LENGTH))

    @cached_property
    def _pieces(self) -> Column:
        """The text's character n-grams for every anchor length, used as lookup keys."""
        lengths = self._anchored.agg(collect_set(length("key"))).first()[0]
        return concat(
            *(
                regexp_extract_all("_lowered", lit(f"(?s)(?=(.{{{n}}}))."), 1)
                for n in lengths
            )
        )

    def _tag_by_join(self, df: DataFrame) -> DataFrame:
        matched_phrases = F.filter(
            "_candidates",
            lambda phrase: forall(
                phrase["terms"], lambda term: col("_lowered").contains(term)
            ),
        )
        matches = transform(
            matched_phrases, lambda phrase: phrase.dropFields("terms", "key")
        )
        with_candidates = join_lookup_entries(
            df, "_lowered", self._pieces, self._anchored, "_candidates"
        )
        return with_candidates.withColumn("matches", with_pushdown_barrier(matches))
