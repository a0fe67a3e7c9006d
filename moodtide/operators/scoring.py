"""Sentiment scorers. Each adds a ``sentiment`` column computed from a text column; null text yields a null score.

The rules and their weights follow Hutto and Gilbert, "A Parsimonious Rule-based Model for Sentiment Analysis
of Social Media Text", ICWSM 2014. They are array expressions over each row's words, so scoring runs in
the JVM and needs no shuffle as long as the lookup tables are small.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    signum,
    size,
    struct,
    transform,
    upper,
    when,
)

from moodtide.functions.expressions import let
from moodtide.functions.sentiment import squash
from moodtide.functions.text import count_char, tokens
from moodtide.operators.lookup import INLINE_WORDS, WordTable

# Rule weights.
CAPITALS_BOOST = 0.733
DEGREE_BOOST = 0.293
DEGREE_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4

_ROUNDING_TOLERANCE = 1e-9


class Scorer(Protocol):
    """Interface for scoring the sentiment of a text column."""

    def score(self, df: DataFrame, text: str) -> DataFrame:
        """Return ``df`` with a ``sentiment`` column computed from the column named by ``text``."""


def _array_sum(values: Column, data_type: str) -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def _with_sentiment(
    df: DataFrame, prepared_df: DataFrame, sentiment: Column
) -> DataFrame:
    """Select the columns of ``df`` plus a new ``sentiment``, dropping the temporary columns of ``prepared_df``."""
    return prepared_df.select(
        *(name for name in df.columns if name != "sentiment"),
        sentiment.alias("sentiment")
    )


class LexiconScorer:
    """Sums word valences as integer tenths, so the result does not depend on word order.

    This is the default scorer for collectors.
    """

    def __init__(self, lexicon: DataFrame, inline_limit: int = INLINE_WORDS):
        self._lexicon = WordTable(
            lexicon.select("token", "valence_tenths"), inline_limit
        )

    def score(self, df: DataFrame, text: str) -> DataFrame:
        def add_valence(acc: Column, word: Column) -> Column:
            return coalesce(self._lexicon.value(word) + acc, acc)

        sentiment = aggregate(
            tokens(text),
            lit(0).cast("long"),
            add_valence,
            lambda total_tenths: squash(total_tenths / 10),
        )
        return _with_sentiment(
            df, self._lexicon.prepare(df, text, tokens(text)), sentiment
        )

    def score_with_hits(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``sentiment`` and ``hits``, the number of words found in the lexicon."""
        matched_valences = array_compact(transform(tokens(text), self._lexicon.value))
        stats = let(
            matched_valences,
            lambda valences: struct(
                size(valences).alias("hits"), _array_sum(valences, "long").alias("sum")
            ),
        )
        stats_df = self._lexicon.prepare(df, text, tokens(text)).select(
            *df.columns, stats.alias("_tally")
        )
        hits = greatest("_tally.hits", lit(0)).cast("long")
        return stats_df.withColumns(
            {"hits": hits, "sentiment": squash(col("_tally.sum") / 10)}
        ).drop("_tally")


def _extract_words(text: str) -> Column:
    return regexp_extract_all(text, lit("[A-Za-z']+"), 0)


def lowercase_words(words: Column) -> Column:
    """Lowercase every word in an array."""
    return transform(words, lambda word: lower(word))


def build_post_struct(
    text: str, raw_words: Column, words: Column, valences: Column
) -> Column:
    """Build the struct of text features that the scoring rules operate on."""
    has_lower_case = col(text).rlike("[a-z]").alias("has_lower_case")
    return struct(
        raw_words.alias("written"),
        words.alias("words"),
        valences.alias("tenths"),
        has_lower_case,
    )


class RuleScorer:
    """Applies the five main rules: all caps, degree words, negation, 'but' and exclamation marks.

    Each rule is a method that takes a word's zero-based ``index`` and the ``post`` struct, with fields ``written``
    (original words), ``words`` (lowercased words), ``tenths`` (base valences in tenths) and ``has_lower_case``
    (whether the text contains lowercase letters). Rules are only evaluated for words that have a valence.
    """

    def __init__(
        self, lexicon: DataFrame, modifiers: DataFrame, inline_limit: int = INLINE_WORDS
    ):
        self._lexicon = WordTable(
            lexicon.select("token", "valence_tenths"), inline_limit
        )
        self._modifiers = WordTable(modifiers.select("word", "kind"), inline_limit)

    def score(self, df: DataFrame, text: str) -> DataFrame:
        def apply_emphasis(total: Column) -> Column:
            return when(F.abs(total) < _ROUNDING_TOLERANCE, 0.0).otherwise(
                total + signum(total) * self._emphasis(text)
            )

        sentiment = let(
            let(let(self._post(text), self._valence_sum), apply_emphasis), squash
        )
        is_inline = self._lexicon.is_inline and self._modifiers.is_inline
        return _with_sentiment(
            df, df if is_inline else self._prepare(df, text), sentiment
        )

    def _post(self, text: str) -> Column:
        def build_post(raw_words: Column) -> Column:
            return let(
                lowercase_words(raw_words),
                lambda words: build_post_struct(
                    text, raw_words, words, transform(words, lookup_valence)
                ),
            )

        lookup_valence = self._lexicon.value
        return let(_extract_words(text), build_post)

    def _prepare(self, df: DataFrame, text: str) -> DataFrame:
        words = lowercase_words(_extract_words(text))
        return self._modifiers.prepare(
            self._lexicon.prepare(df, text, words), text, words
        )

    def _valence_sum(self, post: Column) -> Column:
        def sum_weighted_valences(but_index: Column) -> Column:
            def weight_valence(valence_tenths: Column, index: Column) -> Column:
                weight = (
                    when((but_index < 0) | (index == but_index), 1.0)
                    .when(index < but_index, BEFORE_BUT)
                    .otherwise(AFTER_BUT)
                )
                return when(
                    valence_tenths != 0,
                    self._valence(post, index, valence_tenths) * weight,
                )

            return _array_sum(
                array_compact(transform(post["tenths"], weight_valence)), "double"
            )

        return let(array_position(post["words"], "but") - 1, sum_weighted_valences)

    def _valence(self, post: Column, index: Column, valence_tenths: Column) -> Column:
        """Return a word's valence, adjusted for capitalization and preceding modifiers."""
        preceding_indices = [
            index - distance for distance in range(1, len(DEGREE_DECAY) + 1)
        ]

        def apply_modifiers(kinds: Column) -> Column:
            boost = when(self._is_shouted(post, index), CAPITALS_BOOST).otherwise(0.0)
            factor = lit(1.0)
            for i, decay in enumerate(DEGREE_DECAY):
                boost += decay * self._degree_boost(
                    post, preceding_indices[i], kinds[i]
                )
                factor *= self._negation_factor(post, preceding_indices[i], kinds[i])
            return (valence_tenths / 10 + signum(valence_tenths) * boost) * factor

        return let(
            array(
                *(
                    self._kind(post, preceding_index)
                    for preceding_index in preceding_indices
                )
            ),
            apply_modifiers,
        )

    def _kind(self, post: Column, index: Column) -> Column:
        return self._modifiers.value(get(post["words"], index))

    def _is_shouted(self, post: Column, index: Column) -> Column:
        """Check whether a word is in all caps while the text as a whole is not."""
        raw_word = get(post["written"], index)
        return post["has_lower_case"] & (raw_word == upper(raw_word))

    def _degree_boost(self, post: Column, index: Column, kind: Column) -> Column:
        """Return the amount a degree word adds to the magnitude of the next word's valence."""
        return (
            when(kind == "booster", DEGREE_BOOST)
            .when(kind == "dampener", -DEGREE_BOOST)
            .otherwise(0.0)
        )

    def _negation_factor(self, post: Column, index: Column, kind: Column) -> Column:
        """Return the multiplier a word applies to the valences in its negation scope."""
        return when(kind == "negator", NEGATION_FACTOR).otherwise(1.0)

    def _emphasis(self, text: str) -> Column:
        """Return the amount punctuation adds to the magnitude of the text's valence sum."""
        return EXCLAMATION_BOOST * least(count_char(text, "!"), lit(MAX_EXCLAMATIONS))
