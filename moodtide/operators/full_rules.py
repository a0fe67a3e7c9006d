"""Sentiment scorer with the full rule set, for raw social media text.

Extends the five main rules of ``RuleScorer``:

- Any lexicon entry can match: emoticons, emoji and flags, numbers, hyphenated or accented words. Each whitespace-
  delimited segment is looked up as is, then without trailing sentence punctuation, and is only split if both fail.
  The original casing takes precedence over lowercase.
- Emoji are scored individually, even when attached to a word, and skin tones are ignored. An emoji missing from the
  lexicon is scored by the words in its Unicode name. Single letters without a valence are skipped.
- Idioms of any length are scored as one word, replacing the valences of their parts; the longest match wins. They
  come from the lexicon and from a short built-in list, which the lexicon overrides.
- Any word ending in n't is a negator, as is 'least', except in 'at least' and 'very least'.
- 'never so' and 'never this' intensify a word instead of negating it; 'without doubt' does neither.
- 'kind of' and 'sort of' are dampeners. A degree word has no valence of its own and is stronger in all caps.
- Two or more question marks add emphasis.
"""

import unicodedata
from collections.abc import Callable
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from moodtide.functions.expressions import let
from moodtide.functions.text import count_char, normalize_whitespace, tokens
from moodtide.operators.lookup import INLINE_WORDS, Lookup, WordTable
from moodtide.operators.scoring import (
    CAPITALS_BOOST,
    DEGREE_BOOST,
    NEGATION_FACTOR,
    RuleScorer,
    lowercase_words,
    build_post_struct,
)
from moodtide.support.frames import materialize, create_small_df

# Common idioms that would be scored incorrectly word by word, with their valence in tenths.
IDIOMS = {
    "bad ass": 15,
    "cut the mustard": 20,
    "hand to mouth": -20,
    "kind of": 0,
    "kiss of death": -15,
    "sort of": 0,
    "the bomb": 30,
    "the shit": 30,
    "without doubt": 0,
    "yeah right": -20,
}

# Weights for the additional rules.
EMPHASIS_FACTOR = 1.25
QUESTION_BOOST = 0.18
MAX_QUESTIONS = 3
MANY_QUESTIONS_BOOST = 0.96

# Unicode blocks for symbols and dingbats, and for pictographs.
_EMOJI_BLOCKS = (range(0x2600, 0x27C0), range(0x1F300, 0x1FB00))
# Variation selectors and skin tones change an emoji's appearance, not its meaning.
_EMOJI_MODIFIERS = r"[\x{FE0E}\x{FE0F}\x{1F3FB}-\x{1F3FF}]"
# Symbols, pictographs too new to have a Unicode category, and the few emoji categorized as punctuation or arrows.
_PICTOGRAPH_CHARS = r"\p{So}\x{1F000}-\x{1FAFF}‼⁉↔⤴⤵〰〽"
_EMOJI_OR_TEXT = rf"(?=[{_PICTOGRAPH_CHARS}])\X|[^{_PICTOGRAPH_CHARS}]++"
_WORD_OR_PICTOGRAPH = rf"\p{{LD}}++(?:['-]\p{{LD}}++)*+|[{_PICTOGRAPH_CHARS}]"
_SPACES = r"[\s\p{Z}]+"
_SENTENCE_PUNCTUATION = ".,!?"

# Selects a segment's tokens, given its candidate lexicon forms and the subtokens produced by splitting it.
_TokenSelector = Callable[[list[Column], Column], Column]


def _normalize_text(text: Column | str) -> Column:
    return regexp_replace(replace(text, lit("’"), lit("'")), _EMOJI_MODIFIERS, "")


def _tokenize(text: str, selector: _TokenSelector) -> Column:
    """Split text on whitespace, then around emoji sequences, then into words; ``selector`` picks the tokens to keep."""

    def select_tokens(segment: Column, subtokens: Column) -> Column:
        return selector(
            [segment, rtrim(segment, lit(_SENTENCE_PUNCTUATION))], subtokens
        )

    def tokenize_chunk(chunk: Column) -> Column:
        return select_tokens(
            chunk, regexp_extract_all(chunk, lit(_WORD_OR_PICTOGRAPH), 0)
        )

    def tokenize_mixed_segment(segment: Column) -> Column:
        return select_tokens(
            segment,
            flatten(
                transform(
                    regexp_extract_all(segment, lit(_EMOJI_OR_TEXT), 0), tokenize_chunk
                )
            ),
        )

    def tokenize_segment(segment: Column) -> Column:
        return when(segment.rlike("^[A-Za-z]++\\z"), array(segment)).otherwise(
            let(_normalize_text(segment), tokenize_mixed_segment)
        )

    return flatten(transform(split(text, _SPACES), tokenize_segment))


def _tokenize_with_lexicon(text: str, value: Lookup) -> Column:
    """Tokenize text without splitting segments that match a lexicon entry."""

    def select_first_match(candidates: list[Column], subtokens: Column) -> Column:
        matches = (
            when(coalesce(value(form), value(lower(form))).isNotNull(), array(form))
            for form in candidates
        )
        return coalesce(*matches, subtokens)

    return _tokenize(text, select_first_match)


def _word_is(post: Column, index: Column, *words: str) -> Column:
    return get(post["words"], index).isin(*words)


def _apply_idioms(valences: Column, idioms: Column) -> Column:
    """Assign each idiom's valence to its first word and null to its other words. If idioms overlap, keep the first."""

    def apply_idiom(acc: Column, idiom: Column) -> Column:
        start = idiom["start"]
        end = idiom["start"] + idiom["length"]

        def replace_valence(valence: Column, index: Column) -> Column:
            return when(index == start, idiom["tenths"]).when(
                (index < start) | (index >= end), valence
            )

        updated = struct(
            transform(acc["tenths"], replace_valence).alias("tenths"), end.alias("end")
        )
        return when(start >= acc["end"], updated).otherwise(acc)

    return aggregate(
        idioms, struct(valences.alias("tenths"), lit(0).alias("end")), apply_idiom
    )["tenths"]


def _score_emoji_by_name(lexicon: DataFrame) -> DataFrame:
    """Score each emoji by summing the valences of the words in its Unicode name, such as 'crying face'."""
    emoji_names = [
        {"emoji": chr(code), "name": unicodedata.name(chr(code), "")}
        for code in chain(*_EMOJI_BLOCKS)
    ]
    return (
        create_small_df(lexicon.sparkSession, emoji_names, "emoji STRING, name STRING")
        .select("emoji", explode(tokens("name")).alias("token"))
        .join(lexicon, "token")
        .groupBy(col("emoji").alias("token"))
        .agg(F.sum("valence_tenths").cast("int").alias("valence_tenths"))
    )


def _expand_lexicon(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Expand the lexicon into normalized lookup forms, add idioms and emoji, and set degree word valences to 0."""
    lexicon = lexicon.select("token", "valence_tenths")
    normalized = normalize_whitespace(_normalize_text("token"))
    idioms = [
        {"token": idiom, "valence_tenths": valence} for idiom, valence in IDIOMS.items()
    ]
    words = array_join(
        regexp_extract_all(lower(normalized), lit(_WORD_OR_PICTOGRAPH), 0), " "
    )
    unpunctuated_idiom = when(normalized.contains(" ") & words.contains(" "), words)
    forms = array(
        when(col("token") == normalized, normalized),
        normalized,
        lower(normalized),
        unpunctuated_idiom,
    )
    # Entries are deduplicated by token, keeping the lowest rank.
    sources = [
        lexicon.select(
            posexplode(forms).alias("rank", "token"), "valence_tenths"
        ).dropna(),
        modifiers.filter(col("kind").isin("booster", "dampener")).select(
            lit(-1), "word", lit(0)
        ),
        create_small_df(
            lexicon.sparkSession, idioms, "token STRING, valence_tenths INT"
        ).select(lit(4), "*"),
        _score_emoji_by_name(lexicon).select(lit(5), "*"),
    ]
    ranked_df = reduce(DataFrame.union, sources)
    preferred_valence = F.min(struct("rank", "valence_tenths"))["valence_tenths"]
    return materialize(
        ranked_df.groupBy("token").agg(preferred_valence.alias("valence_tenths"))
    )


class FullRuleScorer(RuleScorer):
    """Applies all rules, including those for emoticons, emoji, idioms and question marks."""

    def __init__(
        self, lexicon: DataFrame, modifiers: DataFrame, inline_limit: int = INLINE_WORDS
    ):
        expanded_df = _expand_lexicon(lexicon, modifiers)
        super().__init__(expanded_df, modifiers, inline_limit)
        idioms_df = expanded_df.select(split("token", " ").alias("words")).filter(
            size("words") > 1
        )
        lengths = sort_array(collect_set(size("words")), asc=False).alias("lengths")
        self._idiom_lengths = WordTable(
            idioms_df.groupBy(col("words")[0]).agg(lengths), inline_limit
        )

    def _phrases(self, words: Column) -> Column:
        """Return the n-grams that match an idiom's first word and length, ordered by position, then longest first."""

        def build_ngrams_at(word: Column, index: Column) -> Column:
            def build_ngram(length: Column) -> Column:
                phrase = array_join(F.slice(words, index + 1, length), " ")
                complete_phrase = when(index + length <= size(words), phrase)
                return struct(
                    index.alias("start"),
                    length.alias("length"),
                    complete_phrase.alias("phrase"),
                )

            return transform(self._idiom_lengths.value(word), build_ngram)

        return flatten(array_compact(transform(words, build_ngrams_at)))

    def _post(self, text: str) -> Column:
        def build_post(value: Lookup, raw_words: Column, words: Column) -> Column:
            def lookup_valence(raw_word: Column, word: Column) -> Column:
                return coalesce(when(raw_word != word, value(raw_word)), value(word))

            def drop_unscored_letters(valences: Column) -> Column:
                def should_keep(_: Column, index: Column) -> Column:
                    return (octet_length(get(words, index)) > 1) | get(
                        valences, index
                    ).isNotNull()

                return build_post_struct(
                    text,
                    *(
                        F.filter(column, should_keep)
                        for column in (raw_words, words, valences)
                    ),
                )

            ngrams = transform(
                self._phrases(words),
                lambda ngram: ngram.withField("tenths", value(ngram["phrase"])),
            )
            idioms = F.filter(ngrams, lambda ngram: ngram["tenths"].isNotNull())
            return let(
                _apply_idioms(zip_with(raw_words, words, lookup_valence), idioms),
                drop_unscored_letters,
            )

        def parse_text(value: Lookup) -> Column:
            return let(
                _tokenize_with_lexicon(text, value),
                lambda raw_words: let(
                    lowercase_words(raw_words), partial(build_post, value, raw_words)
                ),
            )

        return self._lexicon.using(parse_text)

    def _prepare(self, df: DataFrame, text: str) -> DataFrame:
        """Join the non-inlined lookup tables, first on all candidate token forms, then on the tokens' candidate idioms."""
        forms = _tokenize(
            text, lambda candidates, subtokens: concat(array(*candidates), subtokens)
        )
        keys = let(
            forms, lambda raw_words: concat(raw_words, lowercase_words(raw_words))
        )
        words = lowercase_words(
            self._lexicon.using(partial(_tokenize_with_lexicon, text))
        )
        with_tokens_df = self._idiom_lengths.prepare(
            self._lexicon.prepare(df, text, keys), text, keys
        )
        with_idioms_df = self._lexicon.prepare(
            with_tokens_df, text, concat(keys, let(words, self._phrases)["phrase"])
        )
        return self._modifiers.prepare(with_idioms_df, text, keys)

    def _is_shouted(self, post: Column, index: Column) -> Column:
        """Also require at least two uppercase letters, so that ':D' is not treated as all caps."""
        return super()._is_shouted(post, index) & get(post["written"], index).rlike(
            r"\p{Lu}.*\p{Lu}"
        )

    def _degree_boost(self, post: Column, index: Column, kind: Column) -> Column:
        ends_dampener_phrase = _word_is(post, index, "of") & _word_is(
            post, index - 1, "kind", "sort"
        )
        strength = when(
            self._is_shouted(post, index), DEGREE_BOOST + CAPITALS_BOOST
        ).otherwise(DEGREE_BOOST)
        return (
            when(kind == "booster", strength)
            .when((kind == "dampener") | ends_dampener_phrase, -strength)
            .otherwise(0.0)
        )

    def _negation_factor(self, post: Column, index: Column, kind: Column) -> Column:
        word = get(post["words"], index)
        return (
            when(
                (word == "never") & _word_is(post, index + 1, "so", "this"),
                EMPHASIS_FACTOR,
            )
            .when((word == "without") & _word_is(post, index + 1, "doubt"), 1.0)
            .when((word == "least") & _word_is(post, index - 1, "at", "very"), 1.0)
            .when((word == "least") | word.endswith("n't"), NEGATION_FACTOR)
            .otherwise(super()._negation_factor(post, index, kind))
        )

    def _emphasis(self, text: str) -> Column:
        mark_count = count_char(text, "?")
        question_boost = when(mark_count > MAX_QUESTIONS, MANY_QUESTIONS_BOOST).when(
            mark_count > 1, mark_count * QUESTION_BOOST
        )
        return super()._emphasis(text) + question_boost.otherwise(0.0)
