"""Score toxicity by matching a weighted lexicon against normalized text in a single Aho-Corasick pass.

The lexicon is seeded with a few common insults. ``ToxicityFilter.fit`` learns more toxic words and stems from labelled
documents in any language, and tunes the density threshold for classifying a text as toxic.
"""

import math
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    left,
    lit,
    log,
    pmod,
    split,
    sqrt,
    try_divide,
    when,
)

from moodtide.llm.folding import extract_folded_words, normalize_text, decode_leetspeak
from moodtide.llm.labels import MAX_EXAMPLES, sample_labelled_texts
from moodtide.llm.staging import store
from moodtide.llm.tasks import apply_text_udf
from moodtide.support.frames import create_small_df
from moodtide.support.sieve import BloomFilter

# Common English insults. Terms that also have a benign meaning get lower weights.
INSULTS = {
    "asshole": 1.0,
    "bastard": 0.8,
    "bitch": 0.8,
    "clown": 0.5,
    "cretin": 1.0,
    "disgusting": 0.5,
    "dumbass": 1.0,
    "fuck off": 1.0,
    "fuck you": 1.0,
    "idiot": 1.0,
    "idiots": 1.0,
    "imbecile": 1.0,
    "kill yourself": 2.0,
    "loser": 0.8,
    "losers": 0.8,
    "moron": 1.0,
    "morons": 1.0,
    "pathetic": 0.5,
    "piece of shit": 1.5,
    "scum": 1.0,
    "scumbag": 1.0,
    "shut up": 0.5,
    "stupid": 0.8,
    "trash": 0.5,
    "worthless": 0.5,
}
# Allowlist of phrases that use those terms in a benign sense.
ALLOWED_PHRASES = (
    "bastard file",
    "circus clown",
    "clown fish",
    "idiot proof",
    "keep it simple stupid",
    "loser bracket",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
    "winners and losers",
)
THRESHOLD = 0.08
MAX_TERMS = 100_000
STEM_MARKER = "*"
MAX_SUFFIX_LENGTH = 4

_SUFFIX_PATTERN = re.compile(rf"\w{{0,{MAX_SUFFIX_LENGTH}}}")
_MIN_STEM_LENGTH = 4
_MIN_SOURCES = 3
_PADDING_WORDS = 20
_CONTEXT_BITS = 64
_DOCS_PER_CONTEXT = 2
_EXPECTED_FALSE_POSITIVES = 10
_MIN_ODDS = 1000
_DENSITY_STEPS = 1000
_SCORES_SCHEMA = "score DOUBLE, density DOUBLE, n_matches BIGINT, n_words BIGINT"


@dataclass(frozen=True)
class ToxicityFilter:
    """A filter defined by weighted terms, allowlisted phrases, and the density threshold that scores 0.5.

    A term ending in ``*`` is a stem: ``idiot*`` also matches with a suffix of up to four characters.
    """

    weights: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: Iterable[str] = ALLOWED_PHRASES
    threshold: float = THRESHOLD

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
    ) -> "ToxicityFilter":
        """Return a copy with up to ``max_terms`` terms and a threshold learned from ``labels`` (``doc_id``, ``toxic``).

        At most ``max_examples`` labelled ids are used. The filter is returned unchanged if either class is missing.
        """
        examples = sample_labelled_texts(docs, labels, "toxic", max_examples)
        toxic_share = examples.agg(avg(col("label").cast("double"))).first()[0]
        if toxic_share in (None, 0, 1):
            return self
        vocabulary = _vocabulary(examples)
        select_terms = partial(_select_toxic_terms, toxic_share, vocabulary.count())
        word_weights = select_terms(_aggregate_word_stats(vocabulary), max_terms)
        known_terms = {
            decode_leetspeak(normalize_text(term))
            for term in (*self.weights, *word_weights)
        }
        stem_weights = select_terms(
            _aggregate_stem_stats(vocabulary, known_terms),
            max_terms - len(word_weights),
        )
        fitted = replace(self, weights={**self.weights, **word_weights, **stem_weights})
        densities = examples.select(
            "label", fitted._scores()["density"].alias("density")
        )
        return replace(
            fitted, threshold=_find_best_threshold(densities) or self.threshold
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``density``, ``n_matches`` and ``n_words`` for each row.

        Terms match whole words only; matches inside an allowlisted phrase or a longer term are ignored. ``density`` is
        sum(match weights) / sqrt(n_words + 20), and ``score`` is density / (density + threshold), ranging from 0
        to 1. Null and empty texts score 0, and duplicate rows get the same score.
        """
        return docs.select("doc_id", self._scores().alias("scores")).select(
            "doc_id", "scores.*"
        )

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below 0.5, keeping all input columns."""
        return docs.filter(self._scores()["score"] < 0.5)

    def _scores(self) -> Column:
        return apply_text_udf("text", self._scorer, _SCORES_SCHEMA)

    def _scorer(self) -> Callable[[bytes], tuple]:
        """Build a scoring function with one automaton for both terms and allowlisted phrases.

        Allowlisted phrases have a weight of None. If entries normalize to the same pattern, the last takes precedence.
        """
        automaton = ahocorasick.Automaton()
        for phrase, weight in [
            *self.weights.items(),
            *dict.fromkeys(self.exceptions).items(),
        ]:
            if pattern := decode_leetspeak(normalize_text(phrase)):
                _, variants = automaton.get(pattern, (0, {}))
                automaton.add_word(
                    pattern,
                    (len(pattern), {**variants, phrase.endswith(STEM_MARKER): weight}),
                )
        automaton.make_automaton()
        return partial(_score_text, automaton, self.threshold)


def _find_matches(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[int, float | None]]:
    """Return (end offset, weight) for each whole-word match, sorted by start, then longest and most specific first."""
    matches = {}
    for last_index, (length, variants) in (
        automaton.iter(decode_leetspeak(text)) if len(automaton) else ()
    ):
        start = last_index + 1 - length
        for is_stem, weight in variants.items():
            end = (
                _SUFFIX_PATTERN.match(text, last_index + 1).end()
                if is_stem
                else last_index + 1
            )
            if not (
                text[start - 1 : start].isalnum()
                or text[end : end + 1].isalnum()
                or text[start:end].isdigit()
            ):
                matches[start, -end, -length, is_stem] = end, weight
    return [matches[sort_key] for sort_key in sorted(matches)]


def _score_text(
    automaton: ahocorasick.Automaton, threshold: float, content: bytes
) -> tuple:
    text = normalize_text(content.decode(errors="replace"))
    weights, max_end = [], 0
    for end, weight in _find_matches(automaton, text):
        if end > max_end and weight is not None:
            weights.append(weight)
        max_end = max(max_end, end)
    num_words = text.count(" ") + bool(text)
    density = sum(weights) / math.sqrt(num_words + _PADDING_WORDS)
    return density / (density + threshold), density, len(weights), num_words


def _extract_word_contexts(content: bytes) -> tuple[str, str, int]:
    """Return the distinct normalized words, one preceding word for each (both space-separated), and the word count."""
    words = extract_folded_words(content.decode(errors="replace"))
    predecessors = dict(zip(words, ["^", *words]))
    return " ".join(predecessors), " ".join(predecessors.values()), len(words)


def _vocabulary(examples: DataFrame) -> DataFrame:
    """Compute and materialize statistics for each ``word``.

    ``docs`` and ``toxic`` count all documents and toxic documents containing it. ``contexts`` counts its distinct
    hashed contexts in the toxic documents, and ``source`` identifies one of those documents. Mass is a match's
    contribution to density: ``toxic_mass`` is the maximum over toxic texts, ``clean_mass`` the sum over clean ones.
    """
    word_contexts = apply_text_udf(
        "text", lambda: _extract_word_contexts, "a STRING, b STRING, words BIGINT"
    ).alias("seen")
    tokenized = examples.select("label", F.hash("text").alias("source"), word_contexts)
    bigrams = inline(arrays_zip(split("seen.a", " "), split("seen.b", " "))).alias(
        "word", "before"
    )
    context_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash("before"), lit(_CONTEXT_BITS))
    )
    # Use integers so that sums do not depend on aggregation order.
    mass = ceil(_DENSITY_STEPS / sqrt(col("seen.words") + _PADDING_WORDS)).alias("mass")
    is_toxic = col("label")
    return store(
        tokenized.select("label", "source", mass, "seen")
        .select("label", "source", "mass", bigrams)
        .groupBy("word")
        .agg(
            F.count("*").alias("docs"),
            count_if(is_toxic).alias("toxic"),
            bit_count(bit_or(when(is_toxic, context_bit))).alias("contexts"),
            F.min(when(is_toxic, col("source"))).alias("source"),
            F.max(when(is_toxic, col("mass"))).alias("toxic_mass"),
            F.sum(when(is_toxic, 0).otherwise(col("mass"))).alias("clean_mass"),
        )
    )


def _aggregate_word_stats(vocabulary: DataFrame) -> DataFrame:
    """Return each word as a ``term`` with ``docs``, toxic ``share`` and independent occurrence count (``sightings``).

    Duplicates of one toxic text would make all its rare words look toxic, so each word's toxic document count is
    capped according to the number of distinct contexts it appears in.
    """
    # Estimate distinct contexts with linear counting. A saturated bitmap gives null, which F.least ignores.
    capped_count = least(
        "toxic",
        -_DOCS_PER_CONTEXT * _CONTEXT_BITS * log(1 - col("contexts") / _CONTEXT_BITS),
    )
    share = capped_count / (capped_count + col("docs") - col("toxic"))
    return vocabulary.select("word", "docs", share, "contexts").toDF(
        "term", "docs", "share", "sightings"
    )


def _aggregate_stem_stats(vocabulary: DataFrame, known_terms: set[str]) -> DataFrame:
    """Return term statistics per stem, pooling word forms not in ``known_terms`` and too rare to evaluate individually.

    Each form counts once, in its source document. The source with the most forms is excluded so that the topic of a
    single toxic text is not mistaken for an insult.
    """
    lexicon = create_small_df(
        vocabulary.sparkSession,
        [{"word": word} for word in sorted(known_terms)],
        "word: STRING",
    )
    stems = explode(
        array(
            *(
                left("word", F.length("word") - suffix_len)
                for suffix_len in range(MAX_SUFFIX_LENGTH + 1)
            )
        )
    )
    word_forms = vocabulary.join(broadcast(lexicon), "word", "left_anti").withColumn(
        "stem", stems
    )
    word_forms = word_forms.filter(F.length("stem") >= _MIN_STEM_LENGTH)

    by_source = word_forms.filter("toxic > 0").groupBy("stem", "source")
    toxic_stats = store(
        by_source.agg(
            F.count("*").alias("sightings"), F.sum("toxic_mass").alias("mass")
        )
        .groupBy("stem")
        .agg(
            F.count("*").alias("sources"),
            *((F.sum(x) - F.max(x)).alias(x) for x in ("sightings", "mass")),
        )
        .filter(col("sources") >= _MIN_SOURCES)
    )
    candidates = (
        BloomFilter(toxic_stats.select("stem"))
        .mark(word_forms, "stem")
        .filter("passes")
        .groupBy("stem")
    )
    clean_stats = candidates.agg(
        expr("sum(docs - toxic) AS clean_docs"), F.sum("clean_mass").alias("clean_mass")
    )
    return toxic_stats.join(clean_stats, "stem").select(
        concat("stem", lit(STEM_MARKER)).alias("term"),
        expr("sightings + clean_docs AS docs"),
        expr("mass / (mass + clean_mass) AS share"),
        "sightings",
    )


def _select_toxic_terms(
    toxic_share: float, distinct_words: int, terms: DataFrame, max_terms: int
) -> dict[str, float]:
    """Select terms significantly associated with toxicity, weighted from 0 (uninformative) to 1 (only in toxic texts).

    The significance threshold corrects for multiple comparisons, so only a few terms are expected to pass by chance.
    """
    share = col("share")
    lift = (share - toxic_share) / (1 - toxic_share)
    clean_component = coalesce(
        (1 - share) * log((1 - share) / (1 - toxic_share)), lit(0.0)
    )
    kl_divergence = share * log(share / toxic_share) + clean_component
    log_likelihood_ratio = try_divide("sightings", share) * kl_divergence
    # Use Zipf's law to estimate how many words are at least as frequent as this one.
    num_comparisons = distinct_words / col("docs")
    critical_value = log(
        greatest(num_comparisons / _EXPECTED_FALSE_POSITIVES, lit(_MIN_ODDS))
    )
    significant_terms = terms.filter(
        (lift > 0.5) & (log_likelihood_ratio > critical_value)
    )
    return dict(
        significant_terms.orderBy(desc("docs"), "term")
        .limit(max_terms)
        .select("term", lift)
        .collect()
    )


def _find_best_threshold(densities: DataFrame) -> float | None:
    """Search densities up to 1 for the threshold that minimizes misclassifications, taking the median of any ties.

    Return None if no example has a match.
    """
    bucket = least(ceil(col("density") * _DENSITY_STEPS), lit(_DENSITY_STEPS)).alias(
        "step"
    )
    counts = np.zeros((2, _DENSITY_STEPS + 1))
    for label, bucket_index, count in (
        densities.groupBy("label", bucket).count().collect()
    ):
        counts[int(label), bucket_index] = count
    if not counts[:, 1:].any():
        return None
    cumulative_clean, cumulative_toxic = counts.cumsum(axis=1)
    errors = cumulative_toxic + cumulative_clean[-1] - cumulative_clean
    best_buckets = np.flatnonzero(errors == errors.min())
    return float(best_buckets[len(best_buckets) // 2] + 0.5) / _DENSITY_STEPS
