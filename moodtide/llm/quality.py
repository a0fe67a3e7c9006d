"""Quality filtering with heuristic rules, followed by a likelihood ratio between trusted text and the raw corpus.

Unigrams and bigrams are hashed into buckets, as in importance resampling (Xie et al., 2023). One multinomial over the
buckets is fitted on trusted documents and another on the whole corpus. A text's score is the mean log ratio of its
n-grams: near zero if it resembles the trusted documents, and strongly negative for content unique to the raw corpus.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile, posexplode

from moodtide.llm.hashing import occurrences, hash_ngrams, hash_words
from moodtide.llm.tasks import map_rows, apply_text_udf, text_bytes

NUM_BUCKETS = 1 << 16
MARGIN = 0.2
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
_TOKEN_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")
_PSEUDO_COUNT = 10.0
_LOW_QUANTILE = 0.05
_REPEATED_TOKEN_BUCKET = 0
_RESULT_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, log_ratio DOUBLE"""


def ngram_buckets(text: bytes, buckets: int) -> np.ndarray:
    """Return the hash bucket of each unigram and bigram. Tokens are lowercased words and runs of punctuation.

    All bigrams that repeat a token share one bucket, since they are individually too rare to learn from.
    """
    unigrams = hash_words(_TOKEN_PATTERN.findall(text.lower()))
    bigrams = hash_ngrams(unigrams, 2)
    bigrams[unigrams[1:] == unigrams[:-1]] = _REPEATED_TOKEN_BUCKET
    return (np.concatenate([unigrams, bigrams]) % buckets).astype(np.intp)


def count_ngrams(docs: DataFrame, buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count n-grams per bucket across all texts. Each task pre-aggregates and emits at most one row per bucket."""

    def count_partition(rows: Iterator[tuple[bytes]]) -> Iterator[tuple[np.ndarray]]:
        counts = np.zeros(buckets, np.int64)
        for (text,) in rows:
            np.add.at(counts, ngram_buckets(text, buckets), 1)
        if counts.any():
            yield (counts,)

    partition_counts = map_rows(
        docs.select(text_bytes().alias("text")), count_partition, "counts ARRAY<BIGINT>"
    )
    bucket_counts = partition_counts.select(
        posexplode("counts").alias("bucket", "n")
    ).filter("n > 0")
    totals = bucket_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _mean_log_ratio(log_ratios: np.ndarray, text: bytes) -> float:
    ratios = log_ratios[ngram_buckets(text, len(log_ratios))]
    return float(ratios.sum()) / max(len(ratios), 1)


def _count_repeated_words(words: list[bytes]) -> int:
    starts = np.flatnonzero(
        occurrences(hash_ngrams(hash_words(words), REPEAT_WINDOW)) > 1
    )
    return int(np.minimum(np.diff(starts, append=len(words)), REPEAT_WINDOW).sum())


def _compute_base_counts(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode(errors="replace"))
    num_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


@dataclass(frozen=True)
class QualityFilter:
    """Per-bucket log probability ratios of trusted to raw text, and the minimum mean log ratio needed to pass."""

    log_ratios: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        buckets: int = NUM_BUCKETS,
        margin: float = MARGIN,
    ) -> "QualityFilter":
        """Fit a multinomial on all texts of each DataFrame and calibrate the threshold on the trusted scores.

        Both sets of counts are scaled to the smaller corpus before smoothing, so a bucket has little weight unless both
        corpora are large enough to estimate it. If either has no text, all ratios are 1 and only the base rules apply.

        The threshold is ``margin`` below the lesser of 0 and the 5th percentile of the trusted scores. This avoids
        dropping a language that scores low only because it is more common in the raw corpus.
        """
        counts = np.stack([count_ngrams(trusted, buckets), count_ngrams(raw, buckets)])
        totals = counts.sum(axis=1, keepdims=True)
        trusted_counts, raw_counts = (
            counts * (totals.min() / np.maximum(totals, 1)) + _PSEUDO_COUNT
        )
        log_ratios = np.log(trusted_counts / raw_counts)
        # Rounding keeps score cardinality low, which bounds the aggregation state of the exact percentile.
        scores = F.round(
            apply_text_udf(
                "text", lambda: partial(_mean_log_ratio, log_ratios), "DOUBLE"
            ),
            3,
        ).alias("score")
        quantile_score = (
            trusted.select(scores).agg(percentile("score", _LOW_QUANTILE)).first()[0]
            or 0.0
        )
        return cls(log_ratios, min(quantile_score, 0.0) - margin)

    def _judge(self, text: bytes) -> tuple:
        counts = _compute_base_counts(text)
        num_words, num_repeated = counts[0], counts[-1]
        base_failed = (
            num_words < MIN_WORDS or 100 * num_repeated > MAX_REPEAT_PERCENT * num_words
        )
        score = _mean_log_ratio(self.log_ratios, text)
        return *counts, base_failed, not base_failed and score >= self.threshold, score

    def _verdict(self) -> Column:
        return apply_text_udf("text", lambda: self._judge, _RESULT_SCHEMA)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the following quality metrics for each row. Words are split on ASCII whitespace.

        - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
        - ``n_repeat_words``: words covered by an 8-gram that occurs more than once;
        - ``base_failed``: the text has fewer than 20 words, or over 30% of them are in repeated 8-grams;
        - ``kept``: the base rules pass and ``log_ratio`` meets the threshold.

        Null or empty texts have all-zero metrics and are rejected. Duplicate rows get the same result.
        """
        return docs.select("doc_id", self._verdict().alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``judge`` marks as ``kept``, preserving all columns."""
        return docs.filter(self._verdict()["kept"])
