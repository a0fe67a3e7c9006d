"""Sentiment score normalization and classification as positive, neutral or negative."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, sqrt, struct, when

SENTIMENT_CLASSES = ("pos", "neutral", "neg")

# Scores from -0.1 to 0.1 inclusive are neutral.
NEUTRAL_BAND = 0.1

# A valence sum S is normalized to the score S / sqrt(S * S + 15).
NORMALIZATION_ALPHA = 15.0


def finite_or_null(score: Column) -> Column:
    """Replace NaN and infinite scores with null. Spark would otherwise rank NaN as the most positive score."""
    return when(F.abs(score) < float("inf"), score)


def to_tenths(valence: Column) -> Column:
    """Convert a word's valence to integer tenths, the unit that lexicons store."""
    return F.round(valence * 10).cast("int")


def squash(valence_sum: Column) -> Column:
    """Normalize a valence sum to a score between -1 and 1."""
    return valence_sum / sqrt(valence_sum * valence_sum + NORMALIZATION_ALPHA)


def denormalize_score(score: Column) -> Column:
    """Recover the valence sum from a score strictly between -1 and 1."""
    return score * sqrt(NORMALIZATION_ALPHA / (1 - score * score))


def class_predicates(
    score: Column, neutral_band: float = NEUTRAL_BAND
) -> dict[str, Column]:
    """Return a predicate on ``score`` for each sentiment class. A null score matches no class."""
    return {
        "pos": score > neutral_band,
        "neutral": score.between(-neutral_band, neutral_band),
        "neg": score < -neutral_band,
    }


def classify(score: Column, neutral_band: float = NEUTRAL_BAND) -> Column:
    """Return the sentiment class of ``score``, or null if the score is null."""
    return coalesce(
        *(
            when(predicate, name)
            for name, predicate in class_predicates(score, neutral_band).items()
        )
    )


def count_column_name(sentiment_class: str, suffix: str = "") -> str:
    """Return the output column name for a class count, such as ``pos_tweet_count_stream``."""
    return f"{sentiment_class}_tweet_count{suffix}"


def explode_by_class(get_columns: Callable[[str], Mapping[str, Column]]) -> Column:
    """Explode each row into one row per class, with ``sentiment_class`` and the columns from ``get_columns``."""
    structs = [
        struct(
            lit(name).alias("sentiment_class"),
            *(value.alias(key) for key, value in get_columns(name).items()),
        )
        for name in SENTIMENT_CLASSES
    ]
    return inline(array(*structs))
