"""Column expressions that collectors apply to raw statuses. The predicates never evaluate to null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col

ENGLISH = ("en",)

# Most reposts are not flagged by the feed and can only be detected by this marker.
REPOST_MARKER = "RT @"


def is_extended() -> Column:
    """Check whether the status includes the untruncated full text."""
    return col("extended_tweet.full_text").isNotNull()


def body() -> Column:
    """Return the full text if present, falling back to the short text."""
    return coalesce("extended_tweet.full_text", "text")


def is_in_language(languages: Sequence[str] = ENGLISH) -> Column:
    """Check whether the language code exactly matches one of ``languages``."""
    return col("lang").isNotNull() & col("lang").isin(*languages)


def is_flagged_repost() -> Column:
    """Check whether the feed flags the status as a repost."""
    return col("retweeted").eqNullSafe(True)


def has_repost_marker() -> Column:
    """Check whether the short text contains the repost marker. A marker only in the full text indicates a quote."""
    return col("text").isNotNull() & col("text").contains(REPOST_MARKER)


def is_original() -> Column:
    """Check whether the status has non-null text and is not a repost."""
    return col("text").isNotNull() & ~is_flagged_repost() & ~has_repost_marker()
