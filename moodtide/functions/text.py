"""Text cleaning and tokenization for posts. Whitespace means ASCII whitespace throughout."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    transform,
    trim,
    unhex,
    when,
)

_LINK_PATTERN = r"https?://\S+"


def _may_have_link(text: Column) -> Column:
    """Check cheaply for a possible link so that most texts can skip the regex."""
    return text.contains("://")


def remove_links(text: Column) -> Column:
    """Remove all links from ``text``, including those that start mid-word."""
    return when(
        _may_have_link(text), regexp_replace(text, _LINK_PATTERN, "")
    ).otherwise(text)


def count_links(text: Column) -> Column:
    """Count the links in ``text``, returning 0 for null."""
    return when(_may_have_link(text), regexp_count(text, lit(_LINK_PATTERN))).otherwise(
        0
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, r"\s+", " "))


def clean_text(text: Column) -> Column:
    """Remove links and normalize whitespace. Collectors store the text with no other changes."""
    return normalize_whitespace(remove_links(text))


def tokens(text: Column | str) -> Column:
    """Tokenize the lowercased text into maximal runs of a-z, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit("[a-z]+"), 0)


def hashtags(text: Column | str) -> Column:
    """Extract the distinct hashtags from ``text``, lowercased and without the leading '#'."""
    raw_tags = regexp_extract_all(text, lit("#([A-Za-z0-9_]+)"), 1)
    return array_distinct(transform(raw_tags, lambda tag: lower(tag)))


def count_char(text: Column | str, char: str) -> Column:
    """Count the occurrences of a single ASCII character in ``text``."""
    return octet_length(text) - octet_length(replace(text, lit(char), lit("")))


def digest(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of ``value``, used to avoid shuffling long texts."""
    return unhex(sha2(value, 256))
