"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are duplicates if they are identical after removing all ASCII whitespace. Candidates are narrowed by length, then
by prefix hash, and only texts that match on both are hashed in full. The text itself is never shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from moodtide.llm.staging import filter_documents, row_key, store, store_with_row_ids
from moodtide.support.sieve import BloomFilter
from moodtide.support.skew import with_group_totals

PREFIX_CHARS = 64
_WHITESPACE = " \t\n\x0b\x0c\r"


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def normalised_text() -> Column:
    """Return the ``text`` column with ASCII whitespace removed, treating null as an empty string."""
    text = _text_or_empty()
    for char in _WHITESPACE:
        text = replace(text, lit(char))
    return text


def _add_candidate_keys(
    docs: DataFrame, prefix_chars: int, *columns: Column | str
) -> DataFrame:
    content = docs.select(normalised_text().alias("content"), *columns)
    prefix_hash = xxhash64(substring("content", 1, prefix_chars))
    return content.withColumns(
        {"length": octet_length("content"), "prefix": prefix_hash}
    )


def _build_duplicate_key_filter(df: DataFrame, *key_cols: str) -> BloomFilter:
    """Build a Bloom filter of the keys that occur in more than one row."""
    return BloomFilter(
        df.groupBy(*key_cols).count().filter(col("count") > 1).select(*key_cols)
    )


def find_exact_duplicates(
    docs: DataFrame, extra_cols: Iterable[Column] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the named ``extra_cols`` for every input row.

    Each duplicate group retains the row with the most code points, breaking ties by smallest ID (nulls last).
    Exactly one row per group is marked ``kept``, even if rows are identical. Null, empty and blank texts form one group.
    A Bloom filter false positive costs an extra hash, but the row still ends up in its own group.
    """
    candidate_keys = store(
        _add_candidate_keys(docs, prefix_chars).select("length", "prefix")
    )
    same_length = (
        _build_duplicate_key_filter(candidate_keys, "length")
        .mark(candidate_keys, "length")
        .filter("passes")
    )
    key_filter = _build_duplicate_key_filter(same_length, "length", "prefix")

    passthrough = struct("doc_id", *extra_cols).alias("carried")
    keyed = _add_candidate_keys(
        docs,
        prefix_chars,
        "doc_id",
        length(_text_or_empty()).alias("chars"),
        passthrough,
    )
    digest = when(col("passes"), unhex(sha2("content", 256))).alias("digest")
    rows = store_with_row_ids(
        key_filter.mark(keyed, "length", "prefix").select(
            "doc_id", "chars", digest, "carried"
        )
    )

    sort_key = struct(
        (-col("chars")).alias("shortness"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
        "row",
    )
    aggregations = F.min(sort_key).alias("winner"), count("*").alias("group_size")
    candidates = with_group_totals(
        rows.filter(isnotnull("digest")), "digest", "row", *aggregations
    )
    singletons = rows.filter(isnull("digest")).withColumns(
        {"winner": sort_key, "group_size": lit(1)}
    )
    return candidates.unionByName(singletons).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("winner.row")).alias("kept"),
        *(
            col("carried")[name].alias(name)
            for name in rows.schema["carried"].dataType.names[1:]
        ),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, preserving all columns."""
    return filter_documents(
        docs, find_exact_duplicates(docs, [row_key()], prefix_chars)
    )
