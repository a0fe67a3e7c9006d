"""Look up each row's words in a table, avoiding an explode and join when the table is small."""

import zlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    crc32,
    explode,
    get,
    map_from_entries,
    struct,
    try_element_at,
)

from moodtide.functions.expressions import constant, let
from moodtide.functions.text import digest
from moodtide.support.frames import collect_if_small
from moodtide.support.skew import skew_join

INLINE_WORDS = 50_000

Lookup = Callable[[Column], Column]


def join_lookup_entries(
    df: DataFrame, text: str, keys: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add an array column of the ``lookup_df`` rows whose ``key`` is among the ``keys`` of each row's ``text``.

    Supports lookup tables of any size. Matches are joined back on a digest of the text, so rows need no ID
    and task retries are deterministic. Each array is bounded by the number of entries a single text can match.
    """
    hashed_df = df.withColumn("_digest", digest(text))
    keys_df = hashed_df.select("_digest", explode(array_distinct(keys)).alias("key"))
    entries = collect_set(struct(*lookup_df.columns)).alias(output_col)
    matches_df = skew_join(keys_df, lookup_df, "key").groupBy("_digest").agg(entries)
    joined_df = skew_join(hashed_df, matches_df, "_digest", "left")
    return joined_df.withColumn(output_col, coalesce(output_col, array())).drop(
        "_digest"
    )


class WordTable:
    """A lookup table of unique words (first column) and their values (second column), such as a lexicon.

    Tables of up to ``inline_limit`` words are inlined in the query plan as hash buckets, so a lookup is a plain
    expression that needs no shuffle or Python UDF and works in any streaming query. Larger tables are joined.
    """

    def __init__(self, entries_df: DataFrame, inline_limit: int = INLINE_WORDS):
        self._entries = entries_df.toDF("key", "value")
        self._found = f"_found_{entries_df.columns[1]}"
        self._buckets = None
        if (
            collected_rows := collect_if_small(self._entries, inline_limit)
        ) is not None:
            # Spark map lookups are linear scans, so use more buckets than words, leaving most of them empty.
            self._mask = (2 << len(collected_rows).bit_length()) - 1
            buckets: dict[int, dict] = {}
            for word, value in collected_rows:
                buckets.setdefault(zlib.crc32(word.encode()) & self._mask, {})[
                    word
                ] = value
            value_type = self._entries.schema["value"].dataType.simpleString()
            bucket_array = [
                buckets.get(bucket_index) for bucket_index in range(self._mask + 1)
            ]
            self._buckets = constant(bucket_array, f"ARRAY<MAP<STRING, {value_type}>>")

    @property
    def is_inline(self) -> bool:
        """Whether the table is inlined in the query plan, making ``prepare`` a no-op."""
        return self._buckets is not None

    def prepare(self, df: DataFrame, text: str, words: Column) -> DataFrame:
        """Prepare ``df`` for ``value`` lookups on the ``words`` of each row's ``text``. May add a temporary column."""
        if self.is_inline:
            return df
        joined_df = join_lookup_entries(df, text, words, self._entries, "_gathered")
        return joined_df.withColumn(self._found, map_from_entries("_gathered")).drop(
            "_gathered"
        )

    def value(self, word: Column) -> Column:
        """Look up a word in a prepared row, returning null if it is not in the table."""
        return (
            try_element_at(self._found, word)
            if self._buckets is None
            else self._from_buckets(self._buckets, word)
        )

    def using(self, build_expr: Callable[[Lookup], Column]) -> Column:
        """Return ``build_expr(value)``, embedding the table only once regardless of the number of lookups."""
        if self._buckets is None:
            return build_expr(self.value)
        return let(
            self._buckets,
            lambda buckets: build_expr(partial(self._from_buckets, buckets)),
        )

    def _from_buckets(self, buckets: Column, word: Column) -> Column:
        bucket_index = crc32(word.cast("binary")).bitwiseAND(self._mask).cast("int")
        return try_element_at(get(buckets, bucket_index), word)
