"""A fixed-size Bloom filter for map-side row filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from moodtide.support.frames import materialize_to_parquet

_BLOOM_FILTER_WORDS = 1 << 20


class BloomFilter:
    """A single-hash Bloom filter over a table of keys, for map-side membership tests without a shuffle.

    It is stored as at most ``words`` 64-bit words regardless of the key count, which bounds its broadcast size.
    There are no false negatives, and the false positive rate is at most keys / (64 * words).
    """

    def __init__(self, keys: DataFrame, words: int = _BLOOM_FILTER_WORDS):
        self._words = words
        word_index, bit_mask = self._place(xxhash64(*keys.columns))
        self._table = materialize_to_parquet(
            keys.groupBy(word_index.alias("sieve_word")).agg(
                bit_or(bit_mask).alias("sieve_bits")
            )
        )

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        bit_index = shiftrightunsigned(key_hash, 58).cast("int")
        return pmod(key_hash, lit(self._words)), call_function(
            "shiftleft", lit(1).cast("long"), bit_index
        )

    def mark(self, df: DataFrame, *key_columns: str) -> DataFrame:
        """Add a boolean ``passes`` column that is true if the row's key may be in the filter."""
        word_index, bit_mask = self._place(xxhash64(*key_columns))
        joined_df = df.join(
            broadcast(self._table), word_index == col("sieve_word"), "left"
        )
        might_contain = coalesce(
            col("sieve_bits").bitwiseAND(bit_mask) != 0, lit(False)
        )
        return joined_df.select(*df.columns, might_contain.alias("passes"))
