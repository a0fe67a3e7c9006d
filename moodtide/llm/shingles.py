"""Build the distinct shingle sets of a corpus and prune them for a similarity join.

Most shingles occur in only one set and can never match. A corpus-wide frequency count prunes them, along with any
set left with too few shingles to be similar to another. Texts are scanned twice and never shuffled.

Shingles and sets are identified by 64-bit hashes. Any given pair collides with probability 2^-64.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, pmod
from xxhash import xxh3_64_digest

from moodtide.llm.hashing import (
    mix64,
    occurrences,
    find_run_starts,
    hash_ngrams,
    hash_words,
)
from moodtide.llm.partenum import PartEnum
from moodtide.llm.staging import row_key, store, store_with_row_ids
from moodtide.llm.tasks import (
    to_arrow_data_type,
    batched_by,
    map_rows,
    apply_text_udf,
    text_bytes,
)

SHINGLES_PER_BUCKET = 1 << 20

_MIN_BUCKETS = 64
_SHUFFLE_BATCH_SIZE = 1 << 18
_PROBE_SAMPLING_MODULUS = 256
_MIN_PROBES = 4
_MAX_FREQUENCY = 1 << 19
_MAX_CACHED_SETS = 1 << 18
_PACKED_BATCH_SCHEMA = "bucket BIGINT, shingles BINARY, owners BINARY"
_COUNTED_BATCH_SCHEMA = f"{_PACKED_BATCH_SCHEMA}, counts BINARY"
_SET_SIGNATURES_SCHEMA = """set_id BIGINT, size BIGINT, shared BIGINT, largest_partner BIGINT, rarity DOUBLE, shingles BINARY,
    signature ARRAY<BIGINT>, proven ARRAY<BIGINT>"""


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's ``width``-word shingles, with ASCII letters lowercased.

    A text with fewer than ``width`` words forms a single shingle, or none if it has no words.
    """
    words = hash_words(text.lower().split())
    sorted_hashes = np.sort(hash_ngrams(words, min(width, len(words)) or 1))
    return sorted_hashes[find_run_starts(sorted_hashes)]


def _compute_set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(xxh3_64_digest(shingles), signed=True)


def _summarize_shingles(width: int, text: bytes) -> tuple:
    shingles = hash_shingles(text, width)
    set_id = _compute_set_id(shingles)
    probes = shingles[
        shingles % _PROBE_SAMPLING_MODULUS == set_id % _PROBE_SAMPLING_MODULUS
    ]
    return len(shingles), set_id if len(shingles) else None, probes.view(np.int64)


def build_set_membership(docs: DataFrame, width: int) -> DataFrame:
    """Materialize ``doc_id``, ``row_key``, ``row``, ``n_shingles`` and ``set_id`` (null for an empty set) per row.

    ``probes`` is a 1-in-256 sample of the set's shingles, with the selection varying by set.
    """
    summary_schema = "n_shingles BIGINT, set_id BIGINT, probes ARRAY<BIGINT>"
    summary = apply_text_udf(
        "text", lambda: partial(_summarize_shingles, width), summary_schema
    ).alias("set")
    return store_with_row_ids(
        docs.select("doc_id", row_key(), summary).select("doc_id", "row_key", "set.*")
    )


def _pack_by_partition(
    partition_ids: np.ndarray, *arrays: np.ndarray
) -> Iterator[tuple]:
    """Yield each partition id with its slice of each array as bytes. This is far cheaper than one row per element."""
    order = np.argsort(partition_ids, kind="stable")
    partition_ids, arrays = partition_ids[order], [array[order] for array in arrays]
    starts = find_run_starts(partition_ids).tolist()
    for start, end in zip(starts, [*starts[1:], len(partition_ids)]):
        yield int(partition_ids[start]), *(
            array[start:end].tobytes() for array in arrays
        )


def _unpack_column(batches: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(batches[column].to_pylist()), dtype)


@dataclass(frozen=True)
class _Census:
    """Counts the sets containing each shingle, using hash buckets of roughly equal size.

    Frequent shingles would cause skew, so they are salted across all buckets and their counts are estimated from the
    probes. Counts above one only affect signature ordering, so the estimates cannot change the result.
    """

    width: int
    buckets: int
    frequent: np.ndarray
    estimates: np.ndarray

    @classmethod
    def plan(cls, sets: DataFrame, width: int, bucket_size: int) -> "_Census":
        num_shingles, num_probes = (
            total or 0
            for total in sets.agg(F.sum("n_shingles"), F.sum(F.size("probes"))).first()
        )
        probe_counts = (
            sets.select(explode("probes").alias("shingle")).groupBy("shingle").count()
        )
        # At most _MAX_FREQUENCY shingles can each reach this share of the probes, which bounds the rows collected.
        frequent = probe_counts.filter(
            col("count") >= max(num_probes / _MAX_FREQUENCY, _MIN_PROBES)
        ).toArrow()
        frequent = frequent.sort_by("shingle")
        num_buckets = max(math.ceil(num_shingles / bucket_size), _MIN_BUCKETS)
        return cls(
            width,
            num_buckets,
            frequent["shingle"].to_numpy(),
            frequent["count"].to_numpy() * _PROBE_SAMPLING_MODULUS,
        )

    def _estimated(self, shingles: np.ndarray) -> np.ndarray:
        """Return the estimated count for each frequent shingle, and 0 for all others."""
        if not len(self.frequent):
            return np.zeros(len(shingles), np.int64)
        indices = np.searchsorted(self.frequent, shingles).clip(
            max=len(self.frequent) - 1
        )
        return np.where(self.frequent[indices] == shingles, self.estimates[indices], 0)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self.buckets).astype(np.min_scalar_type(self.buckets))

    def _distinct_sets(
        self, rows: Iterator[tuple[bytes]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        seen = set()
        for (text,) in rows:
            shingles = hash_shingles(text, self.width)
            if len(seen) > _MAX_CACHED_SETS:
                seen.clear()
            if (set_id := _compute_set_id(shingles)) not in seen:
                seen.add(set_id)
                yield set_id, shingles.view(np.int64)

    def deal(self, rows: Iterator[tuple[bytes]]) -> Iterator[tuple]:
        """Yield packed batches of shingles and set ids, keyed by shingle bucket. Sets are deduplicated per task."""
        for batch in batched_by(
            self._distinct_sets(rows), lambda entry: len(entry[1]), _SHUFFLE_BATCH_SIZE
        ):
            batch_set_ids, sets = zip(*batch)
            shingles = np.concatenate(sets)
            set_ids = np.repeat(batch_set_ids, [len(members) for members in sets])
            partition_keys = shingles.copy()
            is_frequent = self._estimated(shingles) > 0
            partition_keys[is_frequent] = mix64(
                (shingles[is_frequent] ^ set_ids[is_frequent]).view(np.uint64)
            ).view(np.int64)
            yield from _pack_by_partition(
                self._bucket(partition_keys), shingles, set_ids
            )

    def count(self, batches: pa.Table) -> list[tuple]:
        """Return packed batches of one bucket's shared shingles, set ids and counts, keyed by set bucket."""
        shingles = _unpack_column(batches, "shingles", np.int64)
        set_ids = _unpack_column(batches, "owners", np.int64)
        repeated_indices = np.flatnonzero(
            (occurrences(shingles) > 1) | (self._estimated(shingles) > 0)
        )
        order = repeated_indices[
            np.lexsort((shingles[repeated_indices], set_ids[repeated_indices]))
        ]
        shingles = shingles[order]
        set_ids = set_ids[order]
        is_distinct = np.ones(len(order), bool)
        is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (
            set_ids[1:] != set_ids[:-1]
        )
        shingles = shingles[is_distinct]
        set_ids = set_ids[is_distinct]
        estimates = self._estimated(shingles)
        counts = np.where(estimates > 0, estimates, occurrences(shingles))
        is_shared = counts > 1
        return list(
            _pack_by_partition(
                self._bucket(set_ids[is_shared]),
                shingles[is_shared],
                set_ids[is_shared],
                counts[is_shared],
            )
        )


def _generate_signatures(
    scheme: PartEnum, batches: pa.Table, sizes: pa.Table
) -> Iterator[tuple]:
    set_ids = _unpack_column(batches, "owners", np.int64)
    order = np.argsort(set_ids, kind="stable")
    shingles = _unpack_column(batches, "shingles", np.uint64)[order]
    counts = _unpack_column(batches, "counts", np.int64)[order]
    size_by_set_id = dict(
        zip(sizes["set_id"].to_pylist(), sizes["n_shingles"].to_pylist())
    )
    starts = find_run_starts(set_ids[order]).tolist()
    for set_id, start, end in zip(
        set_ids[order[starts]].tolist(), starts, [*starts[1:], len(set_ids)]
    ):
        size = size_by_set_id[set_id]
        num_shared = end - start
        if scheme.similar(num_shared, size, num_shared):
            rarity = (size - num_shared + math.fsum(1 / counts[start:end])) / size
            packed_shingles = np.sort(shingles[start:end]).tobytes()
            signatures = scheme.sign(shingles[start:end], counts[start:end], size)
            yield set_id, size, num_shared, scheme.largest_partner(
                size, num_shared
            ), rarity, packed_shingles, *signatures


def build_set_signatures(
    docs: DataFrame,
    membership: DataFrame,
    width: int,
    scheme: PartEnum,
    bucket_size: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Materialize one row for each distinct set that may be similar to another.

    Columns are ``set_id``, ``size``, the count (``shared``) and hashes (``shingles``) of its shared shingles,
    ``largest_partner``, the ``signature`` and ``proven`` arrays from ``PartEnum.sign``, and ``rarity``, which is
    lowest for the most central set in a near-duplicate cluster.
    """
    sets = membership.filter(isnotnull("set_id")).dropDuplicates(["set_id"])
    counter = _Census.plan(sets, width, bucket_size)
    counted_type = to_arrow_data_type(_COUNTED_BATCH_SCHEMA)
    signature_type = to_arrow_data_type(_SET_SIGNATURES_SCHEMA)

    def count_shingles(batches: pa.Table) -> pa.Table:
        return pa.Table.from_struct_array(
            pa.array(counter.count(batches), counted_type)
        )

    def compute_signatures(batches: pa.Table, sizes: pa.Table) -> pa.Table:
        return pa.Table.from_struct_array(
            pa.array(list(_generate_signatures(scheme, batches, sizes)), signature_type)
        )

    by_shingle = map_rows(
        docs.select(text_bytes().alias("text")), counter.deal, _PACKED_BATCH_SCHEMA
    ).groupBy("bucket")
    by_set = by_shingle.applyInArrow(count_shingles, _COUNTED_BATCH_SCHEMA).groupBy(
        "bucket"
    )
    sizes = sets.select(
        pmod("set_id", lit(counter.buckets)).alias("bucket"), "set_id", "n_shingles"
    )
    return store(
        by_set.cogroup(sizes.groupBy("bucket")).applyInArrow(
            compute_signatures, _SET_SIGNATURES_SCHEMA
        )
    )
