"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

Sets are grouped into bands by size, and a pair belongs to the band of its larger set. The threshold then bounds the
pair's Hamming distance, the number of shingles in which they differ. Each band partitions the shingle domain into
parts, and each part into cells. A signature hashes the set's shingles in one subset of a part's cells, and all subsets
that omit ``free`` cells are enumerated. There are enough parts that a similar pair differs in at most ``free`` cells
of some part, and therefore agrees on the subset that omits them.

Prefix filtering reduces the number of signatures. All sets sort their signatures in the same order, rarest first. Each
unmatched signature tightens a lower bound on the distance, and a set stops emitting signatures once that bound exceeds
the maximum distance to any similar set.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np

from moodtide.llm.hashing import mix64

_FIRST_BAND_UPPER_BOUND = 32
# Multiplier on the minimum number of parts. Extra parts let a set skip its empty and frequent signatures.
_SPARE_PARTS = 2.5


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme with a Jaccard ``threshold``, ``cells`` per part, and ``free`` cells omitted per signature.

    Distances are expressed in units of ``1 / scale`` so that all bounds are integers. Methods that operate on sizes
    accept scalars, arrays and Spark columns.
    """

    threshold: Fraction
    cells: int = 3
    free: int = 1

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.free < self.cells):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a signature must keep a cell"
            )

    @property
    def scale(self) -> int:
        """The number of distance units per differing shingle."""
        return self.threshold.denominator + self.threshold.numerator

    def similar(self, overlap, size, other_size):
        """Return whether two sets with ``overlap`` shingles in common meet the similarity threshold."""
        return overlap * self.scale >= (size + other_size) * self.threshold.numerator

    def allowance(self, size, num_shared):
        """Return a set's share of a pair's distance budget, minus the shingles unique to that set."""
        return (
            size * (self.threshold.denominator - self.threshold.numerator)
            - (size - num_shared) * self.scale
        )

    def largest_partner(self, size: int, num_shared: int) -> int:
        """Return the maximum size of a similar set, given that only ``num_shared`` shingles can overlap."""
        return num_shared * self.scale // self.threshold.numerator - size

    @cached_property
    def _subsets(self) -> np.ndarray:
        return np.array(list(combinations(range(self.cells), self.cells - self.free)))

    @cached_property
    def _proof_steps(self) -> np.ndarray:
        """The increase in the distance lower bound from each successive unmatched signature of a part."""
        num_subsets, subset_size = self._subsets.shape
        max_unmatched = [
            num_subsets - math.comb(self.cells - distance, subset_size)
            for distance in range(self.free + 2)
        ]
        return np.diff(np.searchsorted(max_unmatched, np.arange(num_subsets + 1)))

    def sign(
        self, shingles: np.ndarray, counts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and, for each, the distance lower bound if no earlier signature matches.

        ``size`` is the full set size. ``shingles`` holds only the shingles that may occur in other sets, and ``counts``
        holds the number of sets for each.
        """
        max_similar_size = self.largest_partner(size, len(shingles))
        signatures, min_distances = [], []
        for upper_bound in _band_upper_bounds(size, max_similar_size):
            band_signatures, band_distances = self._in_band(
                shingles, counts, upper_bound
            )
            other_size = min(upper_bound, max_similar_size)
            in_prefix = band_distances <= self.allowance(
                size, len(shingles)
            ) + self.allowance(other_size, other_size)
            signatures.append(band_signatures[in_prefix])
            min_distances.append(band_distances[in_prefix])
        return np.concatenate(signatures).view(np.int64), np.concatenate(min_distances)

    def _in_band(
        self, shingles: np.ndarray, counts: np.ndarray, upper_bound: int
    ) -> tuple[np.ndarray, np.ndarray]:
        max_distance = 2 * self.allowance(upper_bound, upper_bound) // self.scale
        num_parts = math.ceil(_SPARE_PARTS * (max_distance + 1) / (self.free + 1))
        cell_ids = ((shingles >> 32) * np.uint64(num_parts * self.cells) >> 32).astype(
            np.intp
        )

        def aggregate_subsets(
            ufunc: np.ufunc, values: np.ndarray, identity: int
        ) -> np.ndarray:
            by_cell = np.full(num_parts * self.cells, identity, values.dtype)
            ufunc.at(by_cell, cell_ids, values)
            return ufunc.reduce(
                by_cell.reshape(num_parts, self.cells)[:, self._subsets], axis=2
            ).ravel()

        subset_ids = np.arange(
            num_parts * len(self._subsets), dtype=np.uint64
        ) + np.uint64(upper_bound << 32)
        signatures = mix64(aggregate_subsets(np.add, shingles, 0) + mix64(subset_ids))
        min_counts = aggregate_subsets(np.minimum, counts, np.iinfo(counts.dtype).max)
        order = np.lexsort(
            (
                signatures,
                -aggregate_subsets(np.add, np.ones_like(counts), 0),
                min_counts,
            )
        )
        rank_in_part = (
            order.argsort()
            .reshape(num_parts, -1)
            .argsort(axis=1)
            .argsort(axis=1)
            .ravel()
        )
        increments = self._proof_steps[rank_in_part[order]] * self.scale
        return signatures[order], np.cumsum(increments) - increments


def _band_upper_bounds(size: int, max_similar_size: int) -> Iterator[int]:
    """Yield the upper bounds of the bands from ``size`` to ``max_similar_size``. Each bound doubles the previous."""
    upper_bound = max(1 << (size - 1).bit_length(), _FIRST_BAND_UPPER_BOUND)
    yield upper_bound
    while upper_bound < max_similar_size:
        upper_bound *= 2
        yield upper_bound
