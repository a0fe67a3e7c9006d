"""A single island of an island-model grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to a zero-based bin index. Each gene is a whole bin.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 4
_MAX_ELIMINATED_BINS = 4


@dataclass(frozen=True)
class Island:
    """The item lengths, bin capacity and random number generator used to evolve one population."""

    lengths: np.ndarray
    capacity: int
    chance: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load of each bin, ignoring unassigned items."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that prefers fewer bins, then uneven loads, which make a bin easier to eliminate."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return Martello and Toth's L2 lower bound, which counts gaps too small for items above a cutoff as waste."""
        sizes = np.sort(self.lengths)
        prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
        cutoffs = np.concatenate([[0], sizes[2 * sizes <= self.capacity]])
        start = np.searchsorted(sizes, cutoffs)
        large_start = np.searchsorted(sizes, self.capacity - cutoffs, "right")
        bounds = (
            len(sizes)
            - large_start
            - (prefix_sums[start] - prefix_sums[large_start]) // self.capacity
        )
        return max(int(bounds.max()), np.count_nonzero(2 * sizes > self.capacity))

    def settle(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing, then best-fit on increasingly noisy orderings."""
        empty = np.full(len(self.lengths), _UNASSIGNED, np.int32)
        population = [self._best_fit(empty, self.lengths)]
        if self.cost(population[0])[0] > self.fewest_bins():
            for i in range(1, population_size):
                population.append(
                    self._best_fit(
                        empty,
                        self.lengths * self.chance.normal(1, 0.02 * i, len(empty)),
                    )
                )
        return population

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Breed up to ``num_offspring`` times, stopping at the lower bound, and return the top packings, best first."""
        packings_by_cost = {self.cost(packing): packing for packing in population}
        lower_bound = self.fewest_bins()
        for _ in range(num_offspring):
            costs = sorted(packings_by_cost)[:population_size]
            if costs[0][0] <= lower_bound:
                break
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs}
            donor_index, *tournament = self.chance.integers(len(costs), size=3)
            child = self.breed(
                packings_by_cost[costs[donor_index]],
                packings_by_cost[costs[min(tournament)]],
            )
            packings_by_cost[self.cost(child)] = child
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def breed(self, donor: np.ndarray, recipient: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some of the donor's well-filled bins into the recipient and repack displaced items.

        Recipient bins that contain an injected item are eliminated. The mutation step also eliminates a few bins,
        sampled in proportion to their unused capacity.
        """
        donor_loads = self.fills(donor)
        slack = self.capacity - self.fills(recipient)
        candidate_bins = np.flatnonzero(donor_loads >= donor_loads.mean())
        is_injected = np.isin(
            donor,
            self.chance.choice(
                candidate_bins, self.chance.integers(_MAX_INJECTED_BINS) + 1
            ),
        )
        mutated_bins = self.chance.choice(
            len(slack), _MAX_ELIMINATED_BINS, p=(slack + 1e-9) / (slack + 1e-9).sum()
        )
        is_displaced = np.isin(
            recipient, np.concatenate([recipient[is_injected], mutated_bins])
        )
        child = np.where(
            is_injected,
            donor + len(slack),
            np.where(is_displaced, _UNASSIGNED, recipient),
        )
        return self._best_fit(self._trade_up(child), self.lengths)

    def _trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unassigned item with a smaller packed one where it fits, since small items are easier to repack."""
        slack = np.append(self.capacity - self.fills(packing), 0)
        for item in np.flatnonzero(packing == _UNASSIGNED):
            gains = self.lengths[item] - self.lengths
            gains[gains > slack[packing]] = 0
            swap_item = gains.argmax()
            if gains[swap_item] > 0:
                slack[packing[swap_item]] -= gains[swap_item]
                packing[item], packing[swap_item] = packing[swap_item], _UNASSIGNED
        return packing

    def _best_fit(self, packing: np.ndarray, priority: np.ndarray) -> np.ndarray:
        """Place each unassigned item, highest priority first, in the fullest bin with enough remaining capacity."""
        packing, loads = packing.copy(), self.fills(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_slack = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        pending = np.flatnonzero(packing == _UNASSIGNED)
        pending = pending[np.argsort(-priority[pending], kind="stable")]
        for new_bin, (item, length) in enumerate(
            zip(pending.tolist(), self.lengths[pending].tolist()), len(loads)
        ):
            index = bisect_left(bins_by_slack, (length, 0))
            slack, target_bin = (
                bins_by_slack.pop(index)
                if index < len(bins_by_slack)
                else (self.capacity, new_bin)
            )
            packing[item] = target_bin
            if slack > length:
                insort(bins_by_slack, (slack - length, target_bin))
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]
