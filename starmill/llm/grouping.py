"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996). Each gene is a whole bin."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_DISPLACED = -1
_MAX_INJECTED_BINS = 6
_MAX_REMOVED_BINS = 6
_MUTATION_RATE = 0.3


@dataclass(frozen=True)
class Packing:
    """The bin id of each item and the load of each bin. Bin ids are contiguous and start at 0."""

    bins: np.ndarray
    loads: np.ndarray

    @property
    def cost(self) -> tuple[int, int]:
        """Sort key that prefers fewer bins, then uneven loads, because a nearly empty bin is easier to eliminate."""
        return len(self.loads), -int(self.loads @ self.loads)


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with positive `sizes` into bins of `capacity`."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def packing(self, bins: np.ndarray) -> Packing:
        loads = np.bincount(bins, self.sizes).astype(np.int64)
        return Packing((np.cumsum(loads > 0) - 1)[bins], loads[loads > 0])

    def founder(self, disorder: float) -> Packing:
        """Build an initial packing by best-fit decreasing, sorting on sizes perturbed by relative noise `disorder`."""
        return self._refit(np.full(len(self.sizes), _DISPLACED), disorder)

    def evolve(
        self, population: Sequence[Packing], population_size: int, n_offspring: int
    ) -> list[Packing]:
        """Generate `n_offspring` one at a time, keeping the best `population_size` distinct packings, best first."""
        survivors = {packing.cost: packing for packing in population}
        for _ in range(n_offspring):
            ranking = sorted(survivors)[:population_size]
            survivors = {cost: survivors[cost] for cost in ranking}
            rank_a, rank_b, donor_rank = self.random.integers(len(ranking), size=3)
            child = self.crossover(
                survivors[ranking[min(rank_a, rank_b)]], survivors[ranking[donor_rank]]
            )
            if self.random.random() < _MUTATION_RATE:
                child = self.mutate(child)
            survivors[child.cost] = child
        return [survivors[cost] for cost in sorted(survivors)[:population_size]]

    def crossover(self, recipient: Packing, donor: Packing) -> Packing:
        """Inject some well-filled donor bins, remove recipient bins that share items with them, and reinsert the
        displaced items by best fit. Selection favors donor bins whose items are poorly packed in the recipient.
        """
        waste = np.bincount(
            donor.bins, (self.capacity - recipient.loads)[recipient.bins]
        ) / np.bincount(donor.bins)
        gain = (waste - (self.capacity - donor.loads)).clip(min=0) * (
            donor.loads >= donor.loads.mean()
        )
        scores = gain * self.random.random(len(gain))
        n_injected = min(self.random.integers(_MAX_INJECTED_BINS) + 1, len(scores))
        is_injected = (
            (scores >= np.partition(scores, -n_injected)[-n_injected]) & (scores > 0)
        )[donor.bins]
        bins = self._without(recipient, recipient.bins[is_injected])
        return self._refit(
            np.where(is_injected, len(recipient.loads) + donor.bins, bins)
        )

    def mutate(self, packing: Packing) -> Packing:
        """Remove a few random bins, favoring emptier ones, and best-fit their items in a slightly shuffled order."""
        scores = (self.capacity + 1 - packing.loads) / self.random.exponential(
            size=len(packing.loads)
        )
        n_removed = min(_MAX_REMOVED_BINS, len(scores))
        return self._refit(
            self._without(packing, np.argpartition(scores, -n_removed)[-n_removed:]),
            disorder=0.3,
        )

    def _without(self, packing: Packing, removed_bins: np.ndarray) -> np.ndarray:
        bin_ids = np.arange(len(packing.loads))
        bin_ids[removed_bins] = _DISPLACED
        return bin_ids[packing.bins]

    def _refit(self, bins: np.ndarray, disorder: float = 0.0) -> Packing:
        """Reinsert displaced items by best-fit decreasing, opening a new bin when an item fits in no existing one."""
        items = np.flatnonzero(bins == _DISPLACED)
        items = items[
            np.argsort(
                -self.sizes[items] * self.random.normal(1, disorder, len(items)),
                kind="stable",
            )
        ]
        loads = np.bincount(bins + 1, self.sizes)[1:].astype(np.int64)
        open_bins = np.flatnonzero(
            (loads > 0)
            & (loads + self.sizes[items].min(initial=self.capacity) <= self.capacity)
        )
        bins_by_free_space = sorted(
            zip(
                (self.capacity - loads[open_bins]).tolist(),
                open_bins.tolist(),
                strict=True,
            )
        )
        n_bins, assignments = len(loads), []
        for size in self.sizes[items].tolist():
            best_fit_index = bisect_left(bins_by_free_space, (size,))
            if best_fit_index < len(bins_by_free_space):
                free_space, bin_id = bins_by_free_space.pop(best_fit_index)
            else:
                free_space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assignments.append(bin_id)
            if free_space > size:
                insort(bins_by_free_space, (free_space - size, bin_id))
        bins[items] = assignments
        return self.packing(bins)
