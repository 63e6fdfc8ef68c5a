"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

An individual is an array that maps each item to a bin. Genes are whole bins, so that offspring inherit groups of
items that pack well together.
"""

from bisect import bisect_left, insort

import numpy as np

INJECTED_BINS = 4
DISSOLVED_BINS = 6
WEAK_BINS = 24


class Island:
    """Evolves a population of solutions for packing items of the given ``lengths`` into bins of fixed ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        if not 0 < lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"lengths must be from 1 to {capacity}")
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng

    def founders(self, size: int) -> list[np.ndarray]:
        """Create the initial population: one best-fit decreasing solution, and the rest by exact filling.

        Elitism guarantees that the best evolved solution is never worse than best-fit decreasing.
        """
        unassigned = np.full(len(self._lengths), -1, np.int32)
        return [
            self._best_fit(unassigned),
            *(self._fill_exactly(unassigned) for _ in range(size - 1)),
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Run one crossover and one mutation per generation and return the ``size`` fittest individuals, best first."""
        ranked = sorted(
            ((self.cost(member), member) for member in population),
            key=lambda pair: pair[0],
        )[:size]
        for _ in range(generations):
            receiver, donor = (
                ranked[index][1]
                for index in np.sort(self._random.integers(len(ranked), size=2))
            )
            for child in (self.crossover(receiver, donor), self.mutation(receiver)):
                cost = self.cost(child)
                if all(cost != existing_cost for existing_cost, _ in ranked):
                    insort(ranked, (cost, child), key=lambda pair: pair[0])
            del ranked[size:]
        return [individual for _, individual in ranked]

    def cost(self, bin_ids: np.ndarray) -> tuple[int, float]:
        """Return the cost to minimise: the bin count, then the negated sum of squared loads.

        The tie-breaker favours uneven loads, which make the least loaded bin easier to eliminate.
        """
        loads = self._loads(bin_ids)
        return len(loads), -float(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject whole donor bins into the receiver, favouring those fuller than their items' current bins.

        Receiver bins that contain an injected item are removed, and their other items are reinserted by best fit.
        """
        receiver_loads = self._loads(receiver)
        donor_loads = self._loads(donor)
        gain = donor_loads - np.bincount(donor, receiver_loads[receiver]) / np.bincount(
            donor
        )
        is_injected = np.isin(donor, self._some_of_the_first(-gain, INJECTED_BINS))
        child = np.where(np.isin(receiver, receiver[is_injected]), -1, receiver)
        child[is_injected] = len(receiver_loads) + donor[is_injected]
        return self._best_fit(child)

    def mutation(self, bin_ids: np.ndarray) -> np.ndarray:
        """Empty a sample of lightly loaded bins and some random bins, then repack their items."""
        loads = self._loads(bin_ids)
        light = self._some_of_the_first(loads, DISSOLVED_BINS)
        sampled = self._random.choice(bin_ids, DISSOLVED_BINS)
        return self._fill_exactly(
            np.where(np.isin(bin_ids, np.append(light, sampled)), -1, bin_ids)
        )

    def _best_fit(self, bin_ids: np.ndarray) -> np.ndarray:
        """Apply best-fit decreasing: put each unassigned item, longest first, into the fullest bin that fits it."""
        bin_ids = _renumber_bins(bin_ids)
        free = (self._capacity - self._loads(bin_ids)).astype(np.int64)
        open_bins = sorted(
            zip(free[free > 0].tolist(), np.flatnonzero(free).tolist(), strict=True)
        )
        n_bins = len(free)
        for item, length in self._loose(bin_ids):
            index = bisect_left(open_bins, (length, 0))
            remaining, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self._capacity, n_bins)
            )
            bin_ids[item], n_bins = bin_id, max(n_bins, bin_id + 1)
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        return bin_ids

    def _fill_exactly(self, bin_ids: np.ndarray) -> np.ndarray:
        """Start each new bin with the longest unassigned item, then try to fill it exactly with one or two more."""
        bin_ids = _renumber_bins(bin_ids)
        items_by_length: dict[int, list[int]] = {}
        for item, length in self._loose(bin_ids):
            items_by_length.setdefault(length, []).append(item)
        sizes, bin_id, free = sorted(items_by_length), int(bin_ids.max()), 0
        while sizes:
            if free < sizes[0]:
                bin_id, free = bin_id + 1, self._capacity
            length = sizes[bisect_left(sizes, free + 1) - 1]
            if length < free < self._capacity:
                candidates = (
                    sizes[i]
                    for i in range(
                        bisect_left(sizes, free / 2), bisect_left(sizes, free)
                    )
                )
                paired = (
                    size
                    for size in candidates
                    if len(items_by_length.get(free - size, ())) > (2 * size == free)
                )
                length = next(paired, length)
            bin_ids[items_by_length[length].pop()], free = bin_id, free - length
            if not items_by_length[length]:
                del items_by_length[length], sizes[bisect_left(sizes, length)]
        return bin_ids

    def _loose(self, bin_ids: np.ndarray) -> zip:
        """Return ``(item, length)`` pairs for unassigned items, longest first, with ties broken randomly."""
        items = self._random.permutation(np.flatnonzero(bin_ids < 0))
        items = items[np.argsort(-self._lengths[items], kind="stable")]
        return zip(items.tolist(), self._lengths[items].tolist(), strict=True)

    def _loads(self, bin_ids: np.ndarray) -> np.ndarray:
        return np.bincount(bin_ids + 1, self._lengths)[1:]

    def _some_of_the_first(self, keys: np.ndarray, max_samples: int) -> np.ndarray:
        candidates = np.argpartition(keys, min(WEAK_BINS, len(keys)) - 1)[:WEAK_BINS]
        return self._random.choice(
            candidates, self._random.integers(1, max_samples + 1)
        )


def _renumber_bins(bin_ids: np.ndarray) -> np.ndarray:
    """Renumber bins consecutively from 0. Unassigned items stay -1."""
    is_used = np.bincount(bin_ids + 1) > 0
    is_used[0] = False
    return (np.cumsum(is_used, dtype=np.int32) - 1)[bin_ids + 1]
