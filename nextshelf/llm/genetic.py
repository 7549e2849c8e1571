"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to a zero-based bin index. Each gene is a whole bin.
"""

from bisect import bisect_left, insort

import numpy as np

# Maximum number of bins inherited from the second parent in crossover, and emptied by mutation, respectively.
INJECTED_BINS = 12
EMPTIED_BINS = 6


class Island:
    """Evolves a population of packings for the given item `lengths` and bin `capacity`."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population with best-fit decreasing, adding progressively more noise to the sort order."""
        return [
            self._best_fit(np.full(len(self.lengths), -1), blur=0.1 * i)
            for i in range(count)
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, num_children: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the population, best first.

        Once the population is full, each child replaces the worst packing if it has a lower cost.
        """
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(num_children):
            parents = list(population.values())
            child = self.cross(
                *(parents[i] for i in self.random.integers(len(parents), size=2))
            )
            population[self.cost(child)] = child
            population = {
                cost: population[cost] for cost in sorted(population)[:population_size]
            }
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favors fewer bins, then uneven loads, which are closer to eliminating a bin."""
        bin_loads = self._fills(packing)
        return len(bin_loads), -int(bin_loads @ bin_loads)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Cross over two packings by injecting some of the donor's fuller bins into the recipient.

        Recipient bins that held the injected items are emptied, as are a few underfilled bins as a mutation.
        The displaced items are reinserted using best fit.
        """
        bin_loads = self._fills(donor)
        is_injected = np.isin(
            donor,
            self._some(np.flatnonzero(bin_loads >= bin_loads.mean()), INJECTED_BINS),
        )
        bin_loads = self._fills(recipient)
        underfilled_bins = self._some(
            np.flatnonzero(bin_loads <= bin_loads.mean()), EMPTIED_BINS
        )
        is_displaced = np.isin(
            recipient, np.concatenate([recipient[is_injected], underfilled_bins])
        )
        child = np.where(
            is_injected, len(bin_loads) + donor, np.where(is_displaced, -1, recipient)
        )
        return self._best_fit(child, blur=self.random.choice([0, 0.3]))

    def _some(self, bins: np.ndarray, max_samples: int) -> np.ndarray:
        return self.random.choice(bins, self.random.integers(max_samples) + 1)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _best_fit(self, packing: np.ndarray, blur: float) -> np.ndarray:
        """Place each unassigned item (bin -1), longest first, in the bin with the tightest fit."""
        unassigned = np.flatnonzero(packing < 0)
        unassigned = unassigned[
            np.argsort(
                -self.lengths[unassigned]
                * self.random.lognormal(0, blur, len(unassigned))
            )
        ]
        bin_loads = self._fills(packing)
        packing = np.concatenate([[0], np.cumsum(bin_loads > 0)])[packing + 1] - 1
        free_space = self.capacity - bin_loads[bin_loads > 0]

        # Encode each bin as `free_space * stride + bin_index` so that a binary search finds the tightest fit.
        stride, num_bins = len(packing), len(free_space)
        open_bins = np.sort(
            (free_space * stride + np.arange(num_bins))[free_space > 0]
        ).tolist()
        for item, scaled_length in zip(
            unassigned.tolist(), (self.lengths[unassigned] * stride).tolist()
        ):
            idx = bisect_left(open_bins, scaled_length)
            if idx == len(open_bins):
                open_bins.append(self.capacity * stride + num_bins)
                num_bins += 1
            best_bin = open_bins.pop(idx)
            packing[item] = best_bin % stride
            insort(open_bins, best_bin - scaled_length)
        return packing
