"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to a bin id. Genes are whole bins, not individual items.
"""

from bisect import bisect_left, insort

import numpy as np

UNASSIGNED_BIN = -1
MAX_INJECTED_BINS = 4
EMPTIED_BINS = 3


class Island:
    """Evolves a population of packings. Item ``lengths`` must be sorted in descending order."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self._first_shorter = np.searchsorted(
            -self._lengths, -self._lengths, side="right"
        )
        self._fewest_bins = lower_bound(self._lengths, capacity)

    def settle(self, size: int) -> list[np.ndarray]:
        """Initialize a population with best-fit decreasing, then increasingly perturbed orders."""
        population = []
        for i in range(size):
            noise = 1 + 0.02 * i * self._random.standard_normal(len(self._lengths))
            order = np.argsort(-self._lengths * noise, kind="stable")
            population.append(
                self._best_fit(np.full(len(order), UNASSIGNED_BIN), order)
            )
            if self.is_optimal(population[-1]):
                break
        return population

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Add one child per generation and return the top ``size`` packings, lowest cost first."""
        by_cost = {
            self.cost(bins): bins for bins in sorted(population, key=np.ndarray.tobytes)
        }
        for _ in range(generations):
            ranked = [by_cost[cost] for cost in sorted(by_cost)[:size]]
            if self.is_optimal(ranked[0]):
                break
            rank_a, rank_b, donor_rank = self._random.integers(len(ranked), size=3)
            child = self.mutate(
                self.crossover(ranked[min(rank_a, rank_b)], ranked[donor_rank])
            )
            by_cost.setdefault(self.cost(child), child)
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return the bin count and negated sum of squared loads, so ties favour fuller bins."""
        loads = self._loads(bins)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, bins: np.ndarray) -> bool:
        return bins.max() < self._fewest_bins

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting some of the donor's well-filled bins into the receiver.

        Receiver bins that contain an injected item are removed, and their remaining items are
        reinserted. Among the fuller half of the donor's bins, selection favours those whose items
        are in underfilled bins in the receiver.
        """
        loads = self._loads(donor)
        gains = np.bincount(donor, loads[donor] - self._loads(receiver)[receiver])
        weights = np.where(loads >= np.median(loads), gains.clip(0) + 1, 0)
        num_injected = self._random.integers(1, MAX_INJECTED_BINS + 1)
        selected_bins = np.argsort(-weights * self._random.random(len(loads)))[
            :num_injected
        ]
        is_injected = np.isin(donor, selected_bins)
        child = np.where(
            np.isin(receiver, receiver[is_injected]), UNASSIGNED_BIN, receiver
        )
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self._repair(child)

    def mutate(self, bins: np.ndarray) -> np.ndarray:
        """Empty a few underfilled bins and reinsert their items."""
        slack = self._capacity - self._loads(bins)
        emptied_bins = np.argsort(-slack * self._random.random(len(slack)))[
            :EMPTIED_BINS
        ]
        return self._repair(np.where(np.isin(bins, emptied_bins), UNASSIGNED_BIN, bins))

    def _repair(self, bins: np.ndarray) -> np.ndarray:
        is_assigned = bins != UNASSIGNED_BIN
        bins[is_assigned] = (np.cumsum(np.bincount(bins[is_assigned]) > 0) - 1)[
            bins[is_assigned]
        ]
        self._trade_down(bins)
        return self._best_fit(bins, np.flatnonzero(bins == UNASSIGNED_BIN))

    def _trade_down(self, bins: np.ndarray) -> None:
        """Swap in unassigned items by best fit, evicting shorter ones that are easier to place."""
        lengths = self._lengths
        # Append a sentinel so that indexing with UNASSIGNED_BIN (-1) yields zero slack.
        slack = np.append(self._capacity - self._loads(bins), 0)
        for item in np.flatnonzero(bins == UNASSIGNED_BIN).tolist():
            while (start := self._first_shorter[item]) < len(bins):
                slack_after_swap = lengths[start:] + slack[bins[start:]] - lengths[item]
                # Viewed as unsigned, negative (infeasible) values rank above all feasible ones.
                best = slack_after_swap.view(np.uint64).argmin()
                if slack_after_swap[best] < 0:
                    break
                evicted = start + best
                slack[bins[evicted]] = slack_after_swap[best]
                bins[item], bins[evicted], item = bins[evicted], UNASSIGNED_BIN, evicted

    def _best_fit(self, bins: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if needed."""
        slack = self._capacity - self._loads(bins)
        usable = np.flatnonzero(
            slack >= self._lengths[items].min(initial=self._capacity)
        )
        open_bins = sorted(zip(slack[usable].tolist(), usable.tolist(), strict=True))
        num_bins = len(slack)
        assignments = []
        for length in self._lengths[items].tolist():
            index = bisect_left(open_bins, (length,))
            if index == len(open_bins):
                open_bins.append((self._capacity, num_bins))
                num_bins += 1
            bin_slack, bin_id = open_bins.pop(index)
            assignments.append(bin_id)
            if bin_slack > length:
                insort(open_bins, (bin_slack - length, bin_id))
        bins[items] = assignments
        return bins

    def _loads(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins - UNASSIGNED_BIN, self._lengths)[1:].astype(np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute the Martello-Toth lower bound on the number of bins.

    For each threshold ``k`` up to half the capacity, items longer than ``capacity - k`` count as a
    full bin because no item of length ``k`` or more fits with them. Items shorter than ``k`` are
    ignored.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    cum_counts = counts.cumsum()
    cum_volume = (counts * np.arange(capacity + 1)).cumsum()
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    num_large_items = len(lengths) - cum_counts[capacity - thresholds]
    medium_item_volume = cum_volume[capacity - thresholds] - cum_volume[thresholds - 1]
    return int((num_large_items - (-medium_item_volume // capacity)).max())
