"""Plan a bin packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

Sequences with the same layout are represented by one `SequenceBatch`, so time and memory depend on the
capacity and the number of groups rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# A solution is accepted as optimal once it is within this relative gap, or half a sequence, of a lower bound.
_OPTIMALITY_GAP = 1e-4
_EPSILON = 1e-9


class SequenceBatch(NamedTuple):
    """A set of sequences with the same layout.

    `room` is the free capacity per sequence, `contents` holds the ordered (length, copies) pairs, and
    `sequences` is the number of sequences.
    """

    room: int
    contents: tuple[tuple[int, int], ...]
    sequences: int

    def holding(self, length: int, copies: int, num_sequences: int) -> SequenceBatch:
        """Return a batch of `num_sequences` sequences with `copies` pieces of `length` appended to this layout."""
        return SequenceBatch(
            self.room - length * copies,
            (*self.contents, (length, copies)),
            num_sequences,
        )


def plan_batches(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[SequenceBatch]:
    """Plan sequences that hold exactly the pieces in `histogram`, a mapping from length to piece count."""
    remaining = Counter(histogram)
    large_lengths = sorted(
        length for length in +remaining if length > capacity * small_share
    )
    groups_by_size = group_by_rounded_length(
        {length: remaining[length] for length in large_lengths}, groups
    )
    configurations = solve_configuration_lp(
        {size: group.total() for size, group in groups_by_size.items()}, capacity
    )
    batches = []
    for sizes, num_sequences in sorted(configurations, reverse=True):
        batches += _fill_configuration(
            sizes, SequenceBatch(capacity, (), num_sequences), large_lengths, remaining
        )
    return best_fit_decreasing(batches, remaining, capacity)


def group_by_rounded_length(
    histogram: Mapping[int, int], groups: int
) -> dict[int, Counter]:
    """Split the pieces, longest first, into groups of equal cardinality, keyed by each group's maximum length."""
    cardinality = -(-sum(histogram.values()) // groups)
    groups_by_size: dict[int, Counter] = defaultdict(Counter)
    size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            groups_by_size[size][length] += num_assigned
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return dict(groups_by_size)


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return (configuration, sequence count) pairs for packing the sizes in `demand`.

    Solves the configuration linear programme by column generation (Gilmore and Gomory, 1961) and rounds
    the solution down, which leaves less than one sequence per size for the caller to place.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    # Perturb the demands slightly to keep the simplex method from cycling.
    perturbed_demand = np.array([demand[size] for size in sizes]) * (
        1 + _EPSILON * np.sqrt(np.arange(2, len(sizes) + 2))
    )
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    lower_bound = perturbed_demand @ sizes / capacity
    while True:
        solution, dual_prices = basis_inverse @ perturbed_demand, basis_inverse.sum(
            axis=0
        )
        configuration = _solve_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, solution.sum() / (dual_prices @ configuration))
        if solution.sum() - lower_bound <= max(0.5, _OPTIMALITY_GAP * lower_bound):
            return [
                (np.repeat(sizes, copies).tolist(), int(count))
                for copies, count in zip(basis, solution)
                if count >= 1
            ]
        direction = basis_inverse @ configuration
        leaving_index = np.argmin(
            np.where(
                direction > _EPSILON, solution / np.maximum(direction, _EPSILON), np.inf
            )
        )
        pivot_row = basis_inverse[leaving_index] / direction[leaving_index]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving_index], basis[leaving_index] = pivot_row, configuration


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack for one sequence and return the piece count per size. `sizes` must be descending."""
    max_smaller_price = np.maximum.accumulate(np.append(prices, 0)[::-1])[-2::-1]
    undominated = np.flatnonzero(prices > max_smaller_price)
    min_size = sizes[undominated[-1]]
    # Negative indices wrap around to the -inf second half, which rules out pieces that do not fit.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        best_value[capacities] = (
            best_value[capacities[:, None] - sizes[undominated]] + prices[undominated]
        ).max(axis=1)
    counts = np.zeros(len(sizes), np.int64)
    free_capacity = capacity
    while free_capacity >= min_size:
        best_index = undominated[
            np.argmax(
                best_value[free_capacity - sizes[undominated]] + prices[undominated]
            )
        ]
        counts[best_index] += 1
        free_capacity -= sizes[best_index]
    return counts


def _fill_configuration(
    sizes: list[int], empty_batch: SequenceBatch, lengths: list[int], remaining: Counter
) -> list[SequenceBatch]:
    """Fill a configuration's rounded slots with actual pieces, updating `remaining` and `lengths` in place.

    Each slot gets the longest of the ascending `lengths` that still leaves later slots their rounded sizes.
    This reclaims the slack from rounding, which would otherwise be left in fragments too small to use.
    """
    batches, reserved = [empty_batch], sum(sizes)
    for size in sizes:
        pending, batches, reserved = batches, [], reserved - size
        while pending:
            batch = pending.pop()
            num_fitting = bisect_right(lengths, batch.room - reserved)
            if not num_fitting:
                batches.append(batch)
                continue
            length = lengths[num_fitting - 1]
            num_assigned = min(batch.sequences, remaining[length])
            batches.append(batch.holding(length, 1, num_assigned))
            remaining[length] -= num_assigned
            if not remaining[length]:
                del lengths[num_fitting - 1]
            if num_assigned < batch.sequences:
                pending.append(batch._replace(sequences=batch.sequences - num_assigned))
    return [batch for batch in batches if batch.contents]


def best_fit_decreasing(
    batches: list[SequenceBatch], histogram: Mapping[int, int], capacity: int
) -> list[SequenceBatch]:
    """Put each piece, longest first, into the fullest sequence that has room for it, or into a new one."""
    batches = sorted(batches)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(batches, (length,))
            batch = (
                batches.pop(index)
                if index < len(batches)
                else SequenceBatch(capacity, (), count)
            )
            copies = min(batch.room // length, count)
            num_filled = min(batch.sequences, count // copies)
            insort(batches, batch.holding(length, copies, num_filled))
            if batch.contents and num_filled < batch.sequences:
                insort(batches, batch._replace(sequences=batch.sequences - num_filled))
            count -= copies * num_filled
    return batches
