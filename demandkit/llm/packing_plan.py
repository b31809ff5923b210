"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Identical sequences are represented as one layout with a count, so planning time and plan size depend on the capacity
and the number of groups, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops once the solution is provably within this relative gap of the LP optimum.
_TOLERANCE = 2e-4
_PIVOTS_PER_SIZE = 20


class SequenceLayout(NamedTuple):
    """A layout shared by ``count`` sequences. ``slots`` lists its ``(length, copies)`` pairs in order."""

    slots: tuple[tuple[int, int], ...]
    count: int

    @property
    def used(self) -> int:
        """The number of tokens in one sequence with this layout."""
        return sum(length * copies for length, copies in self.slots)


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    max_groups: int,
    small_piece_ratio: float,
) -> list[SequenceLayout]:
    """Compute layouts that hold exactly the given number of pieces of each length.

    Lengths above ``small_piece_ratio * capacity`` are sorted into at most ``max_groups`` groups of equal cardinality
    and rounded up to their group's maximum. Configurations are optimised over these rounded sizes, and the actual
    lengths are then restored. Small pieces and any remaining large ones are packed with best-fit decreasing.
    """
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_piece_ratio * capacity < length < capacity
    }
    queues = _build_linear_groups(large_counts, max_groups)
    sizes = np.array(list(queues), np.int64)
    demand = np.array(
        [sum(count for _, count in queue) for queue in queues.values()], float
    )

    layouts: list[SequenceLayout] = []
    for configuration, count in _optimise_configurations(sizes, demand, capacity):
        layouts += _assign_actual_lengths(
            [queues[size] for size in np.repeat(sizes, configuration)], count
        )

    remaining_counts = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for queue in queues.values():
        remaining_counts.update(dict(queue))
    return pack_best_fit_decreasing(layouts, remaining_counts, capacity)


def pack_best_fit_decreasing(
    layouts: Iterable[SequenceLayout], histogram: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Add each piece, longest first, to the fullest sequence it fits in, or start a new sequence if there is none."""
    by_free_space = sorted((capacity - layout.used, layout) for layout in layouts)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(by_free_space, (length,))
            free_space, layout = (
                by_free_space.pop(idx)
                if idx < len(by_free_space)
                else (capacity, SequenceLayout((), remaining))
            )
            copies = min(free_space // length, remaining)
            n_filled = min(layout.count, remaining // copies)
            remaining -= n_filled * copies
            insort(
                by_free_space,
                (
                    free_space - length * copies,
                    SequenceLayout((*layout.slots, (length, copies)), n_filled),
                ),
            )
            if layout.slots and n_filled < layout.count:
                insort(
                    by_free_space,
                    (free_space, SequenceLayout(layout.slots, layout.count - n_filled)),
                )
    return [layout for _, layout in by_free_space]


def _build_linear_groups(
    histogram: Mapping[int, int], max_groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to a queue of its actual ``[length, count]`` pairs, longest first."""
    cardinality = -(-sum(histogram.values()) // max_groups)
    counts_by_size: dict[int, Counter[int]] = {}
    size = free_in_group = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not free_in_group:
                size, free_in_group = length, cardinality
            n_assigned = min(remaining, free_in_group)
            counts_by_size.setdefault(size, Counter())[length] += n_assigned
            remaining = remaining - n_assigned
            free_in_group = free_in_group - n_assigned
    return {
        size: deque(map(list, counts.items()))
        for size, counts in counts_by_size.items()
    }


def _optimise_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return each configuration (piece counts per size) with its usage count, rounded down.

    Solves the cutting-stock LP by column generation (Gilmore and Gomory, 1961). Every iteration satisfies the full
    demand, so stopping early may use extra sequences but never drops pieces.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1.0 / (capacity // sizes))
    usage = basis_inverse @ demand
    lower_bound = sizes @ demand / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        knapsack_value, configuration = _solve_knapsack(
            sizes, basis_inverse.sum(axis=0), capacity
        )
        lower_bound = max(lower_bound, usage.sum() / knapsack_value)
        if usage.sum() <= lower_bound * (1 + _TOLERANCE):
            break
        direction = basis_inverse @ configuration
        ratios = np.divide(
            usage, direction, out=np.full(len(sizes), np.inf), where=direction > 1e-7
        )
        leaving = ratios.argmin()
        usage = np.maximum(usage - ratios[leaving] * direction, 0)
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis[leaving], basis_inverse[leaving], usage[leaving] = (
            configuration,
            pivot_row,
            ratios[leaving],
        )
    return [
        (configuration, int(count + 1e-6)) for configuration, count in zip(basis, usage)
    ]


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack for one sequence, vectorized over blocks of mutually independent capacities."""
    # best_values[capacity + free_space] is the optimum for that free space; the lower half marks overfull sequences.
    best_values = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
    item_values = np.maximum(prices, 0)
    step = int(sizes.min())
    for start in range(capacity + step, len(best_values), step):
        subproblem_values = np.lib.stride_tricks.sliding_window_view(
            best_values, min(step, len(best_values) - start)
        )[start - sizes]
        best_values[start : start + step] = (
            subproblem_values + item_values[:, None]
        ).max(axis=0)

    configuration = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while best_values[capacity + free_space] > 0:
        best_idx = (best_values[capacity + free_space - sizes] + item_values).argmax()
        configuration[best_idx] += prices[best_idx] > 0
        free_space -= sizes[best_idx]
    return best_values[-1], configuration


def _assign_actual_lengths(
    queues: list[deque[list[int]]], count: int
) -> list[SequenceLayout]:
    """Fill ``count`` sequences with one actual length from each queue. An exhausted queue leaves unused capacity."""
    slot_queues = [_dequeue_lengths(queue, count) for queue in queues]
    layouts = []
    while slot_queues := [slot_queue for slot_queue in slot_queues if slot_queue]:
        n_identical = min(slot_queue[0][1] for slot_queue in slot_queues)
        layouts.append(
            SequenceLayout(
                tuple(
                    Counter(
                        _dequeue_lengths(slot_queue, n_identical)[0][0]
                        for slot_queue in slot_queues
                    ).items()
                ),
                n_identical,
            )
        )
    return layouts


def _dequeue_lengths(queue: deque[list[int]], count: int) -> deque[list[int]]:
    dequeued: deque[list[int]] = deque()
    while count and queue:
        n_pieces = min(count, queue[0][1])
        dequeued.append([queue[0][0], n_pieces])
        count -= n_pieces
        queue[0][1] -= n_pieces
        if not queue[0][1]:
            queue.popleft()
    return dequeued
