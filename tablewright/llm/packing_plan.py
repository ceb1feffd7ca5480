"""Bin packing on a length histogram, using the configuration linear program (Gilmore and Gomory 1961).

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the fractional number of
sequences whose configurations cover the histogram. Its size depends only on the capacity, not on the corpus.
"""

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Configuration = tuple[int, ...]

# Later passes use lower learning rates, and start with higher prices for the lengths the previous pass placed last.
_LEARNING_RATES = (0.3, 0.03, 0.003)
_STEPS_PER_LENGTH = 2
_ROUNDING_FRACTIONS = (1.0, 0.98, 0.95, 0.9, 0.8, 0.5, 0.25, 0.1)


def plan_packing(demand: np.ndarray, tolerance: float = 2e-4) -> Counter[Configuration]:
    """Return the sequence count per configuration that packs exactly ``demand[n]`` pieces of each length n >= 1.

    The capacity is ``len(demand) - 1``. Each pass's fractional solution is rounded in several ways, and the plan with
    the fewest sequences is returned. Stops early once that plan is within ``tolerance`` of the zero-padding bound.
    """
    prices = np.arange(len(demand), dtype=float)
    plans = []
    target_sequences = math.ceil((1 + tolerance) * (demand @ prices) / prices[-1])
    for learning_rate in _LEARNING_RATES:
        solution, prices = solve_fractional_cover(demand, prices, learning_rate)
        plans += [
            round_solution(solution, demand, fraction)
            for fraction in _ROUNDING_FRACTIONS
        ]
        if min(map(Counter.total, plans)) <= target_sequences:
            break
    return min(plans, key=Counter.total)


def solve_fractional_cover(
    demand: np.ndarray, prices: np.ndarray, learning_rate: float
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Run one multiplicative weights pass (Garg and Könemann 1998); return a fractional solution and new prices.

    Each step adds the highest-value configuration at the current prices, then multiplies the price of each of its
    lengths by ``exp(-learning_rate)`` raised to the fraction of that length's demand the step covers. Lengths that
    are hard to place therefore keep a high price until they are selected.
    """
    remaining = demand.astype(float)
    weights = prices.copy()
    solution = Counter()
    completed_at = np.zeros(len(demand))
    total_sequences = 0.0
    while remaining.any():
        configuration = find_best_configuration(np.where(remaining > 0, weights, 0))
        lengths, copies = np.unique(configuration, return_counts=True)
        step_limits = np.minimum(
            remaining[lengths], np.ceil(demand[lengths] / _STEPS_PER_LENGTH)
        )
        step = (step_limits / copies).min()
        solution[configuration] += step
        total_sequences += step
        weights[lengths] *= np.exp(-learning_rate * step * copies / demand[lengths])
        residual = remaining[lengths] - step * copies
        remaining[lengths] = np.where(residual > 1e-9 * demand[lengths], residual, 0)
        completed_at[lengths] = total_sequences
    return solution, prices * np.exp(
        learning_rate * (completed_at / max(total_sequences, 1) - 1)
    )


def find_best_configuration(prices: np.ndarray) -> Configuration:
    """Return the highest-value configuration, solving an unbounded knapsack by dynamic programming.

    The optimum for a given size is either one piece or the combined optima of two smaller sizes. The split can be
    chosen so that the larger part is a single piece or at most two thirds of the size, so a range of sizes can be
    solved in one vectorized step.
    """
    capacity = len(prices) - 1
    best_single = np.maximum.accumulate(prices.astype(np.float32))
    padded = np.concatenate([np.full(capacity, -np.inf, np.float32), best_single])
    value, low = padded[capacity:], 2
    while low <= 2 * capacity // 3:
        high = min(3 * low // 2, 2 * capacity // 3 + 1)
        larger_parts = sliding_window_view(
            padded[capacity + low - high // 2 : capacity + high - 1], high // 2
        )
        value[low:high] = np.maximum(
            value[low:high],
            (larger_parts + value[high // 2 : 0 : -1].copy()).max(axis=1),
        )
        low = high
    lengths, pending_sizes = [], [capacity]
    while pending_sizes:
        size = pending_sizes.pop()
        split_values = value[1 : size // 2 + 1] + value[size - 1 :: -1][: size // 2]
        if split_values.max(initial=0) > best_single[size]:
            split = int(split_values.argmax()) + 1
            pending_sizes += [split, size - split]
        elif best_single[size] > 0:
            lengths.append(int(best_single[: size + 1].argmax()))
    return tuple(sorted(lengths, reverse=True))


def round_solution(
    solution: dict[Configuration, float], demand: np.ndarray, fraction: float
) -> Counter[Configuration]:
    """Round down the fullest configurations, up to ``fraction`` of the solution, and pack the rest by best fit."""
    remaining = demand.copy()
    plan = Counter()
    budget = fraction * sum(solution.values())
    for configuration in sorted(solution, key=sum, reverse=True):
        available = min(
            remaining[length] // copies
            for length, copies in Counter(configuration).items()
        )
        count = min(math.floor(min(solution[configuration], budget) + 1e-6), available)
        budget -= solution[configuration]
        if count > 0:
            plan[configuration] = int(count)
            np.subtract.at(remaining, list(configuration), count)
    return pack_best_fit(remaining, plan)


def pack_best_fit(
    demand: np.ndarray, plan: Counter[Configuration]
) -> Counter[Configuration]:
    """Add pieces to a plan using best-fit decreasing. Identical sequences are updated as a batch."""
    capacity = len(demand) - 1
    batches = sorted(
        (capacity - sum(configuration), configuration, count)
        for configuration, count in plan.items()
    )
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            idx = bisect_left(batches, (length,))
            free_space, configuration, count = (
                batches.pop(idx) if idx < len(batches) else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                batches,
                (
                    free_space - per_sequence * length,
                    configuration + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if configuration and n_filled < count:
                insort(batches, (free_space, configuration, count - n_filled))
            remaining -= n_filled * per_sequence
    packed = Counter()
    for _, configuration, count in batches:
        packed[tuple(sorted(configuration, reverse=True))] += count
    return packed
