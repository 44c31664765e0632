"""Build a bin-packing plan from a histogram of lengths. The cost depends on the capacity, not on the corpus size.

A *configuration* is a multiset of lengths that fits in one sequence. The configuration linear program (LP) minimizes
the fractional number of sequences needed to cover the demand for every length. It has too many columns to enumerate,
so it is solved by multiplicative weights: each step solves a knapsack problem for the most valuable configuration at
the current prices, adds a fractional amount of it to the plan, and lowers the prices of its lengths according to the
fraction of demand covered.

Histograms are arrays indexed by length, from 0 to the capacity.
"""

from collections import Counter, defaultdict

import numpy as np

type Configuration = tuple[int, ...]

# Initial prices are slightly superlinear in length, because long pieces are the hardest to place late.
PRICE_EXPONENT = 1.1
# A price decays by a factor of exp(-LEARNING_RATE) by the time the demand for its length is fully covered.
LEARNING_RATE = 0.03
# Maximum fraction of a length's demand covered in one step.
STEP_SIZE = 0.5
TOLERANCE = 1e-6


def find_max_price_configuration(prices: np.ndarray) -> Configuration:
    """Solve the unbounded knapsack problem by dynamic programming over capacity, omitting zero-priced lengths."""
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_length = [0] * (capacity + 1)
    for size in range(1, capacity + 1):
        candidate_values = best_value[:size] + prices[size:0:-1]
        previous_size = int(candidate_values.argmax())
        best_value[size], last_length[size] = (
            candidate_values[previous_size],
            size - previous_size,
        )
    lengths, size = [], capacity
    while size:
        lengths.append(last_length[size])
        size -= last_length[size]
    return tuple(
        sorted((length for length in lengths if prices[length] > 0), reverse=True)
    )


def solve_lp_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return an approximately optimal LP solution that exactly covers the demand for every length."""
    prices = np.arange(len(demand)) ** PRICE_EXPONENT
    remaining = demand.astype(float)
    plan = defaultdict(float)
    while (has_demand := remaining > TOLERANCE).any():
        configuration = find_max_price_configuration(prices * has_demand)
        lengths, counts = np.unique(configuration, return_counts=True)
        amount = (
            np.minimum(remaining[lengths], np.maximum(STEP_SIZE * demand[lengths], 1))
            / counts
        ).min()
        plan[configuration] += amount
        remaining[lengths] -= amount * counts
        prices[lengths] *= np.exp(-LEARNING_RATE * amount * counts / demand[lengths])
    return plan


def add_best_fit(
    plan: dict[Configuration, int], demand: np.ndarray
) -> dict[Configuration, int]:
    """Return ``plan`` extended with ``demand`` by best-fit decreasing. Identical sequences are filled in bulk."""
    capacity = len(demand) - 1
    by_free_space = defaultdict(list)
    for configuration, num_sequences in plan.items():
        by_free_space[capacity - sum(configuration)].append(
            (configuration, num_sequences)
        )
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            configuration, num_sequences = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                (configuration + (length,) * per_sequence, num_filled)
            )
            if configuration and num_filled < num_sequences:
                by_free_space[free_space].append(
                    (configuration, num_sequences - num_filled)
                )
            remaining -= num_filled * per_sequence
    merged_plan = Counter()
    for groups in by_free_space.values():
        for configuration, num_sequences in groups:
            merged_plan[configuration] += num_sequences
    return dict(sorted(merged_plan.items(), reverse=True))


def build_packing_plan(demand: np.ndarray) -> dict[Configuration, int]:
    """Return integer sequence counts per configuration that exactly cover ``demand``.

    Rounds the LP solution down, then places the remaining pieces by best-fit decreasing.
    """
    remaining = demand.copy()
    plan = {}
    for configuration, amount in solve_lp_relaxation(demand).items():
        lengths, counts = np.unique(configuration, return_counts=True)
        if num_sequences := int(
            min(amount + TOLERANCE, (remaining[lengths] // counts).min())
        ):
            plan[configuration] = num_sequences
            remaining[lengths] -= num_sequences * counts
    return add_best_fit(plan, remaining)
