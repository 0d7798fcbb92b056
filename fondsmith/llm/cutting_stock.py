"""Solve the cutting-stock problem for a histogram of item sizes using column generation.

A pattern specifies how many items of each size go into one bin. The linear program minimizes the
number of bins needed to cover the histogram. Its dual prices are the item values in a knapsack
pricing problem, whose solutions are the candidate columns (Gilmore and Gomory, 1961). Runtime
depends only on the bin capacity, not on the number of items.
"""

import numpy as np

_EPSILON = 1e-9
# Every basis is feasible, so stopping early may add padding but never drops items.
_MAX_PRICING_ROUNDS = 200


def solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size. ``sizes`` must be sorted ascending."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    num_feasible = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for cap in range(sizes[0], capacity + 1):
        values = (
            prices[: num_feasible[cap]] + best_values[cap - sizes[: num_feasible[cap]]]
        )
        item = values.argmax()
        if values[item] > best_values[cap - 1]:
            best_values[cap], best_patterns[cap] = (
                values[item],
                best_patterns[cap - sizes[item]],
            )
            best_patterns[cap, item] += 1
        else:
            best_values[cap], best_patterns[cap] = (
                best_values[cap - 1],
                best_patterns[cap - 1],
            )
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _run_simplex_pivots(
    pool: np.ndarray,
    patterns: np.ndarray,
    basis_inv: np.ndarray,
    bin_counts: np.ndarray,
):
    """Run simplex pivots in place while a pattern in ``pool`` can reduce the number of bins."""
    for _ in range(len(pool)):
        pattern_values = pool @ basis_inv.sum(axis=0)
        if pattern_values.max() <= 1 + _EPSILON:
            return
        entering = pool[pattern_values.argmax()]
        size_indices = np.flatnonzero(entering)
        direction = basis_inv[:, size_indices] @ entering[size_indices]
        eligible_rows = np.flatnonzero(direction > 1e-7)
        leaving = eligible_rows[
            (bin_counts[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
        basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        bin_counts -= step * direction
        patterns[leaving], basis_inv[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            step,
        )


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Greedily build one pattern per size, packing the largest items first.

    Each pattern is applied until the demand for one of its sizes is met.
    """
    patterns = np.zeros((len(sizes), len(sizes)))
    remaining = demand.copy()
    has_demand = np.ones(len(sizes), bool)
    for pattern in patterns:
        free_capacity = capacity
        while len(feasible := np.flatnonzero(has_demand & (sizes <= free_capacity))):
            pattern[feasible[-1]], free_capacity = divmod(
                free_capacity, sizes[feasible[-1]]
            )
        size_indices = np.flatnonzero(pattern)
        bins_needed = remaining[size_indices] / pattern[size_indices]
        remaining -= bins_needed.min() * pattern
        has_demand[size_indices[bins_needed.argmin()]] = False
    return patterns


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the patterns and their fractional bin counts.

    Columns are generated until the objective is within the relative optimality ``gap``, or half a
    bin, of the lower bound.
    """
    # Perturb the demands to prevent the simplex method from cycling.
    perturbed_demand = demand + 1e-5 * np.sqrt(
        np.arange(2, len(sizes) + 2) / len(sizes)
    )
    patterns = _build_initial_basis(sizes, perturbed_demand, capacity)
    basis_inv = np.linalg.inv(patterns.T)
    bin_counts = basis_inv @ perturbed_demand
    lower_bound = perturbed_demand @ sizes / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        prices = basis_inv.sum(axis=0)
        pool = solve_pricing_problem(sizes, prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (pool @ prices).max())
        _run_simplex_pivots(pool, patterns, basis_inv, bin_counts)
        if bin_counts.sum() - lower_bound <= max(gap * lower_bound, 0.5):
            break
    return patterns.astype(np.int64), bin_counts


def _trim_and_fill_pattern(
    pattern: np.ndarray, sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Clip a pattern to the ``remaining`` demand, then fill spare capacity, largest items first."""
    pattern = np.minimum(pattern, remaining)
    while len(
        feasible := np.flatnonzero(
            (pattern < remaining) & (sizes <= capacity - pattern @ sizes)
        )
    ):
        pattern[feasible[-1]] += 1
    return pattern


def solve_cutting_stock(
    histogram: dict[int, int], capacity: int, gap: float = 1e-4
) -> list[tuple[dict[int, int], int]]:
    """Return (pattern, bin count) pairs that cover the histogram exactly.

    Each pattern maps sizes to item counts. Fractional bin counts are rounded down, leaving less
    than one bin per pattern. Each remaining item, largest first, is then packed by rounding up the
    pattern with the largest fractional part among those that contain its size.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram), np.int64)
    remaining = np.array([histogram[size] for size in sizes], np.int64)
    patterns, bin_counts = solve_lp_relaxation(sizes, remaining, capacity, gap)
    plan = []

    def allocate_bins(pattern: np.ndarray, num_bins: int) -> None:
        size_indices = np.flatnonzero(pattern)
        num_bins = min(
            num_bins, int((remaining[size_indices] // pattern[size_indices]).min())
        )
        if num_bins > 0:
            remaining[size_indices] -= num_bins * pattern[size_indices]
            plan.append(
                (
                    dict(
                        zip(
                            sizes[size_indices].tolist(), pattern[size_indices].tolist()
                        )
                    ),
                    num_bins,
                )
            )

    for pattern, num_bins in zip(patterns, bin_counts):
        allocate_bins(pattern, int(num_bins))
    patterns = patterns[np.argsort(-(bin_counts % 1), kind="stable")]
    while remaining.any():
        largest = np.flatnonzero(remaining)[-1]
        allocate_bins(
            _trim_and_fill_pattern(
                patterns[(patterns[:, largest] > 0).argmax()],
                sizes,
                remaining,
                capacity,
            ),
            1,
        )
    return plan
