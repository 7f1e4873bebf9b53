"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

All customers of one dish in one restaurant are resampled as a block, conditioned on all others. Predictions depend
only on the resulting table count, so it is sampled directly: the seating arrangements of ``n`` customers at ``t``
tables have total weight S(n, t), a generalised Stirling number (Teh, 2006; Buntine and Hutter, 2010).
"""

from collections.abc import Callable

import numpy as np

from stayrank.llm.arrays import ragged_indices

# Stirling numbers are precomputed up to this many customers; larger counts use a saddle-point approximation.
TABULATED_CUSTOMERS = 256

TableWeight = Callable[[np.ndarray, np.ndarray], np.ndarray]


class StirlingRatios:
    """log S(n, t + 1) / S(n, t) for one discount, where S(n + 1, t) = S(n, t - 1) + (n - t * discount) * S(n, t)."""

    def __init__(self, discount: float, tabulated: int = TABULATED_CUSTOMERS):
        self.discount = discount
        self.tabulated = tabulated
        self.table = np.zeros((tabulated + 1, tabulated + 1))
        log_stirling = np.zeros(1)
        for num_customers in range(1, tabulated):
            existing_table_term = log_stirling + np.log(
                num_customers - discount * np.arange(1, num_customers + 1)
            )
            log_stirling = np.logaddexp(
                np.append(existing_table_term, -np.inf),
                np.append(-np.inf, log_stirling),
            )
            self.table[num_customers + 1, 1 : num_customers + 1] = np.diff(log_stirling)

        # Table sizes have the generating function 1 - (1 - z) ** discount. The saddle point is the z at which
        # their mean is n / t.
        log_odds = np.linspace(-25, 100, 4001)
        log_z = -np.logaddexp(0, -log_odds)
        log_one_minus_z = -np.logaddexp(0, log_odds)
        self.log_generating = np.log(-np.expm1(discount * log_one_minus_z))
        self.log_mean_size = (
            np.log(discount)
            + log_z
            + (discount - 1) * log_one_minus_z
            - self.log_generating
        )

    def __call__(
        self, customer_counts: np.ndarray, table_counts: np.ndarray
    ) -> np.ndarray:
        log_ratios = self.table[
            np.minimum(customer_counts, self.tabulated),
            np.minimum(table_counts, self.tabulated),
        ]
        large_indices = np.flatnonzero(customer_counts > self.tabulated)
        saddle_values = np.interp(
            np.log(customer_counts[large_indices] / table_counts[large_indices]),
            self.log_mean_size,
            self.log_generating,
        )
        log_ratios[large_indices] = saddle_values - np.log(
            self.discount * table_counts[large_indices]
        )
        return log_ratios


def sample_table_counts(
    customer_counts: np.ndarray,
    discount: float,
    new_table_weight: TableWeight,
    uniforms: np.ndarray,
) -> np.ndarray:
    """Draw each dish's table count by inverse transform sampling, using its random number in ``uniforms``.

    ``new_table_weight(dishes, table_counts)`` returns the weight of adding a table, given the current counts.
    """
    if not len(customer_counts):
        return customer_counts
    stirling_ratios = StirlingRatios(discount)

    def new_table_log_odds(dishes: np.ndarray, table_counts: np.ndarray) -> np.ndarray:
        return stirling_ratios(customer_counts[dishes], table_counts) + np.log(
            new_table_weight(dishes, table_counts)
        )

    min_tables, max_tables = _plausible_table_counts(
        customer_counts, new_table_log_odds
    )
    dish_indices, offsets = ragged_indices(max_tables - min_tables + 1)
    starts = np.flatnonzero(offsets == 0)
    log_odds = new_table_log_odds(dish_indices, min_tables[dish_indices] + offsets)
    log_weights = np.cumsum(log_odds) - log_odds
    cumulative_mass = np.append(
        0,
        np.cumsum(
            np.exp(log_weights - np.maximum.reduceat(log_weights, starts)[dish_indices])
        ),
    )
    start_mass = cumulative_mass[starts]
    end_mass = cumulative_mass[np.append(starts[1:], len(dish_indices))]
    sampled_indices = (
        np.searchsorted(
            cumulative_mass,
            start_mass + uniforms * (end_mass - start_mass),
            side="right",
        )
        - 1
    )
    return np.clip(min_tables + sampled_indices - starts, min_tables, max_tables)


def _plausible_table_counts(
    customer_counts: np.ndarray, new_table_log_odds: TableWeight
) -> tuple[np.ndarray, np.ndarray]:
    """Return table count bounds: the full range for small dishes, else eight standard deviations around the mode."""
    min_tables = np.ones_like(customer_counts)
    max_tables = customer_counts.copy()
    large_dishes = np.flatnonzero(customer_counts > TABULATED_CUSTOMERS)
    low = min_tables[large_dishes]
    high = max_tables[large_dishes]
    while (low < high).any():
        middle = (low + high) // 2
        is_increasing = (new_table_log_odds(large_dishes, middle) > 0) & (low < high)
        low = np.where(is_increasing, middle + 1, low)
        high = np.where(is_increasing, high, middle)
    margin = (8 * np.sqrt(low)).astype(np.int64) + 32
    min_tables[large_dishes], max_tables[large_dishes] = np.maximum(
        low - margin, 1
    ), np.minimum(low + margin, customer_counts[large_dishes])
    return min_tables, max_tables
