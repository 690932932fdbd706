"""Conditional distributions for Gibbs sampling of a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the table count of each dish. With ``c`` customers, ``t``
tables have weight ``S(c, t) * rate**t``, where the generalised Stirling number ``S`` sums over all seating
arrangements (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006). All customers of a dish can therefore
be resampled in a single draw.

Sampling is deterministic given a 64-bit seed per element, so results are consistent across tasks and task retries.
"""

import numpy as np

from heartwood.llm.arrays import splitmix64

# Stirling numbers are precomputed up to this many customers. Larger counts use a saddle-point approximation.
MAX_TABULATED_CUSTOMERS = 256


def _uniform(seeds: np.ndarray, stream: int) -> np.ndarray:
    return ((splitmix64(seeds + np.uint64(stream)) >> 12) + 0.5) / 2**52


def _normal(seeds: np.ndarray, stream: int) -> np.ndarray:
    return np.sqrt(-2 * np.log(_uniform(seeds, stream))) * np.cos(
        2 * np.pi * _uniform(seeds, stream + 1)
    )


def sample_log_gamma(shapes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the logs of gamma variates drawn by Marsaglia-Tsang rejection sampling. Shapes must be positive."""
    log_samples = np.log(_uniform(seeds, 0)) / shapes
    pending = np.arange(len(shapes))
    stream = 1
    while len(pending):
        mode = shapes[pending] + 2 / 3
        normal = _normal(seeds[pending], stream)
        root = 1 + normal / np.sqrt(9 * mode)
        log_cube = 3 * np.log(np.maximum(root, 1e-100))
        accepted = np.log(
            _uniform(seeds[pending], stream + 2)
        ) < normal**2 / 2 + mode * (1 - root**3 + log_cube)
        log_samples[pending[accepted]] += (np.log(mode) + log_cube)[accepted]
        pending, stream = pending[~accepted], stream + 3
    return log_samples


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Compute ``log S(c, t)`` for all ``c`` and ``t`` up to ``max_customers``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for c in range(max_customers):
        existing_table_term = log_stirling[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_stirling[c + 1, 1 : c + 2] = np.logaddexp(
            log_stirling[c, : c + 1], np.append(existing_table_term, -np.inf)
        )
    return log_stirling


class TableSampler:
    """Samples the table count of each dish, for restaurants that share the same ``discount``."""

    def __init__(self, discount: float):
        self.discount = discount
        self._log_stirling = log_stirling_numbers(MAX_TABULATED_CUSTOMERS, discount)

    def draw(
        self, customers: np.ndarray, log_rates: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample a table count for each dish, given its customer count and the log of its new-table rate."""
        tables = np.minimum(customers, 1)
        max_tabulated = len(self._log_stirling) - 1
        bucket_max = 1
        while bucket_max < max_tabulated:
            bucket_min = bucket_max + 1
            bucket_max = min(2 * bucket_max, max_tabulated)
            dishes = np.flatnonzero(
                (customers >= bucket_min) & (customers <= bucket_max)
            )
            log_weights = self._log_stirling[customers[dishes], : bucket_max + 1]
            log_weights += log_rates[dishes, None] * np.arange(bucket_max + 1)
            cum_weights = np.cumsum(
                np.exp(log_weights - log_weights.max(axis=1, keepdims=True)), axis=1
            )
            tables[dishes] = (
                cum_weights < _uniform(seeds[dishes], 0)[:, None] * cum_weights[:, -1:]
            ).sum(axis=1)
        is_large = customers > max_tabulated
        tables[is_large] = 1 + self._further_tables(
            customers[is_large] - 1, log_rates[is_large], seeds[is_large]
        )
        return tables

    def _further_tables(
        self, customers: np.ndarray, log_rates: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample the number of tables opened by customers after the first, using a normal approximation.

        The weights have the generating function ``exp(rate / d * (1 - (1 - z)**d))``. Bisection finds ``log(1 - z)``
        at its saddle point, where the expected customer count equals the observed count.
        """
        discount = self.discount
        low = np.full(len(customers), -700.0)
        high = np.zeros(len(customers))
        for _ in range(50):
            mid = (low + high) / 2
            exceeds_observed = log_rates + np.log(-np.expm1(mid)) + (
                discount - 1
            ) * mid > np.log(customers)
            low = np.where(exceeds_observed, mid, low)
            high = np.where(exceeds_observed, high, mid)
        mean = np.exp(log_rates) / discount * -np.expm1(discount * low)
        variance = np.maximum(
            mean - customers / (1 + (1 - discount) * np.expm1(-low)), 0
        )
        return np.clip(
            np.rint(mean + np.sqrt(variance) * _normal(seeds, 0)), 0, customers
        ).astype(np.int64)
