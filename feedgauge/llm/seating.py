"""Sample per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through these counts, so individual assignments are
marginalized out (Chen, Du and Buntine, 2011). Conditioned on the remaining state, the c customers
of a dish occupy t tables with probability proportional to S(c, t) x^t, where S is the generalized
Stirling number for the discount and x is the weight of opening a new table for the dish.
"""

from __future__ import annotations

import numpy as np

MAX_EXACT_CUSTOMERS = 512


def log_stirling(limit: int, discount: float) -> np.ndarray:
    """Tabulate the log generalized Stirling numbers, log S(c, t), for c and t up to `limit`.

    S(c, t) is the total weight of all ways to seat c customers at t tables.
    """
    log_s = np.full((limit + 1, limit + 1), -np.inf)
    log_s[0, 0] = log_s[1, 1] = 0
    for num_customers in range(1, limit):
        prev_row = log_s[num_customers, 1 : num_customers + 1]
        existing_table_terms = prev_row + np.log(
            num_customers - discount * np.arange(1, num_customers + 1)
        )
        log_s[num_customers + 1, 1 : num_customers + 2] = np.logaddexp(
            np.append(existing_table_terms, -np.inf), np.append(-np.inf, prev_row)
        )
    return log_s


def sample_table_counts(
    customer_counts: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Draw one Gibbs sample of the table count of each dish, independently.

    Sampling is exact up to `MAX_EXACT_CUSTOMERS` customers and uses a normal approximation above.
    """
    table_counts = np.minimum(customer_counts, 1)
    log_s = log_stirling(MAX_EXACT_CUSTOMERS, discount)
    for bucket_max in 2 ** np.arange(1, MAX_EXACT_CUSTOMERS.bit_length()):
        dish_indices = np.flatnonzero(
            (customer_counts > bucket_max // 2) & (customer_counts <= bucket_max)
        )
        logits = log_s[customer_counts[dish_indices], : bucket_max + 1]
        logits += np.outer(log_weights[dish_indices], np.arange(bucket_max + 1))
        table_counts[dish_indices] = (logits + rng.gumbel(size=logits.shape)).argmax(
            axis=1
        )
    is_large = customer_counts > MAX_EXACT_CUSTOMERS
    mean, variance = _saddle_point_moments(
        customer_counts[is_large], log_weights[is_large], discount
    )
    samples = np.rint(rng.normal(mean, np.sqrt(variance)))
    table_counts[is_large] = np.clip(samples, 1, customer_counts[is_large])
    return table_counts


def _saddle_point_moments(
    customer_counts: np.ndarray, log_weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count by the saddle-point method.

    Models a Poisson number of tables whose sizes, exponentially tilted by z, sum to c.
    """
    low = np.full(len(customer_counts), -700.0)
    high = np.zeros(len(customer_counts))
    for _ in range(50):
        # Bisect on log(1 - z) to solve c = x z (1 - z)^(discount - 1).
        mid = (low + high) / 2
        log_expected_customers = (
            log_weights + np.log(-np.expm1(mid)) + (discount - 1) * mid
        )
        exceeds_target = log_expected_customers > np.log(customer_counts)
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    tilt = -np.expm1(low)
    rate = np.exp(log_weights) / discount * -np.expm1(discount * low)
    return rate + tilt, np.maximum(
        rate - customer_counts * np.exp(low) / (1 - discount * tilt), 0
    )
