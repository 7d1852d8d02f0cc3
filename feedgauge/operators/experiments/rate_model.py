"""Poisson regression of likes per view on user profile and treatment."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedgauge.functions.measures import likes_and_views, totals

# Numeric encoding of profile features. Null and out-of-range values map to the reference level, 0.
PROFILE_TERMS = {
    "ios": "if(os = 'iOS', 1, 0)",
    "gender": "if(gender = 1, 1, 0)",
    "age": "if(age BETWEEN 10 AND 100, (age - 30) / 10, 0)",
}


def fit_like_rates(
    events: DataFrame, treatment: int, penalty: float = 1.0
) -> DataFrame:
    """Fit a Poisson regression of likes per view on profile, treatment and their interactions.

    Returns each `term` with its `rate_ratio`. A ridge penalty makes the optimum unique. Profiles
    without views are excluded. Spark aggregates the events to one row per combination of terms, so
    at most 2 * 2 * 2 * 91 rows are collected to the driver regardless of input size.
    """
    profile_totals = events.groupBy("exp_group", "gender", "age", "os").agg(
        *likes_and_views()
    )
    term_exprs = [
        f"{expression} AS {name}" for name, expression in PROFILE_TERMS.items()
    ]
    design = (
        profile_totals.filter("views > 0")
        .selectExpr(
            f"int(exp_group = {treatment}) AS treated", *term_exprs, "likes", "views"
        )
        .groupBy("treated", *PROFILE_TERMS)
        .agg(*totals(["likes", "views"]))
    )
    data = np.array(sorted(design.collect()), dtype=float).reshape(
        -1, len(design.columns)
    )
    treated = data[:, :1]
    profile = data[:, 1:-2]
    likes = data[:, -2]
    views = data[:, -1]
    base_features = np.hstack([np.ones_like(treated), profile])
    coefficients = _fit_ridge_poisson(
        np.hstack([base_features, treated * base_features]), likes, views, penalty
    )
    term_names = [
        "intercept",
        *PROFILE_TERMS,
        "treated",
        *(f"treated_{name}" for name in PROFILE_TERMS),
    ]
    rate_ratios = pa.table({"term": term_names, "rate_ratio": np.exp(coefficients)})
    return events.sparkSession.createDataFrame(rate_ratios)


def _fit_ridge_poisson(
    features: np.ndarray, counts: np.ndarray, exposure: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a ridge-penalized Poisson regression with Newton's method.

    To prevent divergence, steps are damped so that no log rate changes by more than 1.
    """
    coefficients = np.zeros(features.shape[1])
    for _ in range(200):
        expected_counts = exposure * np.exp(features @ coefficients)
        gradient = features.T @ (counts - expected_counts) - penalty * coefficients
        neg_hessian = (features.T * expected_counts) @ features + penalty * np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(neg_hessian, gradient)
        max_change = np.abs(features @ step).max(initial=0.0)
        coefficients += step / max(1.0, max_change)
        if max_change < 1e-6:
            return coefficients
    raise RuntimeError("the rate model did not converge")
