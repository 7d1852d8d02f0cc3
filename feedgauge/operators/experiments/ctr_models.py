"""Maximum likelihood models of the per-user CTR distribution within an arm."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedgauge.functions.distributions import log_binomial, log_gamma
from feedgauge.operators.experiments.users import count_users_by_outcome
from feedgauge.operators.stats.likelihood import (
    FitResult,
    LikelihoodModel,
    maximize_likelihood,
)
from feedgauge.session import materialize

PRIOR_CTR_RANGE = (0.001, 0.999)
PRIOR_STRENGTH_RANGE = (0.1, 10_000.0)

# Initial values for the mixture fit, in logits: offsets from the mean CTR and high-component weights.
_RATE_OFFSETS = (
    -6,
    -3,
    -2,
    -1.4,
    -0.9,
    -0.55,
    -0.3,
    -0.1,
    0,
    0.1,
    0.3,
    0.55,
    0.9,
    1.4,
    2,
    3,
    6,
)
_WEIGHT_LOGITS = (-5, -3, -1.3, 0, 1.3, 3, 5)
_MINORITY_LOGIT = 7
_LOGIT_LIMIT = 30.0

_BINOMIAL_OUTCOME = "views > 0 AND likes <= views"
_MISSES_EXPR = "views - likes AS misses"


def fit_ctr_prior(users: DataFrame) -> DataFrame:
    """Fit each arm's beta-binomial `prior_ctr` and strength `alpha` by maximum likelihood.

    `alpha` is the smoothing strength implied by the dispersion of CTR within the arm.
    """
    outcome_counts, arm_stats = _aggregate_binomial_outcomes(users)
    log_beta = (
        log_gamma("likes + c[0]")
        + log_gamma("misses + c[1]")
        - log_gamma("views + c[2]")
    )
    log_likelihood = F.col("users") * (log_beta + F.expr("log_binomial - c[3]"))
    lower, upper = np.column_stack(
        [_logit(PRIOR_CTR_RANGE), np.log(PRIOR_STRENGTH_RANGE)]
    )
    model = LikelihoodModel(
        log_likelihood, _beta_coefficients, lower, upper, spacing=1e-2
    )
    grid = np.array([list(product(*np.linspace(lower, upper, 12).T))])
    fits = maximize_likelihood(
        outcome_counts, "exp_group", model, dict.fromkeys(arm_stats, grid)
    )
    rows = [
        {
            "exp_group": arm,
            "users": arm_stats[arm].users,
            "prior_ctr": np.clip(_sigmoid(fit.theta[0]), *PRIOR_CTR_RANGE),
            "alpha": np.clip(np.exp(fit.theta[1]), *PRIOR_STRENGTH_RANGE),
            "log_likelihood": fit.log_likelihood,
        }
        for arm, fit in fits.items()
    ]
    estimate_fields = dict.fromkeys(
        ["prior_ctr", "alpha", "log_likelihood"], pa.float64()
    )
    schema = pa.schema(
        {"exp_group": pa.int32(), "users": pa.int64(), **estimate_fields}
    )
    return users.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def fit_ctr_mixture(users: DataFrame, arm: int) -> DataFrame:
    """Fit a low/high CTR binomial mixture to an arm and return each user's posterior `p_high`.

    The likelihood has local maxima, so the search starts from both balanced and skewed mixtures.
    `users` is read twice and should be materialized.
    """
    arm_users = users.filter(f"exp_group = {arm} AND {_BINOMIAL_OUTCOME}")
    outcome_counts, arm_stats = _aggregate_binomial_outcomes(arm_users)
    # ln P(component) + ln P(likes | component), excluding the binomial coefficient.
    log_joint_low = "(c[0] + likes * c[1] + misses * c[2])"
    log_joint_high = "(c[3] + likes * c[4] + misses * c[5])"
    log_sum_exp = f"greatest({log_joint_low}, {log_joint_high}) + log1p(exp(-abs({log_joint_high} - {log_joint_low})))"
    model = LikelihoodModel(
        F.expr(f"users * (log_binomial + {log_sum_exp})"),
        _mixture_coefficients,
        lower=[-_LOGIT_LIMIT] * 3,
        upper=[_LOGIT_LIMIT] * 3,
        tolerance=1e-7,
    )
    grids = {
        key: _mixture_grid(stats.mean_ctr, stats.pooled_ctr)
        for key, stats in arm_stats.items()
    }
    fit = maximize_likelihood(outcome_counts, "exp_group", model, grids).get(
        arm, FitResult(np.zeros(3), 0.0)
    )
    logit_a, logit_b, weight_logit = map(float, fit.theta)
    theta = (
        [logit_a, logit_b, weight_logit]
        if logit_a <= logit_b
        else [logit_b, logit_a, -weight_logit]
    )
    estimates = dict(zip(["ctr_low", "ctr_high", "weight_high"], map(_sigmoid, theta)))
    fitted = arm_users.selectExpr("*", _MISSES_EXPR).withColumn(
        "c", F.lit(_mixture_coefficients(*theta))
    )
    return fitted.select(
        "user_id",
        "likes",
        "views",
        F.expr(f"1 / (1 + exp({log_joint_low} - {log_joint_high})) AS p_high"),
        *(F.lit(estimate).alias(name) for name, estimate in estimates.items()),
        F.lit(fit.log_likelihood).alias("log_likelihood"),
    )


def _aggregate_binomial_outcomes(users: DataFrame) -> tuple[DataFrame, dict[int, Row]]:
    """Return materialized user counts per valid binomial outcome, and each arm's size and CTR."""
    outcome_counts = count_users_by_outcome(users.filter(_BINOMIAL_OUTCOME)).selectExpr(
        "*", _MISSES_EXPR
    )
    outcome_counts = materialize(
        outcome_counts.withColumn("log_binomial", log_binomial("views", "likes"))
    )
    arm_stats = outcome_counts.groupBy("exp_group").agg(
        F.expr("sum(users) AS users"),
        F.expr("sum(users * likes / views) / sum(users) AS mean_ctr"),
        F.expr("sum(users * likes) / sum(users * views) AS pooled_ctr"),
    )
    return outcome_counts, {row.exp_group: row for row in arm_stats.collect()}


def _beta_coefficients(prior_logit: float, log_alpha: float) -> list[float]:
    """Return the beta distribution's shape parameters, their sum and its log normalizing constant."""
    alpha = math.exp(log_alpha)
    a = alpha * _sigmoid(prior_logit)
    b = alpha * _sigmoid(-prior_logit)
    return [a, b, alpha, math.lgamma(a) + math.lgamma(b) - math.lgamma(alpha)]


def _mixture_coefficients(low: float, high: float, weight: float) -> list[float]:
    """Convert logits to each component's log probabilities of membership, a like and a miss."""
    return [
        -math.log1p(math.exp(-logit))
        for logit in (-weight, low, -low, weight, high, -high)
    ]


def _mixture_grid(mean_ctr: float, pooled_ctr: float) -> np.ndarray:
    mean_logit, pooled_logit = _logit(np.clip([mean_ctr, pooled_ctr], 1e-6, 1 - 1e-6))
    rate_pairs = list(combinations(mean_logit + np.array(_RATE_OFFSETS), 2))
    start_grids = [
        [(low, high, weight) for low, high in rate_pairs] for weight in _WEIGHT_LOGITS
    ]
    # Add two searches that start from the pooled rate, with a low-weight component below or above it.
    offsets = np.geomspace(0.05, 10, len(rate_pairs))
    for minority_logits in (pooled_logit - offsets, pooled_logit + offsets):
        start_grids.append(
            [(logit, pooled_logit, _MINORITY_LOGIT) for logit in minority_logits]
        )
    return np.array(start_grids)


def _logit(probabilities: Sequence[float]) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-np.asarray(probabilities))


def _sigmoid(logit: float) -> float:
    return 1 / (1 + math.exp(-logit))
