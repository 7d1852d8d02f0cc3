"""Uplift modeling: estimate the treatment effect for each user.

Fits one ridge regression of CTR per arm on pre-treatment features; a user's uplift is the
difference between the two predictions (a T-learner; Künzel et al., 2019). Users are split into
folds and scored out-of-fold (cross-fitting), so the scores can be validated against the same
experiment the models were trained on.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.hashing import hash_bucket
from feedgauge.functions.times import utc_date
from feedgauge.operators.experiments.rate_model import PROFILE_TERMS
from feedgauge.operators.experiments.study import SMOOTHING_ALPHA, ArmPair
from feedgauge.operators.ordering import with_row_position
from feedgauge.operators.stats.two_sample import SIDES, welch_ttest
from feedgauge.periods import Period
from feedgauge.session import materialize

FOLDS = 5
_RIDGE_PENALTY = 1.0

FEATURES = {
    **{name: name for name in PROFILE_TERMS},
    "reading": "log1p(views_before)",
    # A linear combination of the next two gives pre-period CTR smoothed toward the best-fit prior.
    "liking": f"least(likes_before, views_before) / (views_before + {SMOOTHING_ALPHA})",
    "novelty": f"{SMOOTHING_ALPHA} / (views_before + {SMOOTHING_ALPHA})",
    "messaging": "log1p(messages_before)",
}


def compute_uplift_scores(
    feed: DataFrame,
    messages: DataFrame,
    period: Period,
    pair: ArmPair,
    folds: int = FOLDS,
) -> DataFrame:
    """Predict CTR under control and under treatment for every user in either log.

    `uplift` is treatment minus control, and `roll_out` is true if it is positive. `exp_group` and
    `ctr` are set only for users in the training set: those seen in exactly one of the two arms.
    """
    users = materialize(_build_user_features(feed, messages, period, pair, folds))
    gram_matrices = _compute_gram_matrices(users, pair, folds)
    predictions = {
        f"ctr_{side}": _predict_ctr(
            [_solve_ridge(arm_grams.sum(axis=0) - held_out) for held_out in arm_grams]
        )
        for side, arm_grams in zip(SIDES, gram_matrices)
    }
    return users.withColumns(predictions).selectExpr(
        "user_id",
        "exp_group",
        "ctr",
        *predictions,
        "ctr_treatment - ctr_control AS uplift",
        "ctr_treatment > ctr_control AS roll_out",
    )


def compute_uplift_by_band(
    scores: DataFrame, pair: ArmPair, bands: int = 5
) -> DataFrame:
    """Compare predicted and observed uplift in equal-sized bands of enrolled users, lowest first."""
    ranked = with_row_position(scores.filter("ctr IS NOT NULL"), ["uplift", "user_id"])
    banded = ranked.selectExpr("*", f"int(position * {bands} div total) + 1 AS band")
    predicted = F.expr("avg(uplift) AS predicted")
    return welch_ttest(banded, "ctr", *pair, by=["band"], also=[predicted]).selectExpr(
        "band",
        "n_control",
        "n_treatment",
        "predicted",
        "-mean_diff AS observed",
        "se",
        "p_value",
    )


def _build_user_features(
    feed: DataFrame, messages: DataFrame, period: Period, pair: ArmPair, folds: int
) -> DataFrame:
    """Build one row per user with `FEATURES`, the experiment outcome and its sample weight.

    The profile comes from the user's first event in the experiment, before the treatment can have
    affected it. Users outside the experiment are scored on their latest profile.
    """
    control, treatment = pair
    events = (
        feed.unionByName(
            messages.withColumn("is_message", F.lit(True)), allowMissingColumns=True
        )
        .filter("user_id IS NOT NULL")
        .withColumns(
            {
                "earlier": utc_date() < period.first,
                "enrolled": utc_date().between(period.first, period.last)
                & F.col("exp_group").isin(control, treatment),
            }
        )
    )
    arm_expr = "if(enrolled, exp_group, NULL)"
    profile_fields = ", ".join(
        f"{term} AS {name}" for name, term in PROFILE_TERMS.items()
    )
    profile_struct = f"struct(event_time, {profile_fields})"
    users = events.groupBy("user_id").agg(
        F.expr(
            f"coalesce(min({profile_struct}) FILTER (WHERE enrolled), max({profile_struct})) AS profile"
        ),
        F.expr("count_if(earlier AND action = 'view') AS views_before"),
        F.expr("count_if(earlier AND action = 'like') AS likes_before"),
        F.expr("count_if(earlier AND is_message) AS messages_before"),
        F.expr(
            f"if(min({arm_expr}) = max({arm_expr}), min({arm_expr}), NULL) AS exp_group"
        ),
        F.expr("count_if(enrolled AND action = 'view') AS views"),
        F.expr("count_if(enrolled AND action = 'like') AS likes"),
    )
    return (
        users.select("*", "profile.*")
        .selectExpr(
            "user_id",
            "exp_group",
            "if(exp_group IS NULL, NULL, try_divide(likes, views)) AS ctr",
            # CTR is less noisy with more views, so the weight grows with views but is bounded by 1.
            f"views / (views + {SMOOTHING_ALPHA}) AS weight",
            *(f"{feature} AS {name}" for name, feature in FEATURES.items()),
        )
        .withColumn("fold", hash_bucket("user_id", folds))
    )


def _compute_gram_matrices(users: DataFrame, pair: ArmPair, folds: int) -> np.ndarray:
    """Compute weighted Gram matrices of (1, features, outcome), indexed by arm and fold.

    These are sufficient statistics for least squares, so one pass covers every arm and fold.
    """
    columns = ["1", *FEATURES, "least(ctr, 1)"]
    sum_exprs = [
        f"sum(weight * {a} * {b})" for a, b in combinations_with_replacement(columns, 2)
    ]
    training_groups = users.filter("ctr IS NOT NULL").groupBy("exp_group", "fold")
    gram_matrices = np.zeros((len(pair), folds, len(columns), len(columns)))
    i, j = np.triu_indices(len(columns))
    for arm, fold, values in training_groups.agg(
        F.expr(f"array({', '.join(sum_exprs)})")
    ).collect():
        matrix = gram_matrices[pair.index(arm), fold]
        matrix[i, j] = matrix[j, i] = values
    return gram_matrices


def _solve_ridge(gram: np.ndarray) -> np.ndarray | None:
    """Return ridge coefficients with an unpenalized intercept, or None if there is no training data."""
    if gram[0, 0] <= 0:
        return None
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * len(FEATURES))
    return np.linalg.solve(gram[:-1, :-1] + penalty, gram[:-1, -1])


def _predict_ctr(models: list[np.ndarray | None]) -> Column:
    """Predict CTR with the model for the user's fold, clipped to [0, 1]."""

    def model_to_sql(coefficients: np.ndarray | None) -> str:
        if coefficients is None:
            return "double(NULL)"
        terms = (
            f"{c:.17e} * {name}" for c, name in zip(coefficients, ["1", *FEATURES])
        )
        return f"least(greatest({' + '.join(terms)}, 0), 1)"

    cases = " ".join(
        f"WHEN {fold} THEN {model_to_sql(model)}" for fold, model in enumerate(models)
    )
    return F.expr(f"CASE fold {cases} END")
