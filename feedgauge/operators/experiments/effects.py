"""Treatment effect estimators beyond a simple difference-in-means test."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.distributions import Z_95, Z_POWER_80, normal_p_value
from feedgauge.functions.measures import ctr, totals
from feedgauge.operators.experiments.study import ArmPair, Study
from feedgauge.operators.experiments.users import user_ctr
from feedgauge.operators.reshape import (
    DIMENSIONS,
    SEGMENT_COLUMNS,
    unpivot_dimensions,
    explode_values,
)
from feedgauge.operators.stats.multiplicity import benjamini_hochberg
from feedgauge.operators.stats.quantiles import compute_percentiles
from feedgauge.operators.stats.two_sample import SIDES, welch_ttest


def pooled_ctr_test(study: Study) -> DataFrame:
    """Test treatment minus control in pooled CTR by the delta method, with a 95% confidence interval.

    The user is the unit of analysis, so repeated views by one user are not treated as independent
    observations (Deng, Knoblich and Lu, 2018).
    """
    residuals = study.with_ratio_metrics().with_columns(
        value=F.expr("likes - arm_ctr * views")
    )
    pooled_aggs = [
        F.expr(aggregate)
        for side in SIDES
        for aggregate in (
            f"max({side}_ctr) AS ctr_{side}",
            f"sum(views) FILTER (WHERE exp_group = {side}) AS views_{side}",
        )
    ]
    variances = [
        f"try_divide(n_{side} * var_{side}, pow(views_{side}, 2))" for side in SIDES
    ]
    estimates = residuals.moments(also=pooled_aggs).selectExpr(
        *study.keys,
        "ctr_control",
        "ctr_treatment",
        "ctr_treatment - ctr_control AS diff",
        f"sqrt({' + '.join(variances)}) AS se",
    )
    return estimates.withColumns(
        {
            "ci_low": F.expr(f"diff - {Z_95} * se"),
            "ci_high": F.expr(f"diff + {Z_95} * se"),
            "p_value": normal_p_value(F.try_divide("diff", "se")),
        }
    )


def covariate_adjusted_test(study: Study, value: str, covariate: str) -> DataFrame:
    """Run Welch's t-test on values adjusted for a pre-treatment covariate (CUPED; Deng, 2013).

    `theta` is the regression slope of the value on the covariate over both arms, or 0 if undefined.
    Units with a null covariate are not adjusted.
    """
    x = f"if({value} IS NULL, NULL, {covariate})"
    slope = f"try_divide(covar_pop({value}, {x}), var_pop({x}))"
    fitted = study.with_aggregates(
        F.expr(f"if(min({x}) < max({x}), {slope}, 0) AS theta"),
        F.expr(f"avg({x}) AS centre"),
    )
    adjusted_value = F.expr(f"{value} - coalesce(theta * ({covariate} - centre), 0)")
    theta = F.expr("coalesce(max(theta), 0) AS theta")
    return fitted.with_columns(adjusted=adjusted_value).welch("adjusted", also=[theta])


def capped_test(study: Study, percentile: int = 99, value: str = "value") -> DataFrame:
    """Run Welch's t-test on values winsorized at `cap`, an upper percentile of both arms combined.

    `capped` is the number of values that exceeded the cap.
    """
    caps = compute_percentiles(study.units, value, [percentile], study.keys)
    study_with_caps = study.with_lookup(caps.selectExpr(*study.keys, "value AS cap"))
    cap_aggs = [F.expr("max(cap) AS cap"), F.expr(f"count_if({value} > cap) AS capped")]
    capped_value = F.expr(f"if({value} > cap, cap, {value})")
    return study_with_caps.with_columns(within_cap=capped_value).welch(
        "within_cap", also=cap_aggs
    )


def quantile_effects(
    study: Study, percentiles: Iterable[int] = range(1, 100), value: str = "value"
) -> DataFrame:
    """Return both arms' exact percentiles and their `diff`, treatment minus control."""
    percentiles = list(percentiles)
    arm_percentiles = compute_percentiles(
        study.units, value, percentiles, [*study.keys, "exp_group"]
    )
    pivot_aggs = [
        F.expr(f"max(value) FILTER (WHERE exp_group = {side}) AS q_{side}")
        for side in SIDES
    ]
    return (
        arm_percentiles.unionByName(
            explode_values(study.comparisons, "pct", percentiles),
            allowMissingColumns=True,
        )
        .groupBy(*study.keys, "pct")
        .agg(*pivot_aggs)
        .selectExpr("*", "q_treatment - q_control AS diff")
    )


def detectable_effect(study: Study, value: str = "ctr") -> DataFrame:
    """Compute `mde`, the minimum detectable difference in means at 80% power and two-sided level 0.05.

    `relative_mde` is `mde` divided by `mean`, the mean of both arms combined.
    """
    return study.welch(value, also=[F.expr(f"avg({value}) AS mean")]).selectExpr(
        *study.keys,
        "n_control",
        "n_treatment",
        "mean",
        f"{Z_POWER_80} * se AS mde",
        f"try_divide({Z_POWER_80} * se, mean) AS relative_mde",
    )


def sequential_test(
    study: Study, value: str = "ctr", effect_scale: float = 0.01
) -> DataFrame:
    """Return each `date`'s fixed-horizon `p_value` and a `sequential_p_value` valid under daily peeking.

    Applies the mixture sequential probability ratio test (Johari et al., 2017) to a day-by-day
    study. The test is most sensitive to effects of about `effect_scale`.
    """
    variance = "nullif(se * se, 0)"
    prior_variance = f"pow({effect_scale}, 2)"
    log_ratio = f"t * t * {prior_variance} / ({variance} + {prior_variance}) / 2 - log1p({prior_variance} / {variance}) / 2"
    partition_keys = ", ".join(key for key in study.keys if key != "date")
    running_max = f"max({log_ratio}) OVER (PARTITION BY {partition_keys} ORDER BY date)"
    return study.welch(value).selectExpr(
        "*", f"exp(-greatest({running_max}, 0)) AS sequential_p_value"
    )


def segment_effects(
    events: DataFrame, pair: ArmPair, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Run Welch's t-test on CTR per segment, with a Benjamini-Hochberg `q_value` across segments.

    Segments come from each event's own attributes, so a user whose profile changed is in several.
    """
    ctr_by_profile = user_ctr(events, by=["exp_group", *dimensions])
    segment_users = (
        unpivot_dimensions(ctr_by_profile, dimensions)
        .groupBy(*SEGMENT_COLUMNS, "exp_group", "user_id")
        .agg(*totals(["likes", "views"]))
        .withColumn("ctr", ctr())
    )
    return benjamini_hochberg(
        welch_ttest(segment_users, "ctr", *pair, by=SEGMENT_COLUMNS)
    )
