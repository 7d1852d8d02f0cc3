"""Batched analysis of any number of two-arm comparisons in a single job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.measures import ctr, linearized_ratio, smoothed_ratio
from feedgauge.functions.times import utc_date
from feedgauge.operators.events import filter_period, filter_arms
from feedgauge.operators.experiments.users import user_ctr
from feedgauge.operators.joins import broadcast_if_small
from feedgauge.operators.reshape import unpivot_metrics, explode_values
from feedgauge.operators.stats.two_sample import (
    SIDES,
    compute_arm_moments,
    mann_whitney,
    welch_ttest,
)
from feedgauge.periods import Period
from feedgauge.session import materialize

ArmPair = tuple[int, int]
"""The arms of one comparison: (control, treatment)."""

SMOOTHING_ALPHA = 5


@dataclass(frozen=True)
class Study:
    """Experimental units keyed by the comparison they belong to.

    `comparisons` has one row per comparison, with `control`, `treatment` and any additional keys;
    tests return a row for each, even if it has no data. `units` has the same key columns plus
    `exp_group` and the unit's metrics. `size` is the number of comparisons, which bounds the row
    count of per-comparison lookup tables joined to the units.
    """

    units: DataFrame
    comparisons: DataFrame
    size: int

    @classmethod
    def of_units(cls, units: DataFrame, pairs: Sequence[ArmPair]) -> Study:
        """Build a study of the given arm pairs from any table with one row per unit and arm."""
        unique_pairs = dict.fromkeys(
            (int(control), int(treatment)) for control, treatment in pairs
        )
        if not unique_pairs:
            raise ValueError("name at least one pair of arms")
        pairs_expr = f"inline(array({', '.join(map(str, unique_pairs))})) AS (control, treatment)"
        keyed_units = units.selectExpr("*", pairs_expr).filter(
            "exp_group IN (control, treatment)"
        )
        comparisons = units.sparkSession.range(0, 1, numPartitions=1).selectExpr(
            pairs_expr
        )
        return cls(keyed_units, comparisons, len(unique_pairs))

    @classmethod
    def of_feed(
        cls, feed: DataFrame, period: Period, pairs: Sequence[ArmPair]
    ) -> Study:
        """Build a study of the given arm pairs from per-user likes, views and CTR in `period`."""
        return cls.of_units(
            user_ctr(filter_experiment_events(feed, period, pairs)), pairs
        )

    @classmethod
    def day_by_day(
        cls, feed: DataFrame, period: Period, pairs: Sequence[ArmPair]
    ) -> Study:
        """Build one comparison per pair and `date`, using the period's cumulative totals through that date."""
        events = filter_experiment_events(feed, period, pairs)
        daily_metrics = user_ctr(
            events, by=["exp_group", utc_date().alias("active_date")]
        )
        user_window = Window.partitionBy("exp_group", "user_id").orderBy("active_date")
        valid_to = F.coalesce(
            F.date_sub(F.lead("active_date").over(user_window), 1), F.lit(period.last)
        )
        running_totals = daily_metrics.select(
            "exp_group",
            "user_id",
            F.sum("likes").over(user_window).alias("likes"),
            F.sum("views").over(user_window).alias("views"),
            F.sequence("active_date", valid_to).alias("date"),
        )
        daily_snapshots = running_totals.withColumn(
            "date", F.explode("date")
        ).withColumn("ctr", ctr())
        return cls.of_units(daily_snapshots, pairs)._repeated("date", period.dates())

    @classmethod
    def by_exposure_age(
        cls, feed: DataFrame, period: Period, pairs: Sequence[ArmPair]
    ) -> Study:
        """Build one comparison per pair and `day_offset`, the days since a user's first exposure to the arm."""
        events = filter_experiment_events(feed, period, pairs)
        daily_metrics = user_ctr(events, by=["exp_group", utc_date().alias("date")])
        first_exposure_date = "min(date) OVER (PARTITION BY exp_group, user_id)"
        metrics_by_offset = daily_metrics.selectExpr(
            "*", f"datediff(date, {first_exposure_date}) AS day_offset"
        )
        return cls.of_units(metrics_by_offset, pairs)._repeated(
            "day_offset", range(len(period.dates()))
        )

    @property
    def keys(self) -> list[str]:
        """The columns that identify a comparison."""
        return self.comparisons.columns

    def materialized(self) -> Study:
        """Return a copy with `units` materialized, for analyses that make several passes."""
        return replace(self, units=materialize(self.units))

    def with_columns(self, **columns: Column) -> Study:
        """Add or replace columns in `units`."""
        return replace(self, units=self.units.withColumns(columns))

    def with_lookup(self, lookup_df: DataFrame) -> Study:
        """Left join `units` to a lookup table that has at most one row per comparison."""
        hinted_lookup = broadcast_if_small(lookup_df, self.size)
        return replace(self, units=self.units.join(hinted_lookup, self.keys, "left"))

    def with_aggregates(self, *aggregates: Column) -> Study:
        """Compute the given aggregates per comparison and join them back to `units`."""
        return self.with_lookup(self.units.groupBy(*self.keys).agg(*aggregates))

    def with_ratio_metrics(
        self,
        alpha: float = SMOOTHING_ALPHA,
        numerator: str = "likes",
        denominator: str = "views",
    ) -> Study:
        """Add the arms' pooled CTRs and two per-user metrics that are less noisy than raw CTR.

        `smoothed_ctr` shrinks toward `arm_ctr`, the pooled CTR of the user's own arm.
        `linearized_likes` uses `control_ctr` as the baseline for both arms. Set `numerator` and
        `denominator` to apply this to any other ratio metric.
        """
        pooled_aggs = [
            F.expr(
                f"try_divide(sum({numerator}) FILTER (WHERE exp_group = {side}),"
                f" sum({denominator}) FILTER (WHERE exp_group = {side})) AS {side}_ctr"
            )
            for side in SIDES
        ]
        arm_ctr = F.expr("if(exp_group = control, control_ctr, treatment_ctr)")
        return self.with_aggregates(*pooled_aggs).with_columns(
            arm_ctr=arm_ctr,
            smoothed_ctr=smoothed_ratio(numerator, denominator, arm_ctr, alpha),
            linearized_likes=linearized_ratio(
                numerator, denominator, F.col("control_ctr")
            ),
        )

    def per_metric(self, metrics: Sequence[str], keep: Sequence[str] = ()) -> Study:
        """Unpivot `metrics` into `metric` and `value` columns, adding `metric` as a comparison key."""
        units = unpivot_metrics(self.units, [*self.keys, "exp_group", *keep], metrics)
        return replace(self, units=units)._repeated("metric", metrics)

    def moments(self, value: str = "value", also: Sequence[Column] = ()) -> DataFrame:
        """Compute each arm's count, mean and variance per comparison."""
        return compute_arm_moments(
            self.units, value, by=self.keys, groups=self.comparisons, also=also
        )

    def welch(self, value: str = "value", also: Sequence[Column] = ()) -> DataFrame:
        """Run Welch's t-test per comparison, including any extra aggregates in `also`."""
        return welch_ttest(
            self.units, value, by=self.keys, groups=self.comparisons, also=also
        )

    def mann_whitney(self, value: str = "value") -> DataFrame:
        """Run the Mann-Whitney test per comparison."""
        return mann_whitney(self.units, value, by=self.keys, groups=self.comparisons)

    def _repeated(self, key: str, values: Sequence) -> Study:
        """Expand `comparisons` to one row per value of `key`, which must already be a column of `units`."""
        return Study(
            self.units,
            explode_values(self.comparisons, key, values),
            self.size * len(values),
        )


def filter_experiment_events(
    feed: DataFrame, period: Period, pairs: Sequence[ArmPair]
) -> DataFrame:
    """Filter the feed to events in `period` from known users in any arm of the given pairs."""
    return filter_arms(
        filter_period(feed, period), (arm for pair in pairs for arm in pair)
    )
