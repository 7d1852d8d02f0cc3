"""Analysis of all registered experiments from a single scan of the feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.times import day_start
from feedgauge.operators.events import filter_period
from feedgauge.operators.experiments.study import Study
from feedgauge.operators.experiments.users import user_ctr
from feedgauge.operators.joins import broadcast_if_small
from feedgauge.operators.stats.categorical import even_split_test
from feedgauge.periods import Period

_COMPARISON_KEYS = ("experiment_id", "control", "treatment")


class ExperimentRegistry:
    """Registered experiments with their arms and date ranges. A null `end_date` means still running."""

    def __init__(self, experiments: DataFrame) -> None:
        entries = experiments.selectExpr(
            "experiment_id",
            "control_group AS control",
            "treatment_group AS treatment",
            "start_date",
            f"coalesce(end_date, DATE'{date.max}') AS end_date",
        )
        # Filter nulls explicitly. Otherwise Spark infers the filter on only one side of a self-join
        # and scans the input twice.
        self._entries = entries.filter(
            " AND ".join(f"{key} IS NOT NULL" for key in _COMPARISON_KEYS)
        )
        summary = self._entries.selectExpr(
            "count(*)", "min(start_date)", "max(end_date)"
        )
        self.size, min_start_date, max_end_date = summary.first()
        self.span = Period(min_start_date or date.max, max_end_date or date.max)
        self.comparisons = self._entries.select(*_COMPARISON_KEYS)

    def events(self, feed: DataFrame) -> DataFrame:
        """Join batch or streaming feed events to experiments, returning one row per match."""
        experiment_arms = self._entries.select(
            *_COMPARISON_KEYS,
            F.expr("explode(array_distinct(array(control, treatment))) AS exp_group"),
            day_start("start_date").alias("opens"),
            day_start("end_date", days_later=1).alias("closes"),
        )
        return (
            filter_period(feed, self.span)
            .join(broadcast_if_small(experiment_arms, 2 * self.size), "exp_group")
            .filter(
                "user_id IS NOT NULL AND event_time >= opens AND event_time < closes"
            )
        )

    def study(self, feed: DataFrame) -> Study:
        """Build a study of per-user likes, views and CTR for every experiment."""
        users = user_ctr(self.events(feed), by=[*_COMPARISON_KEYS, "exp_group"])
        return Study(users, self.comparisons, self.size)

    def sample_ratios(self, feed: DataFrame) -> DataFrame:
        """Test each experiment for sample ratio mismatch against a 50/50 split; count users in both arms."""
        arm_membership = (
            self.events(feed)
            .groupBy("experiment_id", "user_id")
            .agg(
                F.expr("any(exp_group = control) AS in_control"),
                F.expr("any(exp_group = treatment) AS in_treatment"),
            )
        )
        arm_sizes = (
            arm_membership.unionByName(self.comparisons, allowMissingColumns=True)
            .groupBy("experiment_id")
            .agg(
                F.expr("count_if(in_control) AS users_control"),
                F.expr("count_if(in_treatment) AS users_treatment"),
                F.expr("count_if(in_control AND in_treatment) AS users_both"),
            )
        )
        return even_split_test(arm_sizes, "users_control", "users_treatment")
