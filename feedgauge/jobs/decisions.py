"""Rollout decisions for all registered experiments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import REPORT_DAY
from feedgauge.operators.experiments.decisions import (
    UNDECIDED,
    decision_text,
    lead_up,
    rollout_decisions,
)
from feedgauge.operators.experiments.register import ExperimentRegistry
from feedgauge.operators.experiments.summaries import run_ctr_tests, linearization_tests
from feedgauge.session import concurrently, materialize
from feedgauge.sources.inputs import read_feed, read_table
from feedgauge.sources.outputs import EXPERIMENT_SUMMARIES, LINEARIZATION_TESTS, OUTBOX
from feedgauge.sources.warehouse import Output, Warehouse


def experiment_decision_job(
    spark: SparkSession, data_dir: str, output: Output = None, day: date = REPORT_DAY
) -> DataFrame:
    """Validate and test every registered experiment, and return the rollout decisions.

    Writes each experiment's five test results and its comparison of CTR with linearized likes.
    Each decided experiment gets an outbox message keyed by its id and end date, so retries and
    runs for later report days publish no duplicates.
    """
    feed_df = read_feed(spark, data_dir)
    experiments_df = read_table(spark, data_dir, "experiments")
    warehouse = Warehouse.at(spark, output)
    study = ExperimentRegistry(experiments_df).study(feed_df).materialized()
    pre_period_study = lead_up(experiments_df).study(feed_df)
    summary_table, linearization_table = map(
        warehouse.table, (EXPERIMENT_SUMMARIES, LINEARIZATION_TESTS)
    )
    decisions_df, *_ = concurrently(
        spark,
        lambda: materialize(
            rollout_decisions(experiments_df, study, pre_period_study, day)
        ),
        lambda: summary_table.replace_partitions(run_ctr_tests(study)),
        lambda: linearization_table.replace_partitions(linearization_tests(study)),
    )
    decided_df = decisions_df.filter(~F.col("decision").isin(*UNDECIDED))
    messages_df = decided_df.join(experiments_df, "experiment_id").select(
        F.lit("decision").alias("kind"),
        F.expr("string(end_date) AS period"),
        F.expr("string(experiment_id) AS metric"),
        decision_text().alias("text"),
    )
    warehouse.table(OUTBOX).replace_partitions(messages_df)
    return decisions_df
