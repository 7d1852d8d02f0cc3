"""Re-randomize all users into arms before rerunning an experiment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import AB_ARMS
from feedgauge.operators.experiments.assignment import stratified_split, user_strata
from feedgauge.session import materialize
from feedgauge.sources.inputs import read_feed, read_table
from feedgauge.sources.outputs import ARM_ASSIGNMENTS
from feedgauge.sources.warehouse import Output, Warehouse


def arm_assignment_job(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    arms: Sequence[int] = AB_ARMS,
    seed: int = 42,
) -> DataFrame:
    """Reassign users to arms, stratified by profile and previous arm, and return the assignments.

    Assignments are partitioned by seed, so rerunning with the same seed overwrites them.
    """
    users_df = user_strata(
        read_feed(spark, data_dir), read_table(spark, data_dir, "profile_changes")
    )
    assignments_df = stratified_split(materialize(users_df), arms, seed=seed)
    table = Warehouse.at(spark, output).table(ARM_ASSIGNMENTS)
    table.replace_partitions(
        assignments_df.withColumn("seed", F.lit(seed).cast("long"))
    )
    return table.read().filter(F.col("seed") == seed).drop("seed")
