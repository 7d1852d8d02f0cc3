"""Analyses of the message graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import AB_ARMS
from feedgauge.operators.graph import clusters, components
from feedgauge.sources.inputs import read_messages


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by two-way messaging."""
    return components.find_contact_components(read_messages(spark, data_dir))


def contact_cluster_split(
    spark: SparkSession,
    data_dir: str,
    arms: Sequence[int] = AB_ARMS,
    cluster_size: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Assign users to arms in similarly sized clusters with little cross-cluster traffic."""
    return clusters.assign_arms_by_cluster(
        read_messages(spark, data_dir), arms, cluster_size, seed
    )
