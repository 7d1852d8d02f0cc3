"""Incrementally updated profile tables. The daily cube can use either one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.operators.cube.profiles import current_profiles, sender_profiles
from feedgauge.periods import clock_time
from feedgauge.sources.inputs import read_messages, read_table
from feedgauge.sources.outputs import CURRENT_PROFILES, SENDER_PROFILES
from feedgauge.sources.warehouse import Output, Warehouse


def upsert_sender_profiles(
    messages_df: DataFrame, warehouse: Warehouse, load_id: str
) -> DataFrame:
    """Upsert a batch of messages into the all-time sender profiles. Idempotent per `load_id`."""
    table = warehouse.merged_table(SENDER_PROFILES)
    table.apply(load_id, sender_profiles(messages_df))
    return table.read()


def merge_current_profiles(
    changes_df: DataFrame, warehouse: Warehouse, load_id: str
) -> DataFrame:
    """Merge a batch of profile changes into the user table. Batches may arrive out of order."""
    table = warehouse.merged_table(CURRENT_PROFILES)
    table.apply(load_id, current_profiles(changes_df))
    return table.read()


def sender_profiles_job(
    spark: SparkSession, data_dir: str, output: Output, clock: datetime
) -> DataFrame:
    """Update the sender profiles with the messages that arrived between the last run and `clock`.

    Each load's id is its cutoff time, which is the high-water mark for the next run. Loads therefore
    have no overlaps or gaps, even when a run is skipped or repeated.
    """
    warehouse = Warehouse.at(spark, output)
    clock = clock_time(clock)
    table = warehouse.merged_table(SENDER_PROFILES)
    messages_df = read_messages(spark, data_dir).filter(F.col("arrived_at") < clock)
    if applied_load_ids := table.applied_loads():
        high_water_mark = clock_time(applied_load_ids[-1])
        if high_water_mark >= clock:
            return table.read()
        messages_df = messages_df.filter(F.col("arrived_at") >= high_water_mark)
    return upsert_sender_profiles(messages_df, warehouse, clock.isoformat())


def current_profiles_job(
    spark: SparkSession, data_dir: str, output: Output, load_id: str
) -> DataFrame:
    """Merge the profile changes from the input folder into the user table."""
    changes_df = read_table(spark, data_dir, "profile_changes")
    return merge_current_profiles(changes_df, Warehouse.at(spark, output), load_id)
