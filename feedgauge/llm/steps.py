"""Helpers for checkpointing intermediate results and collecting tables in size-bounded blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.session import materialize, materialize_with_metrics, new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory and delete the upstream shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows.select("*"))


def store_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` like `store` and compute the named aggregates in the same pass."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_with_metrics(rows, **aggregates)


def store_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` like `store` and count them in the same pass."""
    checkpointed, metrics = store_with_metrics(rows, count=F.count("*"))
    return checkpointed, metrics["count"]


@contextmanager
def spilled(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield `rows` backed by Parquet files in a scratch directory that is deleted on exit."""
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark)
    rows.write.parquet(scratch_path, compression="zstd")
    try:
        yield spark.read.schema(rows.schema).parquet(scratch_path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def collect_in_blocks(
    rows: DataFrame, row_size: Column, block_size: int
) -> Iterator[pa.Table]:
    """Collect distinct rows in blocks of about `block_size`. Empty input yields no blocks."""
    rows, metrics = store_with_metrics(rows.distinct(), load=F.sum(row_size))
    num_blocks = math.ceil((metrics["load"] or 0) / block_size)
    for block in range(num_blocks):
        yield rows.filter(
            F.pmod(F.xxhash64(*rows.columns), F.lit(num_blocks)) == block
        ).toArrow()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
