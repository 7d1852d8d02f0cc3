"""The output warehouse for batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from feedgauge.session import new_scratch_path
from feedgauge.sources.deltas import DeltaLog, MergeFunction, MergeOnReadTable
from feedgauge.sources.schemas import Columns
from feedgauge.sources.tables import PartitionedTable


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and storage options of an output table.

    `merge` and `sort_by` apply to `DeltaLog`-backed tables, `compression` to `PartitionedTable`.
    """

    name: str
    columns: Columns
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    merge: MergeFunction | None = None
    sort_by: Sequence[str] = ()
    compression: str | None = None


class Warehouse:
    """A directory of output tables and the checkpoints of the streams that maintain them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @staticmethod
    def at(spark: SparkSession, output: Output) -> Warehouse:
        """Resolve `output` to a warehouse, defaulting to a new scratch path on shared storage."""
        if isinstance(output, Warehouse):
            return output
        return Warehouse(spark, output or new_scratch_path(spark))

    def table(self, spec: TableSpec) -> PartitionedTable:
        """Return the partitioned table for `spec`."""
        path = f"{self.root}/{spec.name}.{spec.file_format}"
        return PartitionedTable(
            self.spark,
            path,
            spec.columns,
            spec.partition_by,
            spec.file_format,
            spec.compression,
        )

    def delta_log(self, spec: TableSpec) -> DeltaLog:
        """Return the delta log for `spec`, whose loads are numbered sequentially."""
        path = f"{self.root}/{spec.name}"
        return DeltaLog(
            self.spark, path, spec.columns, spec.merge, spec.partition_by, spec.sort_by
        )

    def merged_table(self, spec: TableSpec) -> MergeOnReadTable:
        """Return the merge-on-read table for `spec`, whose loads are identified by load ID."""
        return MergeOnReadTable(self.delta_log(spec))

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's progress and state."""
        return f"{self.root}/checkpoints/{stream_name}"


Output = Warehouse | str | None
"""A job's output destination; see `Warehouse.at`."""
