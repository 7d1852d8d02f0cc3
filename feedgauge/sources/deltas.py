"""Incrementally loaded tables, where each load is written as a delta."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.measures import totals
from feedgauge.sources.files import Folder
from feedgauge.sources.schemas import Columns, ddl, validate_columns

FAN_IN = 4
"""Number of segments at one level that are compacted into a single segment at the next level."""

MergeFunction = Callable[[DataFrame], DataFrame]
"""Merges rows that share a key. Must be associative and commutative."""


def merge_by_sum(*measures: str) -> MergeFunction:
    """Return a merge function that sums `measures`, grouping by all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        key_columns = [name for name in df.columns if name not in measures]
        return df.groupBy(*key_columns).agg(*totals(measures))

    return merge


@dataclass(frozen=True)
class DeltaLog:
    """A log of sequentially numbered loads, stored as Parquet segments with tiered compaction.

    Each load adds a segment, and when a level is full its segments are compacted into one segment
    at the next level. As a result, n loads occupy O(log n) segments and each row is rewritten
    O(log n) times. A superseded segment stays on disk until its path is next overwritten.

    The segments holding the first n loads are determined by n alone, and load n + 1 modifies none
    of them. A failed load can therefore be retried against the same snapshot.

    Filters on `partition_by` enable partition pruning, and filters on `sort_by` enable data
    skipping within files.
    """

    spark: SparkSession
    path: str
    columns: Columns
    merge: MergeFunction | None = None
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def read(self, num_loads: int) -> DataFrame:
        """Read the first `num_loads` loads. A key may still have one row per segment."""
        return self._read(_get_segment_names(num_loads))

    def write(self, num_prior_loads: int, df: DataFrame) -> None:
        """Write `df` as the next load after `num_prior_loads`, compacting any full levels."""
        validate_columns(self.path, df.schema, self.columns)
        df = df.select(*self.columns)
        old_segments = _get_segment_names(num_prior_loads)
        new_segments = _get_segment_names(num_prior_loads + 1)
        if segments_to_compact := old_segments - new_segments:
            df = df.unionByName(self._read(segments_to_compact))
            df = self.merge(df).select(*self.columns) if self.merge else df
        if sort_columns := [*self.partition_by, *self.sort_by]:
            df = df.hint("rebalance", *sort_columns).sortWithinPartitions(*sort_columns)
        (segment,) = new_segments - old_segments
        writer = (
            df.write.format("parquet").partitionBy(*self.partition_by).mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "static").save(f"{self.path}/{segment}")

    def _read(self, segments: Collection[str]) -> DataFrame:
        if not segments:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(ddl(self.columns)).option("basePath", self.path)
        segment_paths = (f"{self.path}/{segment}" for segment in sorted(segments))
        return reader.parquet(*segment_paths).select(*self.columns)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read table with idempotent loads, each identified by a load ID.

    A load writes its rows and then a commit marker. Readers count the markers, so a partial load
    has no effect and a committed load is never reapplied. Concurrent loads are not supported.
    """

    log: DeltaLog

    def read(self) -> DataFrame:
        """Return the merged rows of all committed loads; empty before the first commit."""
        df = self.log.read(len(self.applied_loads()))
        return self.log.merge(df).select(*self.log.columns)

    def applied_loads(self) -> list[str]:
        """Return the IDs of all committed loads, oldest first."""
        return [unquote(name.partition("-")[2]) for name in self._records.names()]

    def apply(self, load_id: str, df: DataFrame) -> bool:
        """Write and commit a load. Returns False if it was already applied."""
        applied_ids = self.applied_loads()
        if load_id in applied_ids:
            return False
        self.log.write(len(applied_ids), df)
        self._records.add_text(f"{len(applied_ids):08d}-{quote(load_id, safe='')}", "")
        return True

    @property
    def _records(self) -> Folder:
        return Folder(self.log.spark, f"{self.log.path}/_loads")


def _get_segment_names(num_loads: int) -> set[str]:
    """Return the live segments. Each base-`FAN_IN` digit of `num_loads` is one level's count."""
    return {
        f"segment={level}_{index}"
        for level in range(num_loads.bit_length())
        for index in range(num_loads // FAN_IN**level % FAN_IN)
    }
