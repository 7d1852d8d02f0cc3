"""Output tables with schema enforcement and idempotent write operations."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from feedgauge.operators.joins import null_safe_join
from feedgauge.sources.files import Folder
from feedgauge.sources.schemas import Columns, SchemaError, ddl, validate_columns

_SCHEMA_FILE = "_schema.ddl"
_MAX_ID_RANGES = 32


@dataclass(frozen=True)
class PartitionedTable:
    """A file-based partitioned table. A write only affects the partitions present in its input."""

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: Sequence[str]
    file_format: str = "parquet"
    compression: str | None = None

    def create(self) -> None:
        """Create the table if it does not exist; otherwise validate its stored schema."""
        folder = Folder(self.spark, self.path)
        expected_ddl = ddl(self.columns)
        stored_ddl = folder.read_text(_SCHEMA_FILE)
        if stored_ddl is None:
            # Concurrent jobs that share a table may race to create the schema file.
            with suppress(FileExistsError):
                folder.add_text(_SCHEMA_FILE, expected_ddl)
        elif stored_ddl != expected_ddl:
            raise SchemaError(f"{self.path} holds ({stored_ddl}), not ({expected_ddl})")

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog as `name`."""
        self.create()
        if not self.spark.catalog.tableExists(name):
            location = self.path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {name} ({ddl(self.columns)}) USING {self.file_format} "
                f"OPTIONS (header true) PARTITIONED BY ({', '.join(self.partition_by)}) "
                f"LOCATION '{location}'"
            )
        self.spark.catalog.recoverPartitions(name)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        self.create()
        reader = self.spark.read.schema(ddl(self.columns)).option("header", True)
        return reader.load(self.path, self.file_format).selectExpr(*self.columns)

    def partitions(self) -> list[str]:
        """Return the existing values of the first partition column, as strings."""
        prefix = f"{self.partition_by[0]}="
        names = Folder(self.spark, self.path).names()
        return [
            unquote(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]

    def append(self, df: DataFrame) -> None:
        """Append `df` without deduplicating against existing rows."""
        # Appends with the same attempt ID share a staging directory, so a later append would
        # commit any files left there by a killed job.
        attempt_id = uuid.uuid4().int % 2**31
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").save(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df` using dynamic partition overwrite."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)

    def replace_changed_partitions(self, df: DataFrame) -> None:
        """Like `replace_partitions`, but skip partitions for which `df` has no new rows."""
        if self.partitions():
            existing_df = self._in_partitions_of(df, self.read())
            new_df = null_safe_join(df, existing_df, list(self.columns), "left_anti")
            df = self._in_partitions_of(new_df, df)
        self.replace_partitions(df)

    def insert_missing(self, df: DataFrame, key: str) -> None:
        """Insert rows whose integer key is not in the table. A key must not span partitions.

        Files are sorted by the key, and only the partitions and key ranges in `df` are scanned.
        """
        if self.partitions():
            existing_df = self._in_partitions_of(df, self.read()).filter(
                _build_id_range_filter(df, key)
            )
            df = df.join(existing_df.select(key), key, "left_anti")
        # Rebalancing avoids small files while still splitting large partitions.
        rebalanced_df = df.hint("rebalance", *self.partition_by)
        self.append(rebalanced_df.sortWithinPartitions(*self.partition_by, key))

    def one_file_each(self, df: DataFrame) -> DataFrame:
        """Repartition `df` so that small table partitions are written in parallel, one file each."""
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, *self.partition_by
        )

    def _in_partitions_of(self, reference_df: DataFrame, df: DataFrame) -> DataFrame:
        """Filter `df` to the partitions in `reference_df`, using literals for partition pruning."""
        partition_col = F.col(self.partition_by[0]).cast("string")
        partition_values = [
            row[0] for row in reference_df.select(partition_col).distinct().collect()
        ]
        return df.filter(partition_col.isin(partition_values))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        validate_columns(self.path, df.schema, self.columns)
        self.create()
        writer = df.selectExpr(*self.columns).write.format(self.file_format)
        if self.compression:
            writer = writer.option("compression", self.compression)
        return writer.option("header", True).partitionBy(*self.partition_by)


def _build_id_range_filter(df: DataFrame, key: str) -> str:
    """Build a SQL predicate that covers every `key` value in `df` with a few narrow ranges."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return "false"
    range_bucket = F.shiftright(
        key, ((max_key - min_key) // _MAX_ID_RANGES).bit_length()
    )
    ranges = df.groupBy(range_bucket).agg(F.min(key), F.max(key)).collect()
    return " OR ".join(
        f"{key} BETWEEN {first}L AND {last}L" for _, first, last in sorted(ranges)
    )
