"""Configuration and execution of streaming queries."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from feedgauge.session import materialize, is_local_mode
from feedgauge.sources.files import Folder
from feedgauge.sources.inputs import validate_input_files, stream_table
from feedgauge.sources.schemas import SchemaError
from feedgauge.sources.tables import PartitionedTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default it processes all available files, then stops.

    With an `interval`, such as `"15 minutes"`, it runs until it is stopped. `files_per_batch`
    limits the number of files in each micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(spark, data_dir, table, self.files_per_batch)

    def read_logs(
        self, spark: SparkSession, data_dir: str
    ) -> tuple[DataFrame, DataFrame]:
        """Read the feed log and the message log as streams."""
        feed = self.read(spark, data_dir, "feed_actions")
        return feed, self.read(spark, data_dir, "message_actions")

    def run(
        self,
        stream: DataFrame,
        sink: Callable[[DataFrame, int], object],
        checkpoint: str,
    ) -> None:
        """Call `sink` with each micro-batch and its ID. A failed batch is replayed on restart.

        A file with a missing or mistyped column stops the stream with `SchemaError` before its
        batch is read.
        """
        spark, schema_errors = stream.sparkSession, []

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            try:
                validate_input_files(
                    spark, list(_list_batch_files(spark, checkpoint, batch_id))
                )
            except SchemaError as error:
                schema_errors.append(error)
                raise
            sink(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(validate_and_process)
        with _local_shuffle_partitions(spark):
            query = writer.trigger(**trigger).start(checkpointLocation=checkpoint)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if schema_errors:
                raise schema_errors[0] from None
            raise
        finally:
            query.stop()


AVAILABLE_NOW = Pace()


def materialize_and_overwrite(table: PartitionedTable, df: DataFrame) -> DataFrame:
    """Write a small result that covers whole partitions, one file per partition, and return it.

    It is materialized first, because each further action would recompute the micro-batch.
    """
    result = materialize(table.one_file_each(df))
    table.replace_changed_partitions(result)
    return result


def _list_batch_files(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> Iterator[str]:
    """Yield a micro-batch's file URIs, which Spark logs in the checkpoint before running it.

    They cannot be derived from the rows: a file with a missing column may have had all of its rows
    filtered out.
    """

    def read_log_offsets(batch: int) -> dict[int, int]:
        lines = (
            Folder(spark, f"{checkpoint}/offsets").read_text(str(batch)) or ""
        ).splitlines()
        offsets = enumerate(lines[2:])
        return {
            source: json.loads(offset)["logOffset"]
            for source, offset in offsets
            if "logOffset" in offset
        }

    previous_offsets = read_log_offsets(batch_id - 1)
    for source, end_offset in read_log_offsets(batch_id).items():
        source_log = Folder(spark, f"{checkpoint}/sources/{source}")
        for log_offset in range(previous_offsets.get(source, -1) + 1, end_offset + 1):
            listing = source_log.read_text(str(log_offset)) or source_log.read_text(
                f"{log_offset}.compact"
            )
            files = map(json.loads, listing.splitlines()[1:])
            yield from (file["path"] for file in files if file["batchId"] == log_offset)


@contextmanager
def _local_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, override the default of 200 shuffle partitions, which a stream would keep."""
    should_override = (
        is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    )
    if should_override:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if should_override:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
