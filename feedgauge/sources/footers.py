"""Per-file schema validation for Parquet tables.

Spark infers a table's schema from one file and reads columns missing from other files as nulls.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_metadata
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedgauge.sources.schemas import Columns, validate_columns


def validate_file_schemas(
    spark: SparkSession, files: Sequence[str], expected_columns: Columns
) -> None:
    """Raise `SchemaError`, naming the file, if a file at these URIs lacks the expected columns.

    Executors read only the Parquet footers, then one file per distinct schema is validated.
    """
    for file in map(
        unquote, _pick_file_per_schema(spark, files) if len(files) > 1 else files
    ):
        validate_columns(file, spark.read.parquet(file).schema, expected_columns)


def _pick_file_per_schema(spark: SparkSession, files: Sequence[str]) -> list[str]:
    def get_schema_fingerprint(file: str) -> str:
        try:
            fs, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
            columns = read_metadata(path, filesystem=fs).schema
        except (OSError, pa.ArrowException):
            # If Arrow cannot read the file, use its URI as a unique fingerprint so Spark opens it.
            return file
        return "; ".join(
            f"{c.path} {c.physical_type} {c.logical_type}" for c in columns
        )

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                map(get_schema_fingerprint, batch["file"].to_pylist()), pa.string()
            )
            yield batch.append_column("layout", fingerprints)

    files_df = spark.createDataFrame(pa.table({"file": files}))
    repartitioned_df = files_df.repartition(
        min(len(files), spark.sparkContext.defaultParallelism), "file"
    )
    files_by_schema = repartitioned_df.mapInArrow(
        read_footers, "file string, layout string"
    ).groupBy("layout")
    return [file for _, file in files_by_schema.agg(F.min("file")).collect()]
