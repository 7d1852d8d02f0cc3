"""Readers for the corpus tables, each stored at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedgauge.sources.schemas import Columns, validate_columns

CORPUS_TABLES: Mapping[str, Columns] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint"},
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a table, failing fast if a required one is missing or mistyped."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    validate_columns(name, df.schema, CORPUS_TABLES[name])
    return df
