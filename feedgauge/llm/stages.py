"""Pipeline stages from raw documents to training shards, each taking (spark, docs, data_dir).

Every stage accepts any DataFrame with `doc_id`, `text`, `lang` and `source`, and preserves all
input columns. Nulls, blank texts and duplicate rows are handled as documented by the underlying
operator. Empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.decontamination import drop_contaminated
from feedgauge.llm.mixing import mix_sources
from feedgauge.llm.near_duplicates import drop_near_duplicates
from feedgauge.llm.quality import QualityModel, drop_low_quality, fit_quality_model
from feedgauge.llm.sharding import assign_shards, stored_size
from feedgauge.llm.tables import read_corpus
from feedgauge.llm.words import word_count
from feedgauge.session import new_scratch_path

NUM_SHARDS = 40
NUM_FOLDS = 5
QUALITY_TEST_FOLD = 0

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_fold(fold: int) -> Column:
    """Return whether a row is in `fold`, one of `NUM_FOLDS` fixed folds. Null ids are in none."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def rotating_weights(sources: Sequence[str | None]) -> list[float]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [1 + position % 3 for position in range(len(sources))]


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality model on the positive examples in `labels`, excluding the test fold."""
    positive_labels = read_corpus(spark, data_dir, "labels").filter("quality = 1")
    return fit_quality_model(docs, positive_labels.filter(~in_fold(QUALITY_TEST_FOLD)))


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, including null and blank ones."""
    return drop_low_quality(docs, train_quality_model(spark, docs, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, then shuffle."""
    return mix_sources(docs, word_count(F.col("text")), rotating_weights).draws.select(
        "row.*"
    )


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's `shard` and `slot`, clustered by language, source and length."""
    return assign_shards(
        docs, ["lang", "source", F.log(stored_size())], shards=NUM_SHARDS
    )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet for the next to read.

    Results go to new subdirectories of `output_dir`, which defaults to a new scratch directory.
    """
    docs = read_corpus(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    for stage_number, (name, stage) in enumerate(stages, 1):
        stage_path = f"{output_dir}/{stage_number}-{name}"
        stage(spark, docs, data_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
