"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.llm import stages

STAGES = [
    ("quality", stages.filter_quality),
    ("near_duplicates", stages.deduplicate),
    ("decontamination", stages.decontaminate),
    ("mixing", stages.mix),
    ("sharding", stages.shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Return the documents in `sf_dir` selected for training, each with its `shard` and `slot`.

    Each stage's result is written as Parquet under `output`, which defaults to the shared folder.
    """
    return stages.run_stages(spark, sf_dir, STAGES, output)
