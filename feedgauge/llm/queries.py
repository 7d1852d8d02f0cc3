"""Predefined reports over a corpus directory, each with one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm import stages
from feedgauge.llm.decontamination import find_leaks
from feedgauge.llm.exact_duplicates import find_exact_duplicates
from feedgauge.llm.identifiers import PII_KINDS
from feedgauge.llm.language_model import score_texts
from feedgauge.llm.license_templates import FAMILY_NAME_TEMPLATES
from feedgauge.llm.licenses import scan_licenses
from feedgauge.llm.min_max_hash import SimilarityConfig
from feedgauge.llm.mixing import MAX_SOURCES, mix_sources
from feedgauge.llm.near_duplicates import near_duplicates
from feedgauge.llm.personal_data import DISCOVERED_KIND, find_personal_data
from feedgauge.llm.quality import QUALITY_THRESHOLD
from feedgauge.llm.sharding import stored_size
from feedgauge.llm.steps import store
from feedgauge.llm.tables import read_corpus
from feedgauge.llm.words import null_to_empty, word_count
from feedgauge.llm.wrappers import extract_main_text
from feedgauge.operators.joins import broadcast_if_small, null_safe_join

LANGUAGE_MODEL_TEST_FOLD = 1
NEAR_DUPLICATE_CONFIG = SimilarityConfig(width=3, threshold=0.85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and top similarity."""
    leaks = find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(cast(leaks.item_id AS array<string>), ',') AS item_ids",
        "coalesce(array_max(leaks.similarity), 0) AS similarity",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a model fit on 80% of the corpus."""
    return score_texts(
        read_corpus(spark, data_dir), stages.in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is kept."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and checksum, with shards balanced by byte size.

    `law` names the balanced quantity. Changing the number of shards moves every shard boundary, so
    there is no stable reassignment and `grown_shard` is always null.
    """
    metadata_cols = {
        "size": stored_size(),
        "text_crc32": F.crc32(null_to_empty("text")),
    }
    docs = read_corpus(spark, data_dir).withColumns(metadata_cols)
    return stages.shard(spark, docs, data_dir).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    clusters = near_duplicates(read_corpus(spark, data_dir), NEAR_DUPLICATE_CONFIG)
    return clusters.selectExpr("*", "doc_id <=> component_id AS kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document by the weighted mix, and its source's target."""
    doc_sizes = store(
        read_corpus(spark, data_dir).select(
            F.monotonically_increasing_id().alias("number"),
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
        )
    )
    samples, sources = mix_sources(doc_sizes, F.col("size"), stages.rotating_weights)
    sampled_sizes = samples.groupBy("row.number").agg(F.sum("row.size").alias("taken"))
    docs_with_targets = null_safe_join(
        doc_sizes, broadcast_if_small(sources, MAX_SOURCES), ["source"]
    )
    return docs_with_targets.join(sampled_sizes, "number", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the format-validated ones."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    validated_spans_expr = f"filter(spans, s -> s.kind != '{DISCOVERED_KIND}')"
    return find_personal_data(read_corpus(spark, data_dir)).documents.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans(validated_spans_expr)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family mention positions, license labels and top score."""

    def format_labels(matches_expr: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_expr}.label)), ',')"

    family_matches_expr = (
        f"filter(matches, m -> m.template < {len(FAMILY_NAME_TEMPLATES)})"
    )
    return (
        scan_licenses(read_corpus(spark, data_dir))
        .withColumn("named", F.expr(family_matches_expr))
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(named)) AS n_base",
            "array_min(named.first_word) AS first_word",
            "array_max(named.first_word) AS last_word",
            f"{format_labels('named')} AS base_labels",
            f"{format_labels('matches')} AS labels",
            "coalesce(array_max(matches.score), 0) AS score",
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained without the held-out labels."""
    docs = read_corpus(spark, data_dir)
    scored = docs.select(
        "doc_id",
        stages.in_fold(stages.QUALITY_TEST_FOLD).alias("held_out"),
        stages.train_quality_model(spark, docs, data_dir)
        .score(F.col("text"))
        .alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )
