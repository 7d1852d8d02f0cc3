"""Detect PII by format, then by bootstrapping context patterns (Agichtein and Gravano, 2000).

Addresses and numbers validated by their format are the seeds. The two words before or after any
identifier-like token form a pattern. Scores propagate over the bipartite graph of patterns and
values: a pattern's confidence comes from the values it matches, and a value's credibility from its
reliable patterns. Newly discovered values make further patterns reliable, until convergence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.arrays import rolling_hashes
from feedgauge.llm.groups import SkewAwareGroups
from feedgauge.llm.identifiers import find_all_spans
from feedgauge.llm.sieve import BLOOM_FILTER_BYTES, BloomFilter
from feedgauge.llm.steps import store, store_with_metrics
from feedgauge.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    map_text,
    slice_batches,
    split_words,
)

DISCOVERED_KIND = "identifier"
"""The `kind` of spans discovered from context rather than validated by format."""

_CONVERGENCE_TOLERANCE = 1e-3
_CONTEXT_WORDS, _CONTEXT_CHARACTERS = 2, 80
_MENTION_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "value": pa.string(),
    "before": pa.string(),
    "after": pa.string(),
}
_MENTIONS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int,"
    " value: string, before: string, after: string>>"
)


@dataclass(frozen=True)
class ReliabilityConfig:
    """Thresholds a pattern must meet to be considered reliable.

    It must match at least `support` distinct values. At least a `specificity` fraction of its
    occurrences must be next to an identifier-like token, which rules out common phrases. The mean
    credibility of its values, smoothed with one negative pseudo-count, must reach `confidence`.
    """

    confidence: float = 0.7
    support: int = 3
    specificity: float = 0.25


class PersonalDataResult(NamedTuple):
    """The PII spans of each document and the patterns used to detect them."""

    documents: DataFrame
    """`doc_id` and `spans` (`kind`, `start`, `end`, `confidence`), ordered by kind, then start."""
    patterns: DataFrame
    """The reliable patterns: `side`, `phrase` and `confidence`."""


class _PatternGraph(NamedTuple):
    """Edges (`side`, `phrase`, `value`, `seed`) with skew-aware join helpers for each endpoint."""

    edges: DataFrame
    by_pattern: SkewAwareGroups
    by_value: SkewAwareGroups


def find_personal_data(
    docs: DataFrame,
    config: ReliabilityConfig = ReliabilityConfig(),
    sieve_bytes: int = BLOOM_FILTER_BYTES,
) -> PersonalDataResult:
    """Find the format-validated spans and all mentions of discovered values in every row.

    Span offsets are in code points. Null and empty texts have no spans. Rows are processed
    individually, so ids may be null or duplicated. Duplicate texts add no evidence, because a
    pattern counts each value once. Other columns are ignored, and empty input returns no rows.

    Texts are scanned at most twice and never shuffled. `sieve_bytes` bounds the Bloom filter's
    memory and does not affect the result. Skewed values and patterns are salted in every join.
    """
    doc_mentions = store(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            map_text(F.col("text"), _extract_mentions, _MENTIONS_SCHEMA).alias(
                "mentions"
            ),
        )
    )
    mentions = doc_mentions.selectExpr("row", "inline(mentions)")
    graph = _build_pattern_graph(docs, mentions, config, sieve_bytes)
    patterns, values = _propagate_scores(graph, config)
    span_expr = (
        f"struct('{DISCOVERED_KIND}' AS kind, start, end, credibility AS confidence)"
    )
    discovered = (
        graph.by_value.join(mentions.filter("kind IS NULL"), values)
        .groupBy("row")
        .agg(F.expr(f"array_sort(collect_list({span_expr})) AS discovered"))
    )
    validated_spans_expr = (
        "transform(filter(mentions, m -> m.kind IS NOT NULL),"
        " m -> struct(m.kind AS kind, m.start AS start, m.end AS end, 1d AS confidence))"
    )
    documents = doc_mentions.join(discovered, "row", "left").selectExpr(
        "doc_id",
        f"concat({validated_spans_expr}, coalesce(discovered, array())) AS spans",
    )
    return PersonalDataResult(documents, patterns)


def _extract_mentions(texts: pa.Array) -> pa.Array:
    """Extract each text's validated and candidate spans, with their values and context phrases."""

    def extract_phrase(context: str, word_slice: slice) -> str | None:
        words = context.encode().translate(ALPHANUMERIC_TRANSLATION).split()[word_slice]
        return b" ".join(words).decode() if len(words) == _CONTEXT_WORDS else None

    mentions: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@_]")
    ).to_pylist():
        text = texts[row].as_py()
        for kind, start, end in find_all_spans(text):
            context_start = max(0, start - _CONTEXT_CHARACTERS)
            context_end = end + _CONTEXT_CHARACTERS
            before = extract_phrase(
                text[context_start:start], slice(-_CONTEXT_WORDS, None)
            )
            after = extract_phrase(text[end:context_end], slice(_CONTEXT_WORDS))
            mentions[row].append((kind, start, end, text[start:end], before, after))
    return pa.array(mentions, pa.list_(pa.struct(_MENTION_FIELDS)))


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, config: ReliabilityConfig, sieve_bytes: int
) -> _PatternGraph:
    """Link each pattern that meets the support and specificity thresholds to its values."""
    edges = store(
        mentions.unpivot(["kind", "value"], ["before", "after"], "side", "phrase")
        .filter("phrase IS NOT NULL")
        .groupBy("side", "phrase", "value")
        .agg(F.expr("count(kind) > 0 AS seed"), F.expr("count(*) AS mentions"))
    )
    supported_patterns = (
        edges.groupBy("side", "phrase")
        .agg(F.expr("count(*) AS members"), F.expr("sum(mentions) AS filled"))
        .filter(F.col("members") >= config.support)
        .withColumn("key", map_text(F.col("phrase"), _hash_phrases, "bigint"))
    )
    by_pattern = SkewAwareGroups(supported_patterns, "side", "phrase")
    by_value = SkewAwareGroups.large_in(mentions, "value")
    if not by_pattern.count:
        return _PatternGraph(edges.filter(F.lit(False)), by_pattern, by_value)
    occurrences = _count_phrase_occurrences(
        docs, BloomFilter(by_pattern.table, by_pattern.count, sieve_bytes)
    )
    specific_patterns = by_pattern.table.join(occurrences, "key").filter(
        F.col("filled") >= config.specificity * F.col("occurrences")
    )
    return _PatternGraph(
        store(by_pattern.join(edges, store(specific_patterns), "left_semi")),
        by_pattern,
        by_value,
    )


def _hash_phrases(texts: pa.Array) -> pa.Array:
    """Hash every `_CONTEXT_WORDS`-word n-gram within each text, in order."""
    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    keys = rolling_hashes(words.hashes(), _CONTEXT_WORDS)
    row_indices = words.rows()
    return pa.array(
        keys[row_indices[: len(keys)] == row_indices[_CONTEXT_WORDS - 1 :]].view(
            np.int64
        )
    )


def _count_phrase_occurrences(docs: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    """Count the corpus-wide occurrences of each phrase whose `key` passes the Bloom filter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            keys = bloom_filter.sift(_hash_phrases(batch["text"]).to_numpy())
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), ["key", "occurrences"]
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "key bigint, occurrences bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("occurrences").alias("occurrences"))


def _propagate_scores(
    graph: _PatternGraph, config: ReliabilityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the reliable patterns and the `credibility` of each non-seed `value` they match.

    Scores never decrease. They have converged when an iteration finds no new value and the total
    credibility grows by no more than the relative tolerance.
    """
    edges, by_pattern, by_value = graph
    scored_edges = edges.withColumn("credibility", F.lit(0.0))
    prev_metrics = {"count": 0, "sum": 0.0}
    while True:
        confidence_expr = (
            "sum(if(seed, 1, coalesce(credibility, 0))) / (count(*) + 1) AS confidence"
        )
        patterns = scored_edges.groupBy("side", "phrase").agg(F.expr(confidence_expr))
        patterns = store(patterns.filter(F.col("confidence") >= config.confidence))
        values, metrics = store_with_metrics(
            by_pattern.join(edges.filter("NOT seed"), patterns)
            .groupBy("value")
            .agg(F.expr("-expm1(sum(log1p(-confidence))) AS credibility")),
            count=F.count("*"),
            sum=F.expr("coalesce(sum(credibility), 0)"),
        )
        if (
            metrics["count"] == prev_metrics["count"]
            and metrics["sum"] <= (1 + _CONVERGENCE_TOLERANCE) * prev_metrics["sum"]
        ):
            return patterns, values
        scored_edges = by_value.join(edges, values, "left")
        prev_metrics = metrics
