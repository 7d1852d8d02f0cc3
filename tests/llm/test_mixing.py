"""Test source targets, shard quotas, block permutation and end-to-end source mixing."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.llm.mixing import (
    MixConfig,
    capped_targets,
    mix_sources,
    permute,
    shard_quotas,
)
from feedgauge.llm.stages import rotating_weights
from feedgauge.llm.words import word_count
from tests.compare import to_sorted_tuples
from tests.llm.corpora import generate_text, words_of


def test_capped_targets_redistribute_excess():
    assert capped_targets([1, 2, 3], np.array([900, 180, 30]), 330).tolist() == [
        120,
        180,
        30,
    ]
    assert capped_targets([1, 0], np.array([10, 10]), 50).tolist() == [10, 0]
    with pytest.raises(ValueError):
        capped_targets([1, -1], np.array([10, 10]), 5)


def test_shard_quotas_assign_each_block_once_and_balance_shards():
    quotas = np.array([500, 0, 1, 77, 422])
    assigned = 0
    for shard in range(13):
        offsets, counts = shard_quotas(quotas, 13, shard, seed=1)
        assert np.all(offsets == assigned) and counts.sum() in (76, 77)
        assigned = assigned + counts
    assert np.array_equal(assigned, quotas)


def test_shard_quotas_match_global_shuffle_distribution():
    counts = [
        shard_quotas(np.array([30, 70]), 5, 3, seed)[1][0] for seed in range(3000)
    ]
    assert np.mean(counts) == pytest.approx(20 * 0.3, abs=0.1)
    assert np.var(counts) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.08)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_blocks_are_permuted(size):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, 7, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
    assert size < 64 or abs(np.corrcoef(permuted, np.arange(size))[0, 1]) < 0.3


def test_mix_meets_source_targets_with_balanced_shuffled_shards(corpus):
    rng = random.Random(18)
    sources = ["hot"] * 900 + ["mid"] * 300 + ["rare"] * 20 + [None] * 200
    docs = corpus(
        [generate_text(rng, rng.randint(1, 40)) for _ in sources], source=sources
    )
    docs = docs.withColumn("words", word_count(F.col("text")))

    def run_mix(df):
        mix = mix_sources(
            df, F.col("words"), rotating_weights, MixConfig(shard_words=6000)
        )
        return mix.draws.select(
            "shard", "row.*"
        ).toArrow().to_pandas(), to_sorted_tuples(mix.sources)

    pdf, plan = run_mix(docs)
    (
        (_, _, null_target),
        (_, _, hot_target),
        (_, _, mid_target),
        (_, rare_size, rare_target),
    ) = plan
    assert rare_target == 3 * rare_size and [mid_target, null_target] == pytest.approx(
        [2 * hot_target, hot_target]
    )
    assert hot_target + mid_target + rare_target + null_target == pytest.approx(
        sum(size for _, size, _ in plan)
    )
    for source, size, target in plan:
        source_rows = pdf[pdf.source.fillna("") == (source or "")]
        assert source_rows.words.sum() == pytest.approx(target, abs=20)
        assert set(source_rows.doc_id.value_counts()) <= {
            target // size,
            -(-target // size),
        }
    shards = pdf.groupby("shard")
    assert (
        len(shards) == 5 and shards.words.sum().max() < 1.15 * shards.words.sum().min()
    )
    assert (pdf.source != pdf.source.shift()).mean() > 0.5
    assert run_mix(docs.repartition(3))[0].equals(pdf)


def test_shard_contents_are_independent_of_task_count(corpus):
    docs = corpus([f"text {i}" for i in range(300)], source=list("abc") * 100)

    def run_mix(max_tasks):
        config = MixConfig(shard_words=60, most_tasks=max_tasks)
        sampled_df = mix_sources(docs, F.lit(2), rotating_weights, config).draws
        return sampled_df.selectExpr(
            "shard", "row.doc_id", "spark_partition_id() AS task"
        ).toPandas()

    separate_pdf, shared_pdf = run_mix(10), run_mix(3)
    assert (separate_pdf.task.nunique(), shared_pdf.task.nunique()) == (10, 3)
    assert (shared_pdf.shard != shared_pdf.shard.shift()).sum() == 10
    assert (
        shared_pdf.sort_values("shard", kind="stable").doc_id.tolist()
        == separate_pdf.doc_id.tolist()
    )


def test_handles_edge_case_rows_and_empty_input(odd, corpus):
    size = word_count(F.col("text"))
    sampled_df, sources_df = mix_sources(
        odd, size, rotating_weights, MixConfig(share=3)
    )
    assert sampled_df.select("row.*").dtypes == odd.dtypes
    non_blank_rows = [
        row for row in to_sorted_tuples(odd, "doc_id", "text") if words_of(row[1])
    ]
    assert to_sorted_tuples(sampled_df, "row.doc_id", "row.text") == [
        row for row in non_blank_rows for _ in range(3)
    ]
    assert to_sorted_tuples(sources_df)[:2] == [(None, 60, 180.0), ("", 0, 0.0)]
    assert mix_sources(corpus([]), size, rotating_weights).draws.count() == 0
