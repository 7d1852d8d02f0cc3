"""Test the pipeline stages end to end on synthetic, edge-case and empty corpora."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedgauge.llm import stages
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    corrupt_text,
    make_edge_case_documents,
    generate_text,
)


def run_all_stages(spark, data_dir, docs, trusted_ids, benchmark_items):
    """Write the input tables, run the pipeline and return the output of each stage."""
    labels = {
        "doc_id": pa.array(trusted_ids, pa.int64()),
        "quality": [1] * len(trusted_ids),
    }
    benchmark = {"item_id": range(len(benchmark_items)), "text": benchmark_items}
    for name, table in (
        ("documents", docs),
        ("labels", labels),
        ("benchmark", benchmark),
    ):
        pq.write_table(pa.table(table), data_dir / f"{name}.parquet")
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "results"))
    return [pq.read_table(path) for path in sorted((data_dir / "results").iterdir())]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(23)
    clean = [generate_text(rng, rng.randint(80, 200)) for _ in range(400)]
    benchmark_item = generate_text(rng, 30)
    contaminated = [f"{generate_text(rng, 80)} {benchmark_item}" for _ in range(5)]
    duplicates = clean[:20] + [apply_random_edits(rng, text, 1) for text in clean[:40]]
    corrupted = [corrupt_text(rng, generate_text(rng, 100)) for _ in range(80)]
    texts = clean + contaminated + duplicates + corrupted
    docs = documents(texts, source=["ab"[i % 2] for i in range(len(texts))])

    results = run_all_stages(spark, tmp_path, docs, list(range(300)), [benchmark_item])
    filtered, deduplicated, decontaminated, mixed, sharded = (
        sorted(r["doc_id"].to_pylist()) for r in results
    )
    assert (filtered, deduplicated, decontaminated) == tuple(
        list(range(count)) for count in (465, 405, 400)
    )
    source_counts = Counter(results[3]["source"].to_pylist())
    assert source_counts["b"] / source_counts["a"] == pytest.approx(2, rel=0.1) and set(
        mixed
    ) < set(decontaminated)
    assert sharded == mixed and set(results[4]["shard"].to_pylist()) == set(
        range(stages.NUM_SHARDS)
    )
    assert all(result.column_names == docs.column_names for result in results[:4])


@pytest.mark.parametrize("rows", [None, 0], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_and_empty_corpora(spark, tmp_path, rows):
    docs = make_edge_case_documents().slice(0, rows)
    results = run_all_stages(
        spark, tmp_path, docs, [1, 2, None, -(2**63)], ["not in any text", None]
    )
    assert all(result.column_names == docs.column_names for result in results)
    assert bool(results[-1].num_rows) == bool(docs.num_rows)
    assert set(results[-1]["row"].to_pylist()) <= {"row"}
