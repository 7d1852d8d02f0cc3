"""Test k-d tree sharding for balance, locality, completeness and contiguous numbering."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedgauge.llm.sharding import assign_shards, stored_size, write_shards
from tests.llm.corpora import generate_text


def run_sharding(docs, *args, **kwargs):
    sharded_df = assign_shards(docs, *args, **kwargs).withColumn("size", stored_size())
    pdf = sharded_df.toArrow().to_pandas()
    assert len(pdf) == docs.count()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )
    return pdf


def assign_shards_reference(points, first_shard, num_shards):
    """Map each doc_id to its shard, assuming coordinates have no ties and span 0 to 1."""
    if num_shards == 1:
        return dict.fromkeys(points.doc_id, first_shard)
    points = points.sort_values(
        max("xy", key=lambda axis: points[axis].max() - points[axis].min())
    )
    sizes, num_left = points["size"], num_shards // 2
    is_left = sizes.cumsum() - sizes / 2 < sizes.sum() * num_left / num_shards
    right_assignments = assign_shards_reference(
        points[~is_left], first_shard + num_left, num_shards - num_left
    )
    return (
        assign_shards_reference(points[is_left], first_shard, num_left)
        | right_assignments
    )


def test_shards_match_recursive_reference(corpus, like_a_cluster):
    rng = random.Random(16)
    docs = corpus([generate_text(rng, rng.randint(5, 80)) for _ in range(1025)])
    docs = docs.selectExpr(
        "*", "pow(doc_id / 1024, 3) AS x", "doc_id * 397 % 1025 / 1024 AS y"
    )
    pdf = run_sharding(docs, ["x", "y"], target_bytes=36_000)
    sizes = pdf.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * pdf["size"].max()
    assert dict(zip(pdf.doc_id, pdf.shard)) == assign_shards_reference(pdf, 0, 7)


def test_duplicates_are_colocated_unless_they_cause_skew(corpus):
    rng = random.Random(17)
    texts = [generate_text(rng, 30) for _ in range(200)]
    docs = corpus(texts * 3 + [texts[0]] * 300, source=rng.choices("aaab", k=900))
    pdf = run_sharding(docs, ["lang", "source"], shards=4)
    sizes = pdf.groupby("shard")["size"].sum()
    shards_per_text = pdf.groupby("text").shard.nunique()
    assert sizes.max() < 1.03 * sizes.min()
    assert shards_per_text[shards_per_text > 1].index.tolist() == [texts[0]]
    repartitioned_pdf = run_sharding(docs.repartition(5), ["lang", "source"], shards=4)
    assert (
        pdf.set_index("doc_id")
        .sort_index()
        .equals(repartitioned_pdf.set_index("doc_id").sort_index())
    )


def test_written_shards_are_sorted_by_slot(corpus, output, like_a_cluster):
    texts = [f"text {i}" for i in range(100, 200)]
    write_shards(assign_shards(corpus(texts), ["doc_id"], shards=2), output)
    for shard in range(2):
        table = pq.read_table(f"{output}/shard={shard}")
        assert table["slot"].to_pylist() == list(range(50))
        assert sorted(table["text"].to_pylist()) == texts[50 * shard : 50 * shard + 50]


def test_handles_edge_case_rows_and_empty_input(odd, corpus):
    non_finite_col = F.expr(
        "CASE doc_id WHEN 1 THEN double('nan') WHEN 2 THEN double('-inf') END"
    )
    pdf = run_sharding(odd, ["lang", "doc_id", non_finite_col], shards=3)
    assert pdf.columns.tolist() == odd.columns and set(pdf.shard) == {0, 1, 2}
    assert run_sharding(corpus([]), ["lang"]).empty
    with pytest.raises(ValueError):
        assign_shards(odd, ["lang"], shards=0)


def test_shard_count_overrides_target_bytes_when_colocating_duplicates(corpus):
    # The duplicates make up two fifths of a shard and span the whole sharding dimension.
    texts = ["the same" if n % 5 == 0 else f"text {n:03}" for n in range(200)]
    pdf = run_sharding(corpus(texts), ["doc_id"], target_bytes=100, shards=2)
    assert pdf.shard.nunique() == 2
    assert pdf[pdf.text == "the same"].shard.nunique() == 1
