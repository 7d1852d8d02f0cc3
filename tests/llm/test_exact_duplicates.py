"""Test Grace hash deduplication against a dict-based reference implementation."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from unittest.mock import patch

from feedgauge.llm import exact_duplicates as module
from feedgauge.llm.exact_duplicates import (
    find_exact_duplicates,
    first_occurrence_indices,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpora import generate_text


def find_exact_duplicates_reference(docs):
    ids_by_text = defaultdict(list)
    for doc_id, text in to_sorted_tuples(docs, "doc_id", "text"):
        ids_by_text[text or ""].append(doc_id)
    return Counter(
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for keep_id in [
            max(
                (candidate_id for candidate_id in ids if candidate_id is not None),
                default=None,
            )
        ]
        for doc_id in ids
    )


def test_hash_table_distinguishes_texts_with_colliding_hashes():
    texts = [b"a", b"b", b"a", b"", b"ab", b"b", b""]
    assert first_occurrence_indices(texts, [14] * len(texts)).tolist() == [
        0,
        1,
        0,
        3,
        4,
        1,
        3,
    ]


def test_resolves_bucket_overflow_and_hot_key_over_multiple_spill_levels(corpus):
    rng = random.Random(2)
    texts = [generate_text(rng, 20) for _ in range(300)]
    docs = corpus(rng.choices(texts, k=600) + [texts[0]] * 300)
    with patch.object(module, "spilled", wraps=module.spilled) as spill_spy:
        result_df = find_exact_duplicates(docs, table_bytes=3000)
    assert spill_spy.call_count >= 3
    assert Counter(to_sorted_tuples(result_df)) == find_exact_duplicates_reference(docs)


def test_handles_edge_case_rows(odd):
    assert Counter(
        to_sorted_tuples(find_exact_duplicates(odd))
    ) == find_exact_duplicates_reference(odd)


def test_handles_texts_larger_than_hash_table_and_empty_input(corpus):
    docs = corpus(["x" * 5000] * 20 + ["x" * 4999 + "y"])
    assert Counter(
        to_sorted_tuples(find_exact_duplicates(docs, table_bytes=1000))
    ) == find_exact_duplicates_reference(docs)
    assert find_exact_duplicates(corpus([])).count() == 0
