"""Test min-max hashing and check near-duplicate clusters against brute-force comparison."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from feedgauge.llm.min_max_hash import SimilarityConfig
from feedgauge.llm.near_duplicates import (
    drop_near_duplicates,
    merge_clusters,
    near_duplicates,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpora import VOCABULARY, apply_random_edits, generate_text, words_of

STRICT_SIMILARITY = SimilarityConfig(width=3, threshold=0.85)


def cluster_brute_force(texts, width, threshold_pct):
    shingles = [
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        for words in map(words_of, texts)
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    rng, estimates = np.random.default_rng(3), []
    for seed in range(400):
        hashes = rng.integers(2**63, size=4, dtype=np.uint64)
        signatures = replace(STRICT_SIMILARITY, seed=seed).signatures(
            [hashes[:3], hashes[1:]]
        )
        estimates.append((signatures[:8, :, 0] == signatures[:8, :, 1]).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)
    assert np.var(estimates) < 0.85 * 0.5 * 0.5 / 16


def test_lsh_bands_collide_at_threshold_and_rarely_for_dissimilar_pairs():
    hashes = np.random.default_rng(4).integers(2**63, size=(2000, 200), dtype=np.uint64)

    def collision_rate(left, right):
        return (
            (
                STRICT_SIMILARITY.band_keys(list(left))
                == STRICT_SIMILARITY.band_keys(list(right))
            )
            .any(axis=1)
            .mean()
        )

    assert collision_rate(hashes[:, :185], hashes[:, 15:]) == 1
    assert collision_rate(hashes[:, :130], hashes[:, 70:]) < 0.01


@pytest.mark.parametrize(
    "block_shingles", [10**7, 30_000], ids=["whole groups", "split groups"]
)
def test_clusters_match_brute_force(corpus, block_shingles):
    rng = random.Random(5)
    original = generate_text(rng, 100)
    chain = [generate_text(rng, 80)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        apply_random_edits(rng, original, rng.randrange(8)) for _ in range(150)
    ] + chain
    texts += [generate_text(rng, rng.randrange(1, 60)) for _ in range(150)]
    rng.shuffle(texts)
    expected = cluster_brute_force(texts, 3, 85)
    assert (
        to_sorted_tuples(
            near_duplicates(corpus(texts), STRICT_SIMILARITY, block_shingles)
        )
        == expected
    )


def test_splitting_skewed_duplicates_and_blanks_preserves_clusters(corpus, at_scale):
    rng = random.Random(6)
    original = generate_text(rng, 200)
    texts = [generate_text(rng, 40)] * 100 + [
        apply_random_edits(rng, original, 1) for _ in range(80)
    ]
    texts += [apply_random_edits(rng, original, 9) for _ in range(5)] + [
        generate_text(rng, 30) for _ in range(35)
    ]
    rng.shuffle(texts)
    expected_blanks = [
        (doc_id, 0, doc_id) for doc_id in range(len(texts), len(texts) + 60)
    ]
    result = near_duplicates(
        corpus(texts + [None, " "] * 30), STRICT_SIMILARITY, block_shingles=60_000
    )
    assert (
        to_sorted_tuples(result) == cluster_brute_force(texts, 3, 85) + expected_blanks
    )


def test_merge_clusters_propagates_root_across_chained_edges(tables, like_a_cluster):
    star_edges, bridge_edges = (
        tables.frame("child bigint, parent bigint", edges)
        for edges in (
            [(11, 1), (13, 3), (14, 3), (15, 5), (17, 7)],
            [(5, 4), (4, 3), (3, 1)],
        )
    )
    expected = [*((child, 1) for child in (3, 4, 5, 11, 13, 14, 15)), (17, 7)]
    assert to_sorted_tuples(merge_clusters(star_edges, [3], bridge_edges)) == expected
    assert to_sorted_tuples(
        merge_clusters(star_edges, [3], bridge_edges.limit(0))
    ) == to_sorted_tuples(star_edges)


def test_similarity_threshold_is_inclusive(corpus):
    texts = [VOCABULARY[:22], VOCABULARY[:19], VOCABULARY[100:121], VOCABULARY[100:118]]
    result = near_duplicates(
        corpus([" ".join(words) for words in texts]), STRICT_SIMILARITY
    )
    assert to_sorted_tuples(result) == [(0, 20, 0), (1, 17, 0), (2, 19, 2), (3, 16, 3)]


def test_handles_edge_case_rows(odd):
    assert to_sorted_tuples(near_duplicates(odd), "doc_id", "component_id") == [
        *[(None, None)] * 2,
        (None, 1),
        (-(2**63), -(2**63)),
        *[
            (1, 1),
            (1, 1),
            (2, 1),
            (3, 3),
            (4, 4),
            (5, 5),
            (6, 6),
            (7, 6),
            (8, 8),
            (8, 8),
            (9, 9),
        ],
        (2**63 - 1, -(2**63)),
    ]


def test_deduplication_keeps_one_full_row_per_cluster(odd, corpus):
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.dtypes == odd.dtypes
    expected = [None, None, -(2**63), 1, 3, 4, 5, 6, 8, 8, 9]
    assert [
        doc_id for (doc_id,) in to_sorted_tuples(deduplicated_df, "doc_id")
    ] == expected
    assert drop_near_duplicates(corpus([])).count() == 0
