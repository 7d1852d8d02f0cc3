"""Test the Hamming index and leak detection against brute-force reference implementations."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    MatchConfig,
    drop_contaminated,
    find_leaks,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpora import apply_random_edits, generate_text


def count_ngrams(words):
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def find_leaks_brute_force(texts, items, threshold):
    texts, items = (
        [re.findall(r"\w+", text.lower()) for text in group] for group in (texts, items)
    )
    doc_freq = Counter(shingle for item in items for shingle in count_ngrams(item))

    def total_weight(shingles):
        idfs = (
            math.log1p(len(items) / max(1, doc_freq[shingle]))
            for shingle in shingles.elements()
        )
        return sum(math.ceil(16 * idf) for idf in idfs)

    best_matches = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            for start in range(max(1, len(text) - len(item) + 1)):
                window_ngrams = count_ngrams(text[start : start + len(item)])
                item_ngrams = count_ngrams(item)
                similarity = total_weight(window_ngrams & item_ngrams) / total_weight(
                    window_ngrams | item_ngrams
                )
                if (
                    similarity >= threshold
                    and similarity > best_matches.get((doc_id, item_id), (0, 0))[1]
                ):
                    best_matches[doc_id, item_id] = start, similarity
    return best_matches


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (17, 6), (22, 9), (23, 6)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = random.Random(13)
    fingerprints = np.random.default_rng(13).integers(2**64, size=300, dtype=np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + n % 2))
        for n in range(300)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    within_radius = (
        np.bitwise_count(np.bitwise_xor.outer(queries, fingerprints)) <= radius
    )
    assert HammingIndex(fingerprints, radius, blocks).near(queries) == list(
        zip(*np.nonzero(within_radius))
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(threshold=0.5, radius=32, blocks=11)]
)
def test_leaks_match_brute_force(matching):
    rng = random.Random(14)
    items = [generate_text(rng, length) for length in (3, 5, 14, 30, 30, 70, 90)]
    items.append(f"{items[3]} {generate_text(rng, 5)}")
    variants = [
        apply_random_edits(rng, item, num_edits)
        for item in items
        for num_edits in (0, 1, 2)
    ]
    texts = [
        f"{generate_text(rng, n % 4)} {variant} {generate_text(rng, n % 5)}"
        for n, variant in enumerate(variants)
    ]
    # An item split across two adjacent texts.
    texts += [items[5][:150], items[5][150:], generate_text(rng, 200)]
    # Texts with fewer words than their item.
    slices = slice(-1), slice(1, None), slice(2, -3), slice(20), slice(4)
    texts += [
        " ".join(item.split()[word_slice]) for item in items for word_slice in slices
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), matching
    )
    actual = {
        (doc_id, leak["item_id"]): (leak["first_word"], leak["similarity"])
        for doc_id, leaks in enumerate(index.leaks(pa.array(texts)).to_pylist())
        for leak in leaks
    }
    assert actual == find_leaks_brute_force(texts, items, matching.threshold)
    assert any(similarity < 1 for _, similarity in actual.values())


def make_unique_words(prefix, count):
    """Return `count` distinct words that are unique to this prefix."""
    return [f"{prefix}w{i}" for i in range(count)]


def leaks_in(texts, items):
    table = pa.table({"item_id": range(len(items)), "text": list(map(" ".join, items))})
    return (
        BenchmarkIndex(table, MatchConfig())
        .leaks(pa.array(map(" ".join, texts)))
        .to_pylist()
    )


def test_text_shorter_than_item_is_scored_as_single_window():
    item = make_unique_words("a", 40)
    leak = {"item_id": 0, "first_word": 0, "n_words": 39, "similarity": 35 / 36}
    texts = [item[:-1], item[-1:], [], item[1:], item[:32], item[32:]]
    assert leaks_in(texts, [item]) == [[leak], [], [], [leak], [], []]


def test_default_radius_finds_leaks_at_similarity_threshold():
    items = [make_unique_words(f"item{n}", 49) for n in range(1000)]
    actual = leaks_in([item[:24] + ["changed"] + item[25:] for item in items], items)
    assert sum(leak["similarity"] == 0.8 for leaks in actual for leak in leaks) == len(
        items
    )


def test_ignores_case_and_punctuation_in_all_benchmark_blocks(corpus, tables):
    rng = random.Random(15)
    items = [f"Große Frage: {generate_text(rng, 25)}" for _ in range(6)]
    texts = [f"„{item.upper().replace(' ', ' — ')}“" for item in items[:5]]
    texts += [generate_text(rng, 100_000) + " " + items[5], generate_text(rng, 500)]
    benchmark = tables.frame("item_id bigint, text string", list(enumerate(items)) * 2)
    leaks_df = find_leaks(corpus(texts), benchmark, benchmark_bytes=400)
    assert to_sorted_tuples(leaks_df, "doc_id", "leaks.item_id") == [
        *((n, [n]) for n in range(6)),
        (6, []),
    ]


def test_leaks_from_earlier_blocks_propagate_to_all_duplicates_without_broadcast(
    corpus, tables, at_scale
):
    rng = random.Random(16)
    items = [generate_text(rng, 25) for _ in range(6)]
    texts = [" ".join(items)] * 40 + [generate_text(rng, 50)] * 40 + [None, items[2]]
    docs = corpus(texts).selectExpr("*", "map('kept', doc_id) AS digest")
    benchmark = tables.frame("item_id bigint, text string", list(enumerate(items)))
    leaks_df = find_leaks(docs, benchmark, benchmark_bytes=300)
    expected = [list(range(6))] * 40 + [[]] * 41 + [[2]]
    assert to_sorted_tuples(leaks_df, "doc_id", "leaks.item_id") == list(
        enumerate(expected)
    )
    clean_df = drop_contaminated(docs, benchmark, benchmark_bytes=300)
    assert to_sorted_tuples(clean_df, "digest.kept") == [
        (doc_id,) for doc_id in range(40, 81)
    ]


def test_edited_leak_scores_are_independent_of_block_count(corpus, tables):
    items = [
        make_unique_words(f"shared{n % 3}", 30) + make_unique_words(f"own{n}", 40)
        for n in range(9)
    ]
    items += [
        make_unique_words(f"pair{n // 2}", 8) + make_unique_words(f"end{n}", 4)
        for n in range(4)
    ]
    texts = [item[:50] + ["changed"] + item[51:] for item in items[:9]]
    # These texts end in shingles that occur only in other items.
    texts += [
        item[:-6] + make_unique_words(f"pair{n % 2}", 6)
        for n, item in enumerate(items[:9])
    ]
    texts, items = ([" ".join(words) for words in group] for group in (texts, items))
    expected = find_leaks_brute_force(texts, items, MatchConfig().threshold)
    assert len(expected) == len(texts)
    benchmark = tables.frame("item_id bigint, text string", list(enumerate(items)) * 2)
    for benchmark_bytes in (1 << 20, 4000, 1000):
        rows = find_leaks(
            corpus(texts), benchmark, benchmark_bytes=benchmark_bytes
        ).collect()
        actual = {
            (row.doc_id, leak.item_id): (leak.first_word, leak.similarity)
            for row in rows
            for leak in row.leaks
        }
        assert actual == expected


def test_handles_edge_case_rows_and_empty_tables(odd, tables):
    items = [
        (None, "Text without an ID"),
        (1, None),
        (2, ""),
        (3, "?!"),
        (3, "under the same id"),
    ]
    benchmark = tables.frame("item_id bigint, text string", items)
    clean_df = drop_contaminated(odd, benchmark)
    assert clean_df.dtypes == odd.dtypes
    dropped_df = odd.select("text").exceptAll(clean_df.select("text"))
    assert to_sorted_tuples(dropped_df) == [
        ("a text without an id",),
        ("another text under the same id",),
    ]
    assert drop_contaminated(odd, benchmark.limit(0)).count() == odd.count()
    assert (
        drop_contaminated(odd, benchmark.filter("text = '?!'")).count() == odd.count()
    )
    assert find_leaks(odd.limit(0), benchmark).count() == 0
