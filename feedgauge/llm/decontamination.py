"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

A window's fingerprint is the SimHash (Charikar, 2002) of its shingles, weighted by their inverse
document frequency (IDF) in the benchmark. Candidates are retrieved by multi-index hashing (Norouzi
et al., 2012): fingerprints are split into blocks, and two within Hamming distance `radius` differ
by at most `radius // blocks` bits in at least one block, so probing each block's neighbours finds
them all. Candidates are then verified with the exact weighted Jaccard similarity.

A window can only reach the threshold if enough of its weight comes from shingles of items of that
size. A prefix sum prunes the other windows before fingerprinting, with no loss of recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.arrays import (
    find_sorted_matches,
    expand_ranges,
    sorted_unique,
    rolling_hashes,
)
from feedgauge.llm.groups import join_lookup
from feedgauge.llm.steps import collect_in_blocks, store_with_count
from feedgauge.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    Words,
    map_text,
    null_to_empty,
    split_words,
)

BENCHMARK_BLOCK_BYTES = 16 << 20
LEAKS_SCHEMA = "array<struct<item_id: bigint, first_word: bigint, n_words: bigint, similarity: double>>"
_LEAK_ARROW_TYPE = pa.struct(
    dict.fromkeys(["item_id", "first_word", "n_words"], pa.int64())
    | {"similarity": pa.float64()}
)
_SHINGLE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document window to a benchmark item.

    The weighted Jaccard similarity of their `width`-word shingles must reach `threshold`, and their
    64-bit fingerprints must be within Hamming distance `radius`. At a similarity of 0.8 the distance
    averages 10 bits and exceeds 23 about once in 100,000; a lower threshold needs a larger radius.
    """

    width: int = 5
    threshold: float = 0.8
    radius: int = 23
    blocks: int = 6

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or not 4 <= self.blocks <= 64:
            raise ValueError(
                "need a positive width, a threshold in (0, 1] and 4 to 64 blocks"
            )


class ShingleFrequencies(NamedTuple):
    """Document frequencies of the shingles that occur in more than one benchmark item.

    `items` is the total item count, `shingles` holds the sorted shingle hashes, and `holders` holds
    the number of items containing each one.
    """

    items: int
    shingles: np.ndarray
    holders: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    benchmark_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id` and `leaks` for each row of `docs`, with the best window per matching item.

    Each leak has the `item_id`, the window's `first_word` and `n_words`, and the `similarity`; ties
    go to the earliest window. Case and punctuation are ignored. An item shorter than a shingle must
    match in full. Null and blank texts never match. Duplicate items count once, ids may be null or
    duplicated, other columns are ignored, and either table may be empty. A document with fewer
    words than an item is compared with it as a single window.

    Documents are scanned once per `benchmark_bytes` of benchmark text, which bounds the index size
    per task. Only leaks are materialized between scans, and rows are shuffled only if there are too
    many leaks to broadcast. Results do not depend on `benchmark_bytes`: every scan uses weights
    from the full benchmark, at a cost of 16 extra bytes per shingle shared by multiple items.
    """
    scanned_df = _scan_for_leaks(
        docs, F.col("doc_id"), benchmark, config, benchmark_bytes
    )
    return scanned_df.selectExpr("carried AS doc_id", "array_sort(leaks) AS leaks")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    benchmark_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which `find_leaks` finds no leaks, keeping all columns and duplicates."""
    scanned_df = _scan_for_leaks(
        docs, F.struct("*"), benchmark, config, benchmark_bytes
    )
    return scanned_df.filter("size(leaks) = 0").select("carried.*")


def _scan_for_leaks(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    config: MatchConfig,
    benchmark_bytes: int,
) -> DataFrame:
    """Return `passthrough_col`, aliased as `carried`, and the `leaks` of each document.

    The last benchmark block is searched lazily, when the result is evaluated.
    """
    items_df, num_items = store_with_count(
        benchmark.select("item_id", "text").filter("text != ''").distinct()
    )
    digest = F.unhex(F.sha2(null_to_empty("text"), 256)).alias("digest")
    leaks = F.array().cast(LEAKS_SCHEMA)
    scan_results = []
    frequencies = None
    for block_idx, block in enumerate(
        collect_in_blocks(items_df, F.octet_length("text"), benchmark_bytes)
    ):
        if block_idx:
            leaks_df = docs.select(digest, F.explode(leaks).alias("leak"))
            scan_results.append(store_with_count(leaks_df.distinct()))
        elif block.num_rows < num_items:
            frequencies = _count_shingle_frequencies(items_df, num_items, config.width)
        leaks = map_text(
            F.col("text"),
            BenchmarkIndex(block, config, frequencies).leaks,
            LEAKS_SCHEMA,
        )
    scanned_df = docs.select(
        passthrough_col.alias("carried"), digest, leaks.alias("leaks")
    )
    if not scan_results:
        return scanned_df.drop("digest")
    leak_dfs, leak_counts = zip(*scan_results)
    by_digest = reduce(DataFrame.unionByName, leak_dfs).groupBy("digest")
    prior_leaks_df = by_digest.agg(F.collect_list("leak").alias("earlier"))
    return join_lookup(
        scanned_df, prior_leaks_df, "digest", sum(leak_counts)
    ).selectExpr("carried", "concat(leaks, coalesce(earlier, array())) AS leaks")


def _count_shingle_frequencies(
    items_df: DataFrame, num_items: int, width: int
) -> ShingleFrequencies:
    """Compute the document frequency of each shingle that occurs in more than one item."""

    def distinct_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            sorted_unique(bag).view(np.int64)
            for bag in _shingles(_tokenize_normalized(texts), width)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    shingle = F.explode(map_text(F.col("text"), distinct_shingles, "array<bigint>"))
    counts_df = items_df.select(shingle.alias("shingle")).groupBy("shingle").count()
    shared_counts = counts_df.filter(F.col("count") > 1).toArrow()
    shingles = shared_counts["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return ShingleFrequencies(
        num_items, shingles[order], shared_counts["count"].to_numpy()[order]
    )


class HammingIndex:
    """Multi-index hash tables for finding 64-bit fingerprints within Hamming distance `radius`."""

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(64 * block // blocks for block in range(blocks + 1)):
            values = np.arange(1 << high - low, dtype=np.uint64)
            keys = fingerprints >> low & values[-1]
            flip_masks = values[np.bitwise_count(values) <= radius // blocks]
            order = np.argsort(keys)
            self._tables.append((low, values[-1], flip_masks, keys[order], order))

    def near(self, queries: np.ndarray) -> list[tuple[int, int]]:
        """Return the sorted (query index, stored fingerprint index) pairs within the radius."""
        pairs = set()
        for low, mask, flip_masks, keys, order in self._tables:
            probe_idx, key_idx = find_sorted_matches(
                keys, np.bitwise_xor.outer(queries >> low & mask, flip_masks).ravel()
            )
            query_idx = probe_idx // len(flip_masks)
            stored_idx = order[key_idx]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[stored_idx])
                <= self._radius
            )
            pairs.update(
                zip(
                    query_idx[within_radius].tolist(),
                    stored_idx[within_radius].tolist(),
                )
            )
        return sorted(pairs)


class BenchmarkIndex:
    """Index over a bounded block of benchmark items, with one `HammingIndex` per item word count.

    If the block is only part of the benchmark, pass the `frequencies` of the full benchmark.
    """

    def __init__(
        self,
        items: pa.Table,
        config: MatchConfig,
        frequencies: ShingleFrequencies | None = None,
    ) -> None:
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        tokens = _tokenize_normalized(items["text"].combine_chunks())
        self._shingles = _shingles(tokens, config.width)
        sizes = tokens.counts()
        shingle_sets = [sorted_unique(shingles) for shingles in self._shingles]
        all_shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets])
        vocab, inverse, doc_freqs = np.unique(
            all_shingles, return_inverse=True, return_counts=True
        )
        frequencies = frequencies or ShingleFrequencies(
            len(self._ids), vocab[doc_freqs > 1], doc_freqs[doc_freqs > 1]
        )
        self._items = frequencies.items
        self._shared = frequencies.shingles
        self._weights = self._weight(frequencies.holders)
        self._maybe_known = np.zeros(
            1 << (8 * len(all_shingles)).bit_length() + 1, bool
        )
        self._maybe_known[vocab & len(self._maybe_known) - 1] = True
        # Inverted index from each shingle to the sizes of the items that contain it.
        postings = sorted_unique(
            inverse << 32
            | np.repeat(sizes, [len(shingle_set) for shingle_set in shingle_sets])
        )
        self._used_shingles = vocab[postings >> 32]
        self._used_sizes = postings & 2**32 - 1

        self._by_size = {}
        for size in sorted_unique(sizes[sizes > 0]).tolist():
            item_indices = np.flatnonzero(sizes == size)
            windows = np.stack([self._shingles[item_idx] for item_idx in item_indices])
            index = HammingIndex(self._simhash(windows), config.radius, config.blocks)
            self._by_size[size] = (
                item_indices,
                index,
                self._weigh(windows).sum(axis=1).min(),
            )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each text."""
        tokens = _tokenize_normalized(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for size, starts, windows in self._windows(tokens):
            item_indices, index, _ = self._by_size[size]
            rows = np.searchsorted(tokens.offsets, starts, "right") - 1
            n_words = windows.shape[1] + self._width(size) - 1
            for window_idx, stored_idx in index.near(self._simhash(windows)):
                row = rows[window_idx]
                item_idx = item_indices[stored_idx]
                similarity = self._similarity(
                    windows[window_idx], self._shingles[item_idx]
                )
                best_similarity = (
                    best_matches[row][item_idx][-1]
                    if item_idx in best_matches[row]
                    else 0
                )
                if (
                    similarity >= self._matching.threshold
                    and similarity > best_similarity
                ):
                    first_word = int(starts[window_idx] - tokens.offsets[row])
                    best_matches[row][item_idx] = (
                        self._ids[item_idx],
                        first_word,
                        n_words,
                        similarity,
                    )
        return pa.array(
            [list(matches.values()) for matches in best_matches],
            pa.list_(_LEAK_ARROW_TYPE),
        )

    def _windows(self, tokens: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of candidate windows as (item size, start offsets, shingles).

        A candidate has enough weight in benchmark shingles to reach the threshold. It has the same
        word count as the item, or covers the entire text if the text is shorter.
        """
        hashes = tokens.hashes()
        for width in {self._width(size) for size in self._by_size}:
            shingles = rolling_hashes(hashes, width)
            candidates = np.flatnonzero(
                self._maybe_known[shingles & len(self._maybe_known) - 1]
            )
            candidate_idx, posting_idx = find_sorted_matches(
                self._used_shingles, shingles[candidates]
            )
            for size in sorted_unique(self._used_sizes[posting_idx]).tolist():
                hits = candidates[candidate_idx[self._used_sizes[posting_idx] == size]]
                span = size - width + 1
                new_window_counts = np.minimum(np.diff(hits, prepend=-1), span)
                starts = expand_ranges(hits - new_window_counts + 1, new_window_counts)
                rows = np.searchsorted(tokens.offsets, starts, "right") - 1
                spans = np.minimum(span, tokens.offsets[rows + 1] - starts - width + 1)
                prefix_sums = np.append(0, np.cumsum(self._weigh(shingles[hits])))
                hit_weights = np.diff(
                    prefix_sums[np.searchsorted(hits, [starts, starts + spans])], axis=0
                )[0]
                can_match = (
                    hit_weights / self._by_size[size][2] >= self._matching.threshold
                )
                keep_mask = can_match & (
                    (spans == span) | (starts == tokens.offsets[rows])
                )
                starts = starts[keep_mask]
                spans = spans[keep_mask]
                batch_size = 1 + _SHINGLE_BATCH_SIZE // max(span, 64)
                for length in sorted_unique(spans).tolist():
                    group_starts = starts[spans == length]
                    for batch_starts in np.split(
                        group_starts, range(batch_size, len(group_starts), batch_size)
                    ):
                        yield size, batch_starts, shingles[
                            np.add.outer(batch_starts, np.arange(length))
                        ]

    def _width(self, size: int) -> int:
        return max(1, min(self._matching.width, size))

    def _weight(self, doc_freqs: np.ndarray | int) -> np.ndarray:
        """Compute IDF weights, scaled to integers so that sums are exact."""
        return np.ceil(16 * np.log1p(self._items / doc_freqs)).astype(np.int64)

    def _weigh(self, shingles: np.ndarray) -> np.ndarray:
        """Look up each shingle's IDF weight. Unseen shingles get a document frequency of 1."""
        if not len(self._shared):
            return np.full(shingles.shape, self._weight(1))
        indices = np.searchsorted(self._shared, shingles).clip(
            max=len(self._shared) - 1
        )
        return np.where(
            self._shared[indices] == shingles, self._weights[indices], self._weight(1)
        )

    def _simhash(self, windows: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each row of shingles by weighted majority vote on each bit."""
        weights = self._weigh(windows)
        hash_bytes = np.ascontiguousarray(windows)[..., None].view(np.uint8)
        votes = [
            np.einsum(
                "ws,wsb->wb",
                weights,
                np.unpackbits(hash_bytes[..., byte_idx, None], axis=-1),
            )
            for byte_idx in range(8)
        ]
        majority = 2 * np.hstack(votes) > weights.sum(axis=1, keepdims=True)
        return np.packbits(majority).view(np.uint64)

    def _similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        """Compute the weighted Jaccard similarity of two bags of shingles."""
        shingles, inverse = np.unique(
            np.concatenate([window, item]), return_inverse=True
        )
        bags = inverse[: len(window)], inverse[len(window) :]
        counts = [np.bincount(bag, minlength=len(shingles)) for bag in bags]
        weights = self._weigh(shingles)
        return float(np.minimum(*counts) @ weights / (np.maximum(*counts) @ weights))


def _shingles(items: Words, width: int) -> list[np.ndarray]:
    """Return each item's shingle hashes in order. Items under `width` words form one shingle."""
    hashes = items.hashes()
    return [
        rolling_hashes(hashes[start:end], max(1, min(width, end - start)))
        for start, end in pairwise(items.offsets.tolist())
    ]


def _tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into case-folded tokens of letters and digits in any script."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    casefolded = pa.array(
        [text.casefold() for text in cleaned.to_pylist()], pa.large_string()
    )
    return split_words(casefolded, ALPHANUMERIC_TRANSLATION)
