"""Shingling, min-max hash signatures (Ji et al., 2013), and exact Jaccard verification."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from feedgauge.llm.arrays import (
    combine_hashes,
    expand_ranges,
    sorted_unique,
    rolling_hashes,
)
from feedgauge.llm.words import LOWERCASE_TRANSLATION, split_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicates.

    Two texts are near-duplicates if the Jaccard similarity of their `width`-word shingle sets is at
    least `threshold`. The probability that such a pair shares no band is at most `miss_rate`, and
    much lower above the threshold. Each band holds the min and max of `band_permutations` hashes.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    band_permutations: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold < 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "width must be positive, threshold and miss_rate between 0 and 1"
            )

    def bands(self) -> int:
        """Return the number of bands that meets `miss_rate`, even for the smallest unequal sets.

        A permutation's min and max are two draws without replacement from the union. They both
        collide slightly less often than two independent minima, and so have lower variance.
        """
        union_size = max(2, 1 / (1 - self.threshold))
        collision_prob = (
            self.threshold
            * max(self.threshold * union_size - 1, self.threshold / 2)
            / (union_size - 1)
        )
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-(collision_prob**self.band_permutations))
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit fingerprints.

        A text with fewer than `width` words has one shingle, and a text with no words has none.
        """
        words = split_words(texts, LOWERCASE_TRANSLATION)
        hashes = words.hashes()
        shingles = rolling_hashes(hashes, self.width)
        return [
            (
                sorted_unique(shingles[start : end - self.width + 1])
                if end - start >= self.width
                else rolling_hashes(hashes[start:end], max(1, end - start))
            )
            for start, end in pairwise(words.offsets.tolist())
        ]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the min and max hash of each set under each permutation, or zeros for empty sets.

        The axes are (permutation, min/max, set). One multiplication yields both the min and max.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[non_empty]
        values = np.concatenate(sets).astype(np.uint32)
        n_permutations = self.bands() * self.band_permutations
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=n_permutations, dtype=np.uint32
        )
        signatures = np.zeros((n_permutations, 2, len(sets)), np.uint32)
        permuted = np.empty_like(values)
        for signature, multiplier in zip(signatures, multipliers | 1):
            np.multiply(values, multiplier, out=permuted)
            signature[0, non_empty] = np.minimum.reduceat(permuted, starts)
            signature[1, non_empty] = np.maximum.reduceat(permuted, starts)
        return signatures

    def band_keys(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket keys, with one row per set and one hash per signature band."""
        banded = (
            self.signatures(sets)
            .reshape(self.bands(), -1, len(sets))
            .transpose(1, 2, 0)
        )
        band_ids = np.broadcast_to(
            np.arange(self.bands(), dtype=np.uint64), banded.shape[1:]
        )
        return combine_hashes([band_ids, *banded]).view(np.int64)

    def spanning_links(
        self, component_ids: np.ndarray, sets: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Yield a minimal set of (larger, smaller) component edges connecting all near-duplicates.

        Similarity is computed exactly. Members of the largest component are skipped as queries,
        because every edge leaving that component is found from its other endpoint.
        """
        threshold = Fraction(str(self.threshold)).limit_denominator(10**6)
        sizes = np.array([len(shingles) for shingles in sets])
        diff_index = _SymmetricDifferenceIndex(sets, sizes)
        unique_ids, component_sizes = np.unique(component_ids, return_counts=True)
        for query_idx in np.flatnonzero(
            component_ids != unique_ids[component_sizes.argmax()]
        ):
            in_other_component = component_ids != component_ids[query_idx]
            if not in_other_component.any():
                return
            size_sums = sizes + sizes[query_idx]
            diff_sizes = diff_index.to(query_idx)
            is_similar = threshold.denominator * (
                size_sums - diff_sizes
            ) >= threshold.numerator * (size_sums + diff_sizes)
            if (is_similar & in_other_component).any():
                min_id, *other_ids = sorted_unique(component_ids[is_similar]).tolist()
                yield from ((other_id, min_id) for other_id in other_ids)
                component_ids = np.where(
                    np.isin(component_ids, other_ids), min_id, component_ids
                )


class _SymmetricDifferenceIndex:
    """Inverted index for computing symmetric difference sizes among similar sets.

    Each set is indexed by its differences from the majority: the common shingles it lacks and the
    uncommon shingles it contains. Near-duplicates differ little, so the posting lists stay short.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        set_ids = np.repeat(np.arange(len(sets)), sizes)
        shingles = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
        is_common = 2 * np.bincount(shingles) > len(sets)
        is_common_entry = is_common[shingles]
        is_missing = np.ones((len(sets), is_common.sum()), bool)
        is_missing[
            set_ids[is_common_entry],
            (np.cumsum(is_common) - 1)[shingles[is_common_entry]],
        ] = False
        missing_set_ids, missing_shingle_idx = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~is_common_entry], missing_set_ids])
        shingles = np.concatenate(
            [shingles[~is_common_entry], np.flatnonzero(is_common)[missing_shingle_idx]]
        )

        self._deviations = np.bincount(set_ids, minlength=len(sets))
        self._ends = np.cumsum(self._deviations)
        self._by_owner = shingles[np.argsort(set_ids, kind="stable")]
        self._lengths = np.bincount(shingles)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._postings = set_ids[np.argsort(shingles)]

    def to(self, set_id: int) -> np.ndarray:
        """Return the size of the symmetric difference between set `set_id` and every set."""
        deviations = self._by_owner[
            self._ends[set_id] - self._deviations[set_id] : self._ends[set_id]
        ]
        matching_set_ids = self._postings[
            expand_ranges(self._starts[deviations], self._lengths[deviations])
        ]
        return (
            self._deviations
            + len(deviations)
            - 2 * np.bincount(matching_set_ids, minlength=len(self._ends))
        )
