"""NumPy helpers for hashing, sorting and index ranges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a uint64 bijection where each input bit affects all output bits."""
    mixed = values + _GOLDEN
    mixed = (mixed ^ (mixed >> 30)) * _FIRST
    mixed = (mixed ^ (mixed >> 27)) * _SECOND
    return mixed ^ (mixed >> 31)


def combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row. Column order matters."""
    combined = np.zeros(columns[0].shape, np.uint64)
    for column in columns:
        combined = combined * _GOLDEN + column
    return mix64(combined)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes. The result is indexed by window start."""
    num_windows = max(0, len(hashes) - width + 1)
    return combine_hashes(
        [hashes[offset : offset + num_windows] for offset in range(width)]
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_sorted_matches(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query indices and key indices of all matches of `queries` in the sorted `keys`."""
    starts = np.searchsorted(keys, queries)
    match_counts = np.searchsorted(keys, queries, "right") - starts
    return np.repeat(np.arange(len(queries)), match_counts), expand_ranges(
        starts, match_counts
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers in ascending order and return them with their original indices.

    When the indices fit into the unused bits, they are packed with the values and sorted directly,
    which is several times faster than `argsort`.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)) >> (63 - index_bits):
        order = np.argsort(values, kind="stable")
        return values[order], order
    packed = values << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them.

    The input is dictionary-encoded first, so only the distinct values need sorting.
    """
    encoded = pa.array(values).dictionary_encode()
    uniques, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, inverse[encoded.indices.to_numpy()]
