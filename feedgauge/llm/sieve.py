"""A size-bounded Bloom filter that lets tasks skip most hashes that are not in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_BYTES = 32 << 20
_BYTES_PER_KEY = 128


class BloomFilter:
    """Bloom filter over `count` uniform 64-bit `key` values, with about 0.1% false positives.

    Spark sets the bits, so only the bitmap of at most `max_bytes` is collected. The false positive
    rate rises if there are too many keys for that size. Confirm matches with a join on the keys.
    """

    def __init__(
        self, keys: DataFrame, count: int, max_bytes: int = BLOOM_FILTER_BYTES
    ) -> None:
        max_words = max(1, min(max_bytes, 2 * _BYTES_PER_KEY * count) // 8)
        self._words = np.zeros(1 << max_words.bit_length() - 1, np.int64)
        nonzero_words = (
            keys.groupBy(F.expr(f"shiftright(key, 6) & {len(self._words) - 1} AS word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(key & 63))) AS bits"))
            .toArrow()
        )
        self._words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def sift(self, keys: np.ndarray) -> np.ndarray:
        """Return the signed `keys` that may be in the table."""
        words = self._words[keys >> 6 & len(self._words) - 1]
        return keys[words >> (keys & 63) & 1 == 1]
