"""Test that the Bloom filter has no false negatives at any size."""

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm.sieve import BLOOM_FILTER_BYTES, BloomFilter


@pytest.mark.parametrize(
    ("most_bytes", "passing"), [(BLOOM_FILTER_BYTES, 0.002), (4096, 0.1), (8, 1)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(spark, most_bytes, passing):
    values = np.random.default_rng(24).integers(-(2**63), 2**63, 103_000)
    keys = np.append(values[:3000], [-(2**63), -1, 0, 63, 2**63 - 1])
    absent_keys = values[3000:]
    bloom_filter = BloomFilter(
        spark.createDataFrame(pa.table({"key": keys})), len(keys), most_bytes
    )
    assert np.array_equal(bloom_filter.sift(keys), keys)
    assert len(bloom_filter.sift(absent_keys)) <= passing * len(absent_keys)


def test_empty_filter_rejects_all_keys(spark):
    assert not len(
        BloomFilter(spark.range(0).toDF("key"), 0).sift(np.arange(-100, 100))
    )
