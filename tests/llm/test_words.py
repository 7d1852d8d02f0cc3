"""Test tokenization and the other helpers shared by all operators."""

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.llm.arrays import sort_with_indices
from feedgauge.llm.parcels import Inbox, BlockMessage, to_arrow_table
from feedgauge.llm.groups import with_salt_counts
from feedgauge.llm.steps import collect_in_blocks, spilled
from feedgauge.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    LOWERCASE_TRANSLATION,
    SLICE_BYTES,
    slice_batches,
    split_words,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpora import words_of

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x00\x1c\x85\xa0aZÄ_.9🙂"), min_size=1
)


def tokenize_to_lists(texts, translation):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], translation)
    flat_tokens = words.vocabulary.take(words.codes).to_pylist()
    return [flat_tokens[start:end] for start, end in pairwise(words.offsets)]


@given(TEXTS)
def test_tokenization_matches_reference_regex(texts):
    assert tokenize_to_lists(texts, LOWERCASE_TRANSLATION) == [
        words_of(text) for text in texts
    ]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    assert tokenize_to_lists(texts, ALPHANUMERIC_TRANSLATION) == [
        re.findall(pattern, " ".join(words_of(t))) for t in texts
    ]


def test_batch_slices_are_bounded_and_preserve_rows():
    texts = ["a" * 2**20] * 9 + ["b" * 3 * SLICE_BYTES, None, ""]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})])
    ]
    assert sum(slices, []) == texts and max(map(len, slices)) <= 4


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_block_messages_round_trip_int64_values(values):
    columns = np.array([values, values[::-1]], np.int64)
    assert np.array_equal(
        Inbox(to_arrow_table(0, [BlockMessage("any", 1, columns)])).read("any", 2),
        columns,
    )


@given(st.lists(st.integers(0, 9) | st.integers(2**58, 2**63 - 1)))
def test_sorting_is_stable_with_and_without_spare_bits(values):
    sorted_values, indices = sort_with_indices(np.array(values, np.int64))
    assert list(zip(sorted_values, indices)) == sorted(zip(values, range(len(values))))


def test_only_skewed_keys_are_salted(spark):
    df = spark.range(130).selectExpr("if(id < 100, -1, id) AS key")
    salted_df, num_skewed_keys = with_salt_counts(df, "key", F.lit(1), 30)
    assert num_skewed_keys == 1 and to_sorted_tuples(
        salted_df.groupBy("parts").count()
    ) == [(1, 30), (4, 100)]


def test_collect_in_blocks_returns_each_row_once(spark):
    blocks = [
        block["id"].to_pylist()
        for block in collect_in_blocks(spark.range(300), F.lit(1), 100)
    ]
    assert len(blocks) == 3 and sorted(sum(blocks, [])) == list(range(300))


def test_spill_files_are_deleted_on_context_exit(spark):
    with spilled(spark.range(5)) as df:
        files = [Path(name.removeprefix("file:")) for name in df.inputFiles()]
        assert df.count() == 5 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
