"""Word tokenization of text batches inside a task, one size-bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.llm.arrays import run_starts

SLICE_BYTES = 4 << 20
_ROW_BYTES = 256

# Byte translation tables applied before splitting on ASCII whitespace. `ALPHANUMERIC_TRANSLATION`
# lowercases and also maps every non-alphanumeric ASCII character to a space.
IDENTITY_TRANSLATION = bytes(range(256))
LOWERCASE_TRANSLATION = IDENTITY_TRANSLATION.lower()
ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWERCASE_TRANSLATION
)


class Words(NamedTuple):
    """The words of a batch of texts, dictionary-encoded as `codes` into a per-batch `vocabulary`.

    The words of text i are `codes[offsets[i]:offsets[i + 1]]`.
    """

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return, for each word, the index of the text that contains it."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array, translation: bytes = IDENTITY_TRANSLATION) -> Words:
    """Apply the byte translation and split on ASCII whitespace. Null texts have no words."""
    words, offsets = _split_on_whitespace(texts, translation)
    encoded = words.dictionary_encode()
    return Words(encoded.indices.to_numpy(), offsets, encoded.dictionary)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return map_text(
        text,
        lambda texts: pa.array(
            np.diff(_split_on_whitespace(texts, IDENTITY_TRANSLATION)[1])
        ),
        "bigint",
    )


def null_to_empty(column: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        starts = run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_text(
    text: Column, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply a vectorized function to a text column as an Arrow UDF, treating null as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts.fill_null("")})])
        return pa.concat_arrays([function(batch["text"]) for batch in slices])

    apply.__name__ = getattr(function, "__name__", apply.__name__)
    return F.arrow_udf(apply, result_type)(text)


def _split_on_whitespace(
    texts: pa.Array, translation: bytes
) -> tuple[pa.Array, np.ndarray]:
    # Concatenating copies a slice out of its parent batch, so only its own bytes are translated.
    copied = pa.concat_arrays([texts.fill_null("")]).cast(pa.large_string())
    _, text_offsets, data = copied.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(translation))
    tokens = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(copied), text_offsets, data)
    )
    words = tokens.flatten()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty token.
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )
