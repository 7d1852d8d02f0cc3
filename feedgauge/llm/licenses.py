"""License notice detection using a positional inverted index of the rarest template words.

The first pass computes the document frequency of each template word. Only the words with the
highest inverse document frequency (IDF) are indexed, each with its template and position. In the
second pass, each occurrence of an indexed word implies a candidate start position for a template.
Where all of a template's indexed words agree on the start, its key phrases and coverage are checked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.arrays import find_sorted_matches, sorted_unique
from feedgauge.llm.license_templates import TEMPLATES, LicenseTemplate
from feedgauge.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    Words,
    map_text,
    slice_batches,
    split_words,
)

MIN_COVERAGE = 0.7
ALIGNMENT_SLACK = 4
"""Maximum shift, in words, allowed for part of a notice due to insertions or deletions."""

_INDEXED_WORDS_PER_PHRASE = 2
_MATCH_FIELDS = {
    "first_word": pa.int64(),
    "template": pa.int32(),
    "label": pa.string(),
    "score": pa.float64(),
}
_SCAN_SCHEMA = (
    "n_words bigint,"
    " matches array<struct<first_word: bigint, template: int, label: string, score: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the license `matches`, in text order, for each row of `docs`.

    Texts are split on ASCII punctuation, control characters and spaces, and A-Z is lowercased.
    Each match has `first_word` (the zero-based position of its first key phrase), the `template`
    index, the `label`, and a `score`: the fraction of the template's IDF weight that matched, which
    is at least `min_coverage`. All occurrences are reported, including overlapping ones.

    Null and empty texts have no words or matches. Rows are processed independently without a
    shuffle, so IDs may be null or duplicated. Other columns are ignored; empty input returns no rows.
    """
    template_texts = pa.array([template.wording for template in templates], pa.string())
    vocabulary = split_words(template_texts, ALPHANUMERIC_TRANSLATION).vocabulary
    index = _TemplateIndex(
        templates, vocabulary, _compute_idf(docs, vocabulary), min_coverage
    )
    scan_col = map_text(F.col("text"), index.scan, _SCAN_SCHEMA)
    return docs.select("doc_id", scan_col.alias("scan")).select("doc_id", "scan.*")


def _encode_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the tokenized texts and each word's vocabulary index, or -1 if out of vocabulary."""
    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    return (
        words,
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.codes],
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word over all documents."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for batch in slice_batches(batches):
            words, terms = _encode_terms(batch["text"], vocabulary)
            doc_terms = sorted_unique(
                (words.rows() * len(doc_freqs) + terms)[terms >= 0]
            ) % len(doc_freqs)
            doc_freqs += np.bincount(doc_terms, minlength=len(doc_freqs))
            doc_freqs[vocab_size] += batch.num_rows
        yield pa.record_batch(
            {"term": np.arange(vocab_size + 1), "holders": doc_freqs}
        ).filter(doc_freqs > 0)

    partial_counts_df = docs.select("text").mapInArrow(
        count_doc_freqs, "term bigint, holders bigint"
    )
    counts_by_term = dict(partial_counts_df.groupBy("term").sum("holders").collect())
    doc_freqs = np.array([counts_by_term.get(term, 0) for term in range(vocab_size)])
    return 1 + np.log((1 + counts_by_term.get(vocab_size, 0)) / (1 + doc_freqs))


class _EncodedTemplate:
    """A template encoded as vocabulary indices, with its key phrase spans and rarest words."""

    def __init__(
        self, template: LicenseTemplate, vocabulary: pa.Array, idf: np.ndarray
    ) -> None:
        words, self.terms = _encode_terms(
            pa.array(re.split(r"[][]", template.wording)), vocabulary
        )
        self.label, self.weights = template.label, idf[self.terms]
        self.phrases = list(pairwise(words.offsets.tolist()))[1::2]
        if not self.phrases or any(start == end for start, end in self.phrases):
            raise ValueError(
                f"{template.label}: a template needs key phrases with words"
            )
        # A match must contain every key phrase, so indexing only their words loses no matches.
        self.indexed = [
            start + int(offset)
            for start, end in self.phrases
            for offset in np.argsort(-self.weights[start:end], kind="stable")[
                :_INDEXED_WORDS_PER_PHRASE
            ]
        ]

    def origins(self, candidate_starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts that all indexed words agree on. Candidates must be sorted per word."""
        starts = candidate_starts[offsets == self.indexed[0]]
        for offset in self.indexed[1:]:
            other_starts = candidate_starts[offsets == offset]
            bounds = np.searchsorted(
                other_starts, [starts - ALIGNMENT_SLACK, starts + ALIGNMENT_SLACK + 1]
            )
            starts = starts[bounds[0] < bounds[1]]
        return starts

    def score(self, doc_terms: np.ndarray, origin: int) -> float:
        """Return the IDF-weighted coverage near `origin`, or 0 if a key phrase is missing."""
        positions = origin + np.add.outer(
            np.arange(-ALIGNMENT_SLACK, ALIGNMENT_SLACK + 1), np.arange(len(self.terms))
        )
        in_bounds = (positions >= 0) & (positions < len(doc_terms))
        is_match = in_bounds & (doc_terms.take(positions, mode="clip") == self.terms)
        phrase_matches = [
            is_match[:, start:end].all(axis=1) for start, end in self.phrases
        ]
        if not phrase_matches[0][ALIGNMENT_SLACK] or not all(
            by_shift.any() for by_shift in phrase_matches
        ):
            return 0.0
        return float(self.weights[is_match.any(axis=0)].sum() / self.weights.sum())


class _TemplateIndex:
    """Inverted index of (word, template, position) postings for each key phrase's rarest words."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_coverage: float,
    ) -> None:
        self._vocabulary = vocabulary
        self._coverage = min_coverage
        self._wordings = [
            _EncodedTemplate(template, vocabulary, idf) for template in templates
        ]
        postings = sorted(
            (template.terms[offset], template_id, offset)
            for template_id, template in enumerate(self._wordings)
            for offset in template.indexed
        )
        self._words, self._templates, self._offsets = (
            np.array(postings, int).reshape(-1, 3).T
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `n_words` and `matches` for each text."""
        words, terms = _encode_terms(texts, self._vocabulary)
        hit_positions = np.flatnonzero(np.isin(terms, self._words))
        hit_idx, posting_idx = find_sorted_matches(self._words, terms[hit_positions])
        template_ids = self._templates[posting_idx]
        offsets = self._offsets[posting_idx]
        candidate_starts = hit_positions[hit_idx] - offsets

        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for template_id in sorted_unique(template_ids).tolist():
            template = self._wordings[template_id]
            mask = template_ids == template_id
            for origin in template.origins(candidate_starts[mask], offsets[mask]):
                row = (
                    np.searchsorted(
                        words.offsets, origin + template.indexed[0], "right"
                    )
                    - 1
                )
                start, end = words.offsets[row : row + 2]
                score = template.score(terms[start:end], origin - start)
                if score and score >= self._coverage:
                    first_word = int(origin - start + template.phrases[0][0])
                    matches[row].append(
                        (first_word, template_id, template.label, score)
                    )
        matches_array = pa.array(
            map(sorted, matches), pa.list_(pa.struct(_MATCH_FIELDS))
        )
        return pa.StructArray.from_arrays(
            [words.counts(), matches_array], ["n_words", "matches"]
        )
