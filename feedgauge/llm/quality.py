"""A text quality classifier trained by positive-unlabelled (PU) learning on trusted documents.

1. An initial model separates trusted documents from the corpus. Nearly all of its top-scoring
   documents are positives, so the ratio of the corpus fraction to the trusted fraction in that
   range estimates the class prior (best bin estimation, Garg et al., 2021).
2. Given the prior, the loss on negatives can be estimated from the two samples alone. The final
   model minimizes that unbiased risk with a non-negativity correction (Kiryo et al., 2017).

Scores depend only on the text, via surface features that suit any whitespace-delimited language.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.arrays import sorted_unique, rolling_hashes
from feedgauge.llm.steps import store_with_metrics
from feedgauge.llm.words import map_text, split_words

SAMPLE_ROWS = 20_000
QUALITY_THRESHOLD = 0.3

# The fraction of a text's words matching each pattern is a feature.
WORD_PATTERNS = {
    "without letters": r"^\PL+$",
    "with a digit": r"[0-9]",
    "with a symbol": r"[#$%&*+<=>@\\^_`{|}~]",
    "in capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "ending a clause": r"\pL[,.:;!?]$",
    "with a run of marks": r"[[:punct:]]{2}",
    "short": r"^\pL{1,3}$",
}
REPEATED_NGRAM_SIZES = (2, 5)
_NUM_RATIO_FEATURES = len(WORD_PATTERNS) + len(REPEATED_NGRAM_SIZES) + 1
NUM_FEATURES = 2 * _NUM_RATIO_FEATURES + 2

_STEPS = 600
_STEP_SIZE = 0.05
_WEIGHT_DECAY = 1e-3
_SCORE_BINS = 1024


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over `text_features`, with the estimated fraction of good documents."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is high quality. Null or blank scores 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = text_features(texts)
            return pa.array(
                _sigmoid(features @ self.weights + self.bias) * features.any(axis=1)
            )

        return map_text(text, score_batch, "double")


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 42
) -> QualityModel:
    """Fit a model with `docs` whose `doc_id` is in `trusted` as positives and all as unlabelled.

    The weights are fitted on at most `sample_rows` trusted and as many unlabelled documents,
    sampled uniformly by hash. The prior is estimated over all documents.

    Null and blank texts are excluded from training, and a null id is never trusted. Duplicate rows
    count each time in `docs` but only once in `trusted`. Other columns are ignored. If no document
    is trusted, as with empty input, the model scores every non-blank text 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.float32()))

    featurized = docs.select(
        "doc_id",
        (F.xxhash64(F.lit(seed), "doc_id", "text") / 2.0**64 + 0.5).alias("draw"),
        map_text(F.col("text"), extract_features, "array<float>").alias("features"),
    )
    labels = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    examples, counts = store_with_metrics(
        featurized.join(labels, "doc_id", "left").selectExpr(
            "draw",
            "features",
            "array_max(features) > 0 AS unlabelled",
            "unlabelled AND trusted IS TRUE AS positive",
        ),
        positive=F.count_if("positive"),
        unlabelled=F.count_if("unlabelled"),
    )
    if not counts["positive"]:
        return QualityModel((0.0,) * NUM_FEATURES, 0.0, 1.0)
    positive, unlabelled = (
        _sample_features(examples.filter(subset), counts[subset], sample_rows)
        for subset in ("positive", "unlabelled")
    )
    prior = _estimate_prior(
        examples, *_fit_with_adam(positive, unlabelled, _naive_risk_gradients)
    )
    weights, bias = _fit_with_adam(
        positive, unlabelled, non_negative_risk_gradients(prior)
    )
    return QualityModel(tuple(weights.tolist()), bias, prior)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the full rows, including duplicates, whose text scores at least `threshold`."""
    return docs.filter(model.score(F.col("text")) >= threshold)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `NUM_FEATURES` features per text, all zero for a text with no words."""
    words = split_words(texts)
    row_indices = words.rows()
    word_counts = words.counts()
    hashes = words.hashes()

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices[: len(values)], values, len(texts)) / np.maximum(
            word_counts, 1
        )

    ratios = [
        mean_per_text(
            (words.codes[1:] == words.codes[:-1])
            & (row_indices[1:] == row_indices[:-1])
        )
    ]
    for pattern in WORD_PATTERNS.values():
        is_match = pc.match_substring_regex(words.vocabulary, pattern)
        ratios.append(
            mean_per_text(is_match.to_numpy(zero_copy_only=False)[words.codes])
        )
    for ngram_size in REPEATED_NGRAM_SIZES:
        ngram_hashes = (rolling_hashes(hashes, ngram_size) >> 20).view(np.int64)
        ngram_rows = row_indices[: len(ngram_hashes)]
        distinct_ngram_rows = (
            sorted_unique(
                (ngram_rows << 44 | ngram_hashes)[
                    ngram_rows == row_indices[ngram_size - 1 :]
                ]
            )
            >> 44
        )
        repeat_counts = np.maximum(word_counts - ngram_size + 1, 0) - np.bincount(
            distinct_ngram_rows, minlength=len(texts)
        )
        ratios.append(repeat_counts / np.maximum(word_counts, 1))
    mean_word_length = mean_per_text(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    columns = [
        *ratios,
        *np.square(ratios),
        np.log1p(word_counts),
        np.log1p(mean_word_length),
    ]
    return np.column_stack(columns).astype(np.float32)


GradientFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Maps the margins of positive and unlabelled examples to per-example risk gradients."""


def non_negative_risk_gradients(prior: float) -> GradientFunction:
    """Return the gradient function of `prior * R_p+ + max(0, R_u- - prior * R_p-)` (logistic loss).

    If the estimated risk on negatives is below zero, the model has overfitted, and the step
    performs gradient ascent on that term alone.
    """

    def compute_gradients(
        positive: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        negative_risk = (
            np.logaddexp(0, unlabelled).mean()
            - prior * np.logaddexp(0, positive).mean()
        )
        if negative_risk < 0:
            return prior * _sigmoid(positive), -_sigmoid(unlabelled)
        return np.full(len(positive), -prior), _sigmoid(unlabelled)

    return compute_gradients


def _naive_risk_gradients(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss gradients, treating every unlabelled example as negative."""
    return -_sigmoid(-positive), _sigmoid(unlabelled)


def _fit_with_adam(
    positive: np.ndarray, unlabelled: np.ndarray, gradient_fn: GradientFunction
) -> tuple[np.ndarray, float]:
    """Run full-batch Adam on standardized features and return weights and bias for raw features."""
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.05
    samples = [
        np.c_[(x - mean) / scale, np.ones(len(x))] for x in (positive, unlabelled)
    ]
    weights, first_moment, second_moment = np.zeros((3, len(mean) + 1))
    for step in range(1, _STEPS + 1):
        margin_grads = gradient_fn(*(x @ weights for x in samples))
        gradient = sum(grad @ x / len(x) for grad, x in zip(margin_grads, samples))
        gradient[:-1] += _WEIGHT_DECAY * weights[:-1]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * direction
    return weights[:-1] / scale, float(weights[-1] - weights[:-1] @ (mean / scale))


def _estimate_prior(examples: DataFrame, weights: np.ndarray, bias: float) -> float:
    """Estimate the class prior by best bin estimation.

    The estimate is the ratio of the corpus fraction to the trusted fraction above a score
    threshold, chosen to minimize the ratio's upper confidence bound.
    """
    margin = sum(
        F.col("features")[index] * weight
        for index, weight in enumerate(weights.tolist())
    )
    bins = (
        examples.groupBy(
            F.floor(_SCORE_BINS * F.tanh((margin + bias) / 2)).alias("bin")
        )
        .agg(F.count_if("positive"), F.count_if("unlabelled"))
        .collect()
    )
    counts_above = np.cumsum(
        [counts for _, *counts in sorted(bins, reverse=True)], axis=0
    )
    error_bound = sum(math.sqrt(math.log(40) / (2 * size)) for size in counts_above[-1])
    positive_frac, unlabelled_frac = (
        counts_above[counts_above[:, 0] > 0] / counts_above[-1]
    ).T
    best_bin = np.argmin((unlabelled_frac + error_bound) / positive_frac)
    return min(1.0, float(unlabelled_frac[best_bin] / positive_frac[best_bin]))


def _sample_features(
    examples: DataFrame, num_examples: int, sample_size: int
) -> np.ndarray:
    """Collect the features of the `sample_size` examples with the lowest `draw`."""
    # Filter first so that each task does not send `sample_size` rows of its own.
    prefiltered = examples.filter(
        F.col("draw") <= (1.1 * sample_size + 100) / num_examples
    )
    if prefiltered.isEmpty():
        # Duplicate rows share a `draw`, so with few distinct rows all may exceed the cutoff.
        prefiltered = examples
    sample = prefiltered.orderBy("draw").limit(sample_size).select("features").toArrow()
    return (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
        .astype(np.float64)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
