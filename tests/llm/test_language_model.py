"""Test the table count sampler against enumeration and the language model against a reference."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.llm.language_model import SamplerConfig, score_texts
from feedgauge.llm.seating import MAX_EXACT_CUSTOMERS, sample_table_counts, log_stirling
from tests.compare import to_sorted_dicts, to_sorted_tuples
from tests.llm.corpora import VOCABULARY, words_of

FAST_SAMPLER = SamplerConfig(burn_in=0, samples=1, concentration=2.0, discount=0.6)


def tokenize(text):
    return [*words_of(text), None]


def enumerate_seating_arrangements(num_customers):
    """Return the table sizes of every Chinese restaurant process seating of `num_customers`."""
    if not num_customers:
        return [[]]
    return [
        [*sizes[:table], sum(sizes[table : table + 1]) + 1, *sizes[table + 1 :]]
        for sizes in enumerate_seating_arrangements(num_customers - 1)
        for table in range(len(sizes) + 1)
    ]


def test_sampled_table_counts_match_enumerated_distribution():
    discount = 0.7
    new_table_weight = 1.3
    expected = np.zeros(7)
    for sizes in enumerate_seating_arrangements(6):
        existing_table_weight = math.prod(
            seated - discount for size in sizes for seated in range(1, size)
        )
        expected[len(sizes)] += new_table_weight ** len(sizes) * existing_table_weight
    log_weights = np.full(50_000, math.log(new_table_weight))
    rng = np.random.default_rng(6)
    samples = sample_table_counts(np.full(50_000, 6), log_weights, discount, rng)
    assert np.bincount(samples) / 50_000 == pytest.approx(
        expected / expected.sum(), abs=0.01
    )


@pytest.mark.parametrize("discount", [0.2, 0.85])
@pytest.mark.parametrize("opening", [3, 100, 5000])
def test_large_customer_counts_approximate_exact_distribution(discount, opening):
    num_customers = 2 * MAX_EXACT_CUSTOMERS
    table_counts = np.arange(num_customers + 1)
    log_scores = log_stirling(num_customers, discount)[
        num_customers
    ] + table_counts * math.log(opening)
    exact_pmf = np.exp(log_scores - np.logaddexp.reduce(log_scores))
    mean = exact_pmf @ table_counts
    std = math.sqrt(exact_pmf @ (table_counts - mean) ** 2)
    log_weights = np.full(20_000, math.log(opening))
    rng = np.random.default_rng(7)
    samples = sample_table_counts(
        np.full(20_000, num_customers), log_weights, discount, rng
    )
    assert samples.mean() == pytest.approx(mean, abs=0.2 * std)
    assert samples.std() == pytest.approx(std, rel=0.1)


def test_scores_match_closed_form_when_seating_is_deterministic(corpus):
    # No word repeats in the training text, so every table has exactly one customer.
    texts = ["a b c d", "a b", "d c unknown a", ""]
    train_tokens = tokenize(texts[0])
    next_token = dict(pairwise([None, *train_tokens]))

    def bigram_probability(context, word):
        unigram_prob = ((word in train_tokens) * 0.4 + (2 + 0.6 * 5) / 6) / (2 + 5)
        if context not in next_token:
            return unigram_prob
        return ((next_token[context] == word) * 0.4 + (2 + 0.6) * unigram_prob) / (
            2 + 1
        )

    expected = [
        sum(
            math.log10(bigram_probability(*bigram))
            for bigram in pairwise([None, *tokenize(text)])
        )
        for text in texts
    ]
    scored = to_sorted_dicts(
        score_texts(corpus(texts), F.col("doc_id") > 0, FAST_SAMPLER, block_tokens=3)
    )
    assert [row["score"] for row in scored] == pytest.approx(expected, abs=1e-5)


def test_model_learns_word_order_across_blocks(corpus):
    rng, words = random.Random(8), VOCABULARY[:200]
    transitions = {word: [words[0], *rng.sample(words[1:], 3)] for word in words}

    def generate_random_walk():
        text = [words[0]]
        while len(text) < 100:
            text.append(rng.choice(transitions[text[-1]]))
        return text

    texts = [generate_random_walk() for _ in range(500)]
    texts += [rng.sample(text, len(text)) for text in texts[450:]]
    docs = corpus([" ".join(text) for text in texts])
    sampler = SamplerConfig(burn_in=1, samples=2, concentration=1.0)
    scored = to_sorted_dicts(
        score_texts(docs, F.col("doc_id") >= 450, sampler, block_tokens=5000)
    )
    held_out, shuffled = scored[450:500], scored[500:]
    # Each word has four equally likely successors, so perplexity has a lower bound of 4.
    assert 4 < np.mean([row["perplexity"] for row in held_out]) < 5
    assert all(row["score"] > row["base_score"] for row in held_out)
    assert all(row["score"] < row["base_score"] for row in shuffled)


def test_token_counts_and_base_scores_for_edge_case_rows(odd):
    rows = to_sorted_tuples(odd, "doc_id", "text")
    held_out = (2, 8, 2**63 - 1)
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in held_out
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + (len(counts) + 1) / 2
    expected = [
        (
            doc_id,
            doc_id in held_out,
            len(tokens),
            sum(token in counts for token in tokens),
        )
        + (
            counts.total(),
            round(
                sum(math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens), 3
            ),
        )
        for doc_id, text in rows
        for tokens in [tokenize(text)]
    ]
    scored = to_sorted_tuples(
        score_texts(
            odd, F.col("doc_id").isin(*held_out), FAST_SAMPLER, block_tokens=20_000
        )
    )
    assert Counter((*row[:5], round(row[5], 3)) for row in scored) == Counter(expected)
    assert all(-math.inf < score < 0 for *_, score, _ in scored)


def test_handles_empty_training_set_and_empty_input(corpus):
    untrained_scores = score_texts(corpus(["a b"]), F.lit(True), FAST_SAMPLER)
    assert to_sorted_tuples(untrained_scores) == [(0, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_texts(corpus([]), F.lit(False), FAST_SAMPLER).count() == 0
