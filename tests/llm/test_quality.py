"""Test the positive-unlabeled quality classifier on injected, unlabeled low-quality documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    non_negative_risk_gradients,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpora import corrupt_text, generate_text


def test_non_negative_risk_gradients_match_finite_differences():
    def negative_class_risk(margins):
        return (
            np.logaddexp(0, margins[2:]).mean()
            - 0.6 * np.logaddexp(0, margins[:2]).mean()
        )

    def risk(margins):
        return 0.6 * np.logaddexp(0, -margins[:2]).mean() + negative_class_risk(margins)

    def numerical_gradient(func, margins):
        return [
            (func(margins + step) - func(margins)) / 1e-6 for step in 1e-6 * np.eye(4)
        ]

    def analytic_gradient(margins):
        return (
            np.concatenate(non_negative_risk_gradients(0.6)(margins[:2], margins[2:]))
            / 2
        )

    typical = np.array([1.0, -1, 2, 0])
    overfitted = np.array([5.0, 6, -3, 1])
    assert analytic_gradient(typical) == pytest.approx(
        numerical_gradient(risk, typical), abs=1e-5
    )
    assert -analytic_gradient(overfitted) == pytest.approx(
        numerical_gradient(negative_class_risk, overfitted), abs=1e-5
    )


@pytest.mark.parametrize("prior", [0.4, 0.85])
def test_estimates_prior_and_drops_low_quality_using_only_positive_labels(
    corpus, tables, prior
):
    rng = random.Random(22)
    labels = np.array([rng.random() < prior for _ in range(3000)])
    texts = [generate_text(rng, rng.randint(20, 150)) for _ in labels]
    docs = corpus(
        [
            text if is_clean else corrupt_text(rng, text)
            for text, is_clean in zip(texts, labels)
        ]
    )
    trusted_df = tables.frame("doc_id bigint", [(n,) for n in range(1500) if labels[n]])

    model = fit_quality_model(docs, trusted_df, sample_rows=2000)
    assert model.prior == pytest.approx(labels.mean(), abs=0.05)
    retained_ids = {
        doc_id
        for (doc_id,) in to_sorted_tuples(drop_low_quality(docs, model), "doc_id")
    }
    assert np.mean([(n in retained_ids) == labels[n] for n in range(1500, 3000)]) > 0.97


def test_handles_edge_case_rows(odd, tables):
    model = fit_quality_model(
        odd, tables.frame("doc_id bigint", [(1,), (1,), (3,), (None,)])
    )
    scores = to_sorted_tuples(
        odd.select("text", model.score(F.col("text")).alias("score"))
    )
    assert all(
        0 < score < 1 if (text or "").strip() else score == 0 for text, score in scores
    )
    filtered_df = drop_low_quality(odd, model)
    assert (
        filtered_df.dtypes == odd.dtypes
        and filtered_df.filter("doc_id = 1").count() == 2
    )


def test_drops_only_blank_documents_without_positive_labels(corpus):
    empty_df = corpus([])
    model = fit_quality_model(empty_df, empty_df)
    assert to_sorted_tuples(
        drop_low_quality(corpus(["a", " ", None]), model), "text"
    ) == [("a",)]
    assert drop_low_quality(empty_df, model).count() == 0
