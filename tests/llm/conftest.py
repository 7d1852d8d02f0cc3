"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from feedgauge.llm import groups
from tests.llm.corpora import documents, make_edge_case_documents


@pytest.fixture(scope="session")
def corpus(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from texts and optional other columns."""
    return lambda texts, **columns: spark.createDataFrame(documents(texts, **columns))


@pytest.fixture(scope="session")
def odd(spark: SparkSession) -> DataFrame:
    """Return the output of `make_edge_case_documents` as a DataFrame."""
    return spark.createDataFrame(make_edge_case_documents())


@pytest.fixture
def at_scale(like_a_cluster: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the large-corpus code paths on small inputs: shuffle joins and salted hot keys."""
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(groups, "SMALL_GROUP_ROWS", 2)


@pytest.fixture(scope="session", autouse=True)
def arrow_loaded() -> None:
    """Trigger Arrow's lazy pandas import up front so it does not count against a test deadline."""
    documents(["warm"])
