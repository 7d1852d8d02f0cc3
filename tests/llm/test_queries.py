"""Test the corpus reports on the sample tables against SQL, plain Python or held-out labels."""

import html
import re
import runpy
from hashlib import sha256
from zlib import crc32

import pandas as pd
import pytest

from feedgauge.llm import queries, queries_sql
from feedgauge.llm.identifiers import find_validated_spans
from tests.compare import assert_tables_equal, run_sql
from tests.llm.corpora import words_of


@pytest.fixture
def report(spark, sample_dir):
    """Return a function that runs a report query and joins the result to its input table."""

    def run_report(query, table="documents", key="doc_id"):
        result_pdf = query(spark, sample_dir).toArrow().to_pandas()
        input_pdf = pd.read_parquet(f"{sample_dir}/{table}.parquet")
        assert sorted(result_pdf[key]) == sorted(input_pdf[key])
        return result_pdf.merge(input_pdf, on=key, suffixes=("", "_given"))

    return run_report


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_COPIES),
        (queries.near_copies, queries_sql.NEAR_COPIES),
        (queries.license_labels, queries_sql.LICENSE_FAMILIES),
    ],
    ids=["exact copies", "near copies", "licences"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    expected = run_sql(sql, sample_dir)
    assert_tables_equal(
        query(spark, sample_dir).select(*expected.column_names), expected
    )


def test_report_runs_from_command_line(spark, sample_dir, output, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["llm", "exact_copies", sample_dir, "--save", output]
    )
    runpy.run_module("feedgauge.llm", run_name="__main__")
    assert_tables_equal(
        spark.read.parquet(output), run_sql(queries_sql.EXACT_COPIES, sample_dir)
    )


def test_page_texts_match_article_content(report):
    for page in report(queries.page_texts, "pages", "page_id").itertuples():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert page.text == "\n".join(filter(None, lines)) and page.n_chars == len(
            page.text
        )


def test_flags_documents_containing_benchmark_items(report, sample_dir):
    items = pd.read_parquet(f"{sample_dir}/benchmark.parquet").text.str.casefold()
    result = report(queries.benchmark_leaks)
    contains_item = [
        any(item in text for item in items) for text in result.text.str.casefold()
    ]
    assert any(contains_item) and result.contaminated.tolist() == contains_item


def test_language_model_beats_unigram_baseline_on_held_out_documents(report):
    scored = report(queries.language_model_scores)
    assert scored.held_out.tolist() == [
        crc32(b"%d" % n) % 5 == 1 for n in scored.doc_id
    ]
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    assert (scored.score > scored.base_score)[scored.held_out].mean() > 0.9


def test_shards_are_balanced(report):
    layout = report(queries.shard_layout)
    sizes = layout.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(40))
    assert (sizes - sizes.mean()).abs().max() <= layout["size"].max()
    assert layout.text_crc32.tolist() == [crc32(text.encode()) for text in layout.text]


def test_source_mix_meets_every_target(report):
    mix = report(queries.source_mix)
    assert mix["size"].tolist() == [len(words_of(text)) for text in mix.text]
    assert (mix.taken <= 3 * mix["size"]).all()
    for _, group in mix.groupby("source"):
        assert set(group.source_size) == {group["size"].sum()}
        assert group.taken.sum() == pytest.approx(
            group.target.iloc[0], abs=group["size"].max() / 2
        )


def test_pii_report_lists_spans_and_checksums(report):
    result = report(queries.personal_data_spans)
    for row in result.itertuples():
        expected_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in find_validated_spans(row.text)
        )
        assert row.base_sha256 == sha256(expected_spans.encode()).hexdigest()
        assert row.spans.startswith(
            expected_spans
        ) and row.n_card == expected_spans.count("card")
    assert result[["n_email", "n_ip", "n_card", "n_phone"]].any().all()


def test_quality_predictions_match_held_out_labels(report, sample_dir):
    scored = report(queries.quality_scores).merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    for quality, group in scored[scored.held_out].groupby("quality"):
        assert (group.predicted == quality).mean() > 0.9
