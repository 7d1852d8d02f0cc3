"""Test detection of validated and discovered PII. All addresses and numbers are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm.identifiers import find_all_spans, find_validated_spans
from feedgauge.llm.personal_data import DISCOVERED_KIND, find_personal_data
from feedgauge.llm.sieve import BLOOM_FILTER_BYTES
from tests.compare import to_sorted_dicts, to_sorted_tuples
from tests.llm.corpora import generate_text


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    weighted = (
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
PII_FRAGMENTS = [
    "a@b.c",
    "1.2.3",
    "4111 1111-11111111",
    "+1 (555) ",
    "0000",
    "256",
    *"a_@.-+ 19é🙂",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS)).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert list(find_validated_spans(text)) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_long_tokens_do_not_cause_quadratic_runtime():
    text = " ".join(
        ["a" * 300_000, "0" * 300_000 + ".1.1.1", "1." * 100_000, "me@mail.example"]
    )
    assert {kind for kind, _, _ in find_all_spans(text)} >= {"email", "ip"}


@pytest.mark.parametrize(
    "sieve_bytes", [BLOOM_FILTER_BYTES, 8], ids=["roomy sieve", "crowded sieve"]
)
def test_bootstrapping_discovers_new_values_from_seed_patterns(corpus, sieve_bytes):
    rng = random.Random(19)
    seeds = [f"user{i}@mail.example" for i in range(40)]
    handles = [f"night_owl{i}" for i in range(8)]
    lines = [f"reach me under {value}" for value in seeds + handles]
    # This pattern never occurs with a seed, so it becomes reliable only through the handles.
    lines += [f"my nickname is {value}" for value in [*handles, "(555) 010-9999"]]
    lines += ["(555) 010-9999"]
    # Common phrases and phrases that mostly precede non-PII values must not become patterns.
    distractors = [f"and then {value}" for value in [*seeds[:20], "2022-09-12"]] + [
        "and then"
    ] * 200
    distractors += [
        f"order number {value}" for value in [*seeds[:3], *range(100_000, 100_020)]
    ]
    texts = [
        f"{generate_text(rng, 9)} {line} {generate_text(rng, 9)}"
        for line in lines + distractors
    ]

    documents, patterns = find_personal_data(corpus(texts), sieve_bytes=sieve_bytes)
    discovered = [
        texts[row["doc_id"]][span["start"] : span["end"]]
        for row in documents.toArrow().to_pylist()
        for span in row["spans"]
        if span["kind"] == DISCOVERED_KIND
    ]
    assert sorted(discovered) == sorted([*handles, "(555) 010-9999"] * 2)
    assert to_sorted_tuples(patterns, "side", "phrase") == [
        ("before", "me under"),
        ("before", "nickname is"),
    ]


def test_splitting_skewed_value_and_pattern_preserves_all_mentions(corpus, at_scale):
    values = [f"user{i}@mail.example" for i in range(200)] + ["night_owl1"] * 100
    result = find_personal_data(corpus([f"reach me under {value}" for value in values]))
    expected = [
        (doc_id, ["email" if doc_id < 200 else DISCOVERED_KIND])
        for doc_id in range(300)
    ]
    assert to_sorted_tuples(result.documents, "doc_id", "spans.kind") == expected


def test_span_offsets_use_code_points_in_long_text(corpus):
    text = "🙂 " * 200_000 + "10.0.0.1, me@mail.example"
    spans = find_personal_data(corpus([text])).documents.selectExpr("inline(spans)")
    assert to_sorted_tuples(spans) == [
        ("email", 400_010, 400_025, 1.0),
        ("ip", 400_000, 400_008, 1.0),
    ]


def test_handles_edge_case_rows_and_empty_input(odd, corpus):
    result = to_sorted_dicts(find_personal_data(odd).documents)
    assert result == [
        {"doc_id": doc_id, "spans": []} for (doc_id,) in to_sorted_tuples(odd, "doc_id")
    ]
    assert find_personal_data(corpus([])).documents.count() == 0
