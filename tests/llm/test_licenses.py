"""Test license notice detection on synthetic texts."""

import random

import pytest

from feedgauge.llm.license_templates import TEMPLATES, LicenseTemplate
from feedgauge.llm.licenses import scan_licenses
from tests.compare import to_sorted_tuples
from tests.llm.corpora import generate_text

LICENSE_GRANT_TEMPLATE = (
    "Permission is hereby granted, free of charge, to any {} obtaining a copy of this software and"
    " associated documentation files (the 'Software'), to deal in the Software {}"
)


def matches(docs, *args):
    result = scan_licenses(docs, *args).toArrow().sort_by("doc_id")
    return result["matches"].to_pylist()


def test_every_template_matches_at_expected_offset(corpus):
    rng = random.Random(20)
    notices = [template.wording.upper().replace(" ", "\n * ") for template in TEMPLATES]
    result = matches(
        corpus([f"{generate_text(rng, 50)} {notice}" for notice in notices])
    )
    for index, (template, doc_matches) in enumerate(zip(TEMPLATES, result)):
        offset = 50 + len(template.wording.partition("[")[0].split())
        expected = {
            "first_word": offset,
            "template": index,
            "label": template.label,
            "score": 1.0,
        }
        assert expected in doc_matches


def test_fuzzy_matching_requires_exact_key_phrases(corpus):
    texts = [
        LICENSE_GRANT_TEMPLATE.format("natural or legal entity", "without restriction"),
        LICENSE_GRANT_TEMPLATE.format("person", "without any restriction"),
        LICENSE_GRANT_TEMPLATE.format(
            "person " + "and so on " * 10, "without restriction"
        ),
        "Permission is hereby granted, free of charge, "
        + "la " * 20
        + "without restriction",
        "Licensed under CC BY-NC-SA 4.0.",
    ]
    reworded, *rejected, most_specific = matches(corpus(texts))
    assert [match["label"] for match in reworded] == ["mit"] and 0.9 < reworded[0][
        "score"
    ] < 1
    assert rejected == [[], [], []]
    assert [match["label"] for match in most_specific] == ["cc-by-nc-sa-4.0"]


def test_finds_all_occurrences_of_phrases_with_frequent_words(corpus):
    rng = random.Random(21)
    phrases = [["a", "b"], ["a", "a", "c"], ["c"]]
    texts = [rng.choices("abcd", k=rng.randrange(30)) for _ in range(200)]
    templates = [LicenseTemplate("any", f"[{' '.join(phrase)}]") for phrase in phrases]
    result = matches(corpus([" ".join(text) for text in texts]), templates)
    assert [
        [(match["first_word"], match["template"]) for match in doc_matches]
        for doc_matches in result
    ] == [
        [
            (start, index)
            for start in range(len(text))
            for index, phrase in enumerate(phrases)
            if text[start : start + len(phrase)] == phrase
        ]
        for text in texts
    ]


def test_handles_edge_case_rows_and_empty_input(odd, corpus):
    result = scan_licenses(odd, [LicenseTemplate("closing", "[The End]")])
    assert result.count() == odd.count()
    assert to_sorted_tuples(result.filter("n_words = 0"), "doc_id") == [
        (None,),
        (3,),
        (4,),
        (5,),
    ]
    matched_rows = to_sorted_tuples(
        result.filter("size(matches) > 0"), "doc_id", "matches.first_word"
    )
    assert matched_rows == [(2**63 - 1, [120_000])]
    assert scan_licenses(corpus([])).count() == 0
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(corpus([]), [LicenseTemplate("vague", "no brackets")])
