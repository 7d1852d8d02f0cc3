"""Test main text extraction on synthetic HTML pages with known article text."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm.wrappers import Slot, extract_main_text, extract_host_articles, match
from tests.compare import to_sorted_tuples
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGE_TEMPLATES = {
    "semantic": """<header><h1>The Daily</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1></header>{paragraphs}<div class="ad-slot">{teaser}</div></article>
        <section id="comments"><article>{comment}</article></article></section></main>
        <aside>{teaser}</aside><form><label>Mail</label></form><footer>{teaser}</footer>""",
    "unnamed": """<div class="x1"><div>We store crumbs on your device. Agree?</div>{menu}</div>
        <div class="wrap"><div class="left"><h1>{title}</h1>{paragraphs}<p>Tell your friends!</p>
        </div><div class="right"><h3>Elsewhere</h3><p>{teaser}</p></div>
        <div class="talk"><h3>Readers say</h3><div><p>{comment}</p></div></div></div>""",
    "tables": """<table><tr><td class=a>{menu}<td class=b><h2>{title}</h2>{paragraphs}
        <td class=c>{teaser}<tr><td class=d>Made by hand since long ago</table>""",
    "title apart": """<div class="page has-sidebar"><div class="top"><h1>{title}</h1></div>
        <div class="story">{paragraphs}<div class="box"><h4>See also</h4>{menu}</div></div>
        <div class="sidebar">{comment}</div></div>""",
    "long thread": """<div class=a><h2>{title}</h2><div class=q>{teaser}</div>{paragraphs}</div>
        <div class=b>{thread}</div>""",
    "thread inside": """<div><div>{menu}</div><div><h2>{title}</h2>{paragraphs}<div>{reply}{reply}
        </div></div><div><h3>More</h3>{teaser}</div></div>""",
    "bare text": """<div class=a><h1>{title}</h1>{lines}<div class=b>{offer}</div></div>""",
    "one form": """<form id="all"><div>{menu}</div><div id="n7"><h1>{title}</h1>{paragraphs}</div>
        <div>Imprint and terms of this site</div></form>""",
}


def generate_page(rng, layout, paragraphs=None):
    """Return the HTML of a random page and its expected article text."""
    title = generate_text(rng, 6)
    blocks = [generate_text(rng, 40) for _ in range(paragraphs or rng.randint(2, 7))]
    links = (
        f"<li><a href='/a>b'>{generate_text(rng, 2)}</a>"
        for _ in range(rng.randint(3, 6))
    )
    body = PAGE_TEMPLATES[layout].format(
        title=title,
        paragraphs="".join(f"<p>{block}</p>" for block in blocks),
        menu=f"<ul>{''.join(links)}</ul>",
        teaser=generate_text(rng, 15),
        comment=generate_text(rng, 60),
        lines="".join(f"<div>{block}</div>" for block in blocks),
        offer=rng.choice(["Buy this.", "Buy that.", "Buy both."]),
        reply=f"<div><b>{generate_text(rng, 2)}</b><p>{generate_text(rng, 20)}</div>",
        thread="".join(
            f"<div><b>{name}</b><p>{generate_text(rng, 50)}</div>"
            for name in "ABCDEFGH"
        ),
    )
    head = f"<head><title>{title}</title><script>s = '</p><p>no';</script></head>"
    return f"<!DOCTYPE html><html>{head}<body>{body}", "\n".join([title, *blocks])


def test_tree_matching_preserves_sibling_order_and_ancestry():
    def build_template(shape):
        slot = Slot(shape[0])
        slot.children = [build_template(child) for child in shape[1]]
        return slot

    a, b, c = ((label, ()) for label in "abc")
    assert match(build_template(("r", (a, b, c))), ("r", (c, a, b)))[0] == 3
    assert (
        match(build_template(("r", (("x", (a, b)), c))), ("r", (c, ("x", (a, b)))))[0]
        == 4
    )
    assert (
        match(build_template(("r", (("x", (a, b)),))), ("r", (("y", (a, b)),)))[0] == 1
    )


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_extracts_exact_article_text(layout):
    rng = random.Random(9)
    pages = [generate_page(rng, layout) for _ in range(8)] + [
        generate_page(rng, layout, paragraphs=1)
    ]
    sources, articles = zip(*pages)
    assert extract_host_articles(sources) == list(articles)


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    rng = random.Random(10)
    sources = [generate_page(rng, "unnamed")[0] for _ in range(3)]
    assert extract_host_articles(sources[:1])[0].endswith("Tell your friends!")
    assert "Tell your friends!" not in extract_host_articles(sources)[0]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    source, article = generate_page(random.Random(11), "semantic")
    duplicates = [source.replace("<aside>", f"<aside>offer {i}") for i in range(5)]
    assert extract_host_articles(duplicates) == [article] * 5


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>a &amp;amp; b&#233;&#x41;&nbsp; \n c<br>d<b>e</p><P>f",
            "a &amp; béA c de\nf",
        ),
        ("1 < 2 <!-- <p>x --> <style>p>a{}</style>> 0<hr>z", "1 < 2 > 0\nz"),
        (
            "<p>a<span hidden>b</span><svg><text>c</text></svg><i class=ad>d</i>e</div>",
            "ae",
        ),
        ("<ul><li>a<li>b<ol><li>c</ol></ul><p>cut off <a href='", "a\nb\nc\ncut off"),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu</nav><script>never closed", ""),
    ],
    ids=[
        "references",
        "stray signs",
        "hidden",
        "unclosed",
        "long numbers",
        "deep",
        "no article",
    ],
)
def test_html_parsing_matches_browser_behavior(source, text):
    assert extract_host_articles([source]) == [text]


HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <svg> </svg> <h1> <b hidden> <!-- < > x y &"


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS.split())).map(" ".join),
        min_size=1,
        max_size=4,
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(sources):
    for text in extract_host_articles(sources):
        assert not text or all(
            line and line == " ".join(line.split()) for line in text.split("\n")
        )


def test_handles_skewed_hosts_and_edge_case_rows(spark):
    rng = random.Random(12)
    rows = [
        (f"https://Big.example/{n}", *generate_page(rng, "unnamed")) for n in range(120)
    ]
    rows += [
        (f"http://me@small.example:80/{n}", *generate_page(rng, "tables"))
        for n in range(3)
    ]
    rows += [
        (None, *generate_page(rng, "semantic")),
        ("no address", *generate_page(rng, "semantic", 5000)),
    ]
    rows += [("https://big.example/", None, ""), ("https://big.example/", "", "")]
    rows = [(page_id or None, *row) for page_id, row in enumerate(rows)]
    rows += rows[:2]
    table = pa.table(list(map(list, zip(*rows))), ["page_id", "url", "html", "text"])
    pages = spark.createDataFrame(with_conflicting_columns(table))
    expected = to_sorted_tuples(pages, "page_id", "url", "text")
    assert to_sorted_tuples(extract_main_text(pages, cohort_pages=24)) == expected
    assert extract_main_text(pages.limit(0)).count() == 0


def find_misextracted_urls(spark, pages_by_host, cohort_pages):
    """Return the URLs of pages whose extracted text differs from the expected article."""
    rows = [
        (page_id, f"https://{host}.example/{page_id}", source, article)
        for host, pages in pages_by_host.items()
        for page_id, (source, article) in enumerate(pages)
    ]
    table = pa.table(list(map(list, zip(*rows))), ["page_id", "url", "html", "text"])
    extracted = to_sorted_tuples(
        extract_main_text(spark.createDataFrame(table), cohort_pages), "url", "text"
    )
    assert len(extracted) == len(rows)
    return sorted(
        url for url, _ in {(url, text) for _, url, _, text in rows} - set(extracted)
    )


def test_removes_boilerplate_from_rare_layouts_of_large_host(spark, at_scale):
    rng = random.Random(13)
    layouts = ["semantic"] * 600 + ["unnamed"] * 8 + ["bare text"] * 12
    pages = [generate_page(rng, layout) for layout in layouts]
    assert find_misextracted_urls(spark, {"large": pages}, cohort_pages=48) == []


def test_duplicates_chance_matches_and_other_hosts_cause_no_false_boilerplate_across_cohorts(
    spark,
):
    rng = random.Random(14)
    duplicated_pages = [generate_page(rng, "semantic")] * 30 + [
        generate_page(rng, "unnamed") for _ in range(30)
    ]
    # On this host, half of the articles end with a line that is boilerplate on the other host.
    boilerplate = "Tell your friends!"
    mixed_pages = []
    for i in range(60):
        source, article = generate_page(rng, "unnamed")
        ending = boilerplate if i % 2 else generate_text(rng, 9)
        mixed_pages.append(
            (source.replace(boilerplate, ending), f"{article}\n{ending}")
        )
    assert (
        find_misextracted_urls(
            spark, {"copied": duplicated_pages, "mixed": mixed_pages}, cohort_pages=4
        )
        == []
    )
