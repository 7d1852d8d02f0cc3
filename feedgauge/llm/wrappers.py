"""Main text extraction from web pages, by inducing each host's template from its own pages.

A host's pages are aligned one at a time with a growing template, using simple tree matching (Yang,
1991) and inserting unmatched nodes (Zhai and Liu, 2005). Text that is constant in its slot is
template text, and text that varies is content. The article is the region that holds most of the
content across the host's pages, which distinguishes a short article from a long teaser.

Menus, ads and comments often vary too. They are detected by their tag, names or link density, or
as records that repeat within a page.

A large host is aligned in cohorts, but text frequencies are counted over all its pages. Counts are
keyed by `place`, the hash of a node's path in its own page, which does not depend on the cohort.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.groups import SkewAwareGroups, with_salt_counts
from feedgauge.llm.html_tree import PARAGRAPH_TAGS, TEXT_TAG, Node, Shape, parse
from feedgauge.llm.steps import spilled, store
from feedgauge.llm.words import map_text, null_to_empty

COHORT_PAGES = 48
CONSTANT_SHARE = 0.8
MENU_LINK_SHARE = 0.7
RECORD_WEIGHT = 0.25
"""Content weight of the text in repeated records, such as comments and teasers."""

# Tags that hold prose, tags that are menus when they are mostly links, and boilerplate tags;
# followed by the keywords that mark boilerplate in classes, ids and roles.
PROSE_TAGS = PARAGRAPH_TAGS | {
    TEXT_TAG,
    "ul",
    "ol",
    "li",
    "dl",
    "blockquote",
    "pre",
    "figure",
    "table",
}
MENU_TAGS = frozenset({"div", "ol", "section", "ul"})
BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo"
    r"|related|replies|share|sidebar|signup|social|sponsor[a-z]*|subscribe)(?![a-z])"
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)

Alignment = dict[Shape, tuple["Slot", "Alignment"]]
"""Maps each child shape of a node to its template slot and the alignment of its subtree."""

HostCounts = Mapping[tuple[int, int], tuple[int, int]]
"""Maps (path hash, text hash) to a host's total occurrences and occurrences with recurring text.

The text hash `_ANY_TEXT` aggregates all texts at a path. Entries that occur only once are omitted.
"""
_ANY_TEXT = 0
_PAGE_FEATURES_SCHEMA = (
    "struct<identity: bigint, places: array<bigint>, texts: array<bigint>>"
)


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return `page_id`, `url` and the article `text`, one line per block, for each row of `pages`.

    Each host is hash-partitioned into cohorts of about `cohort_pages` that are aligned separately,
    so no host is too large for a task. Texts are counted over the whole host, so a layout's
    template is removed even if no two of its pages share a cohort. Hosts with multiple cohorts are
    parsed twice.

    Null, empty or textless `html` gives an empty string. A page with no host, or the only page of
    its host, is extracted by structure alone. Duplicates of an article count once, so repeated rows
    do not turn it into template text. Other columns are ignored. Empty input gives empty output.
    """

    def compress(sources: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        encoded = sources.cast(pa.large_binary()).to_pylist()
        return pa.array(map(compressor.compress, encoded), pa.binary())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (host, _), cohort_rows in groupby(rows, itemgetter(0, 1)):
            first_row = next(cohort_rows)
            counts = {
                (path_hash, text_hash): tuple(sums)
                for path_hash, text_hash, *sums in first_row[-1] or ()
            }
            cohort_rows = cohort_rows if counts else chain([first_row], cohort_rows)
            # Only duplicate rows, which hash to the same cohort, can make a cohort this large.
            while chunk := list(islice(cohort_rows, 4 * cohort_pages)):
                _, _, ids, urls, compressed, _ = zip(*chunk)
                sources = [
                    decompress(source).decode(errors="replace") for source in compressed
                ]
                page_groups = [sources] if host else [[source] for source in sources]
                texts = [
                    text
                    for group in page_groups
                    for text in extract_host_articles(group, counts)
                ]
                columns = [
                    pa.array(ids, pa.int64()),
                    pa.array(urls, pa.string()),
                    pa.array(texts),
                ]
                yield pa.record_batch(columns, ["page_id", "url", "text"])

    host = F.lower(F.regexp_extract(null_to_empty("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
    host_pages = pages.select(host, "page_id", "url", "html")
    host_pages, num_large_hosts = with_salt_counts(
        host_pages, "host", F.lit(1), cohort_pages
    )
    cohorts = host_pages.select(
        "host",
        F.pmod(F.xxhash64("page_id", "url", "html"), "parts").alias("cohort"),
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        "html",
        "parts",
    )
    rows = cohorts.drop("parts").withColumn(
        "html", map_text(F.col("html"), compress, "binary")
    )
    rows = rows.withColumn("counts", F.lit(None).cast("array<array<bigint>>"))
    if num_large_hosts:
        host_counts = _compute_host_counts(cohorts.filter("parts > 1 AND host != ''"))
        rows = rows.unionByName(host_counts, allowMissingColumns=True)
    # Sort each cohort's counts row before its pages.
    sort_keys = ["host", "cohort", F.isnull("counts"), "page_id", "url", "html"]
    sorted_rows = rows.repartition("host", "cohort").sortWithinPartitions(*sort_keys)
    return sorted_rows.mapInArrow(extract, "page_id bigint, url string, text string")


def extract_host_articles(
    sources: Sequence[str], counts: HostCounts | None = None
) -> list[str]:
    """Extract the article from each page of one host. Pass `counts` if the host has other pages."""
    roots = {
        source: parse(source, BOILERPLATE_NAME_PATTERN)
        for source in dict.fromkeys(sources)
    }
    wrapper = Wrapper(list(roots.values()), counts)
    return ["\n".join(wrapper.article(roots[source])) for source in sources]


def _compute_host_counts(pages: DataFrame) -> DataFrame:
    """Compute `counts` per `host` and `cohort`: the `HostCounts` entries that its pages need."""
    keys = ["host", "place", "text"]
    explode_expr = "inline(arrays_zip(places, texts)) AS (place, text)"
    parsed = pages.withColumn(
        "evidence",
        map_text(F.col("html"), _extract_page_features, _PAGE_FEATURES_SCHEMA),
    )
    with spilled(
        parsed.select("host", "cohort", "page_id", "url", "evidence.*")
    ) as features:
        text_counts = (
            features.groupBy("host", "identity")
            .agg(F.expr("max(struct(page_id, url, places, texts)) AS last_copy"))
            .select("host", "last_copy.*")
            .selectExpr("host", explode_expr)
            .groupBy(*keys)
            .agg(F.expr("count(*) AS pages"))
        )
        text_and_wildcard = F.explode(
            F.array_distinct(F.array("text", F.lit(_ANY_TEXT)))
        )
        sums = (
            text_counts.withColumn("text", text_and_wildcard)
            .filter(f"pages > 1 OR text = {_ANY_TEXT}")
            .groupBy(*keys)
            .agg(
                F.expr("sum(pages) AS members"),
                F.expr("sum(if(pages > 1, pages, 0)) AS again"),
            )
        )
        shared_counts = SkewAwareGroups(sums.filter("members > 1"), *keys)
        cohort_keys = (
            features.selectExpr("host", "cohort", explode_expr)
            .withColumn("text", text_and_wildcard)
            .distinct()
        )
        return store(
            shared_counts.join(cohort_keys, shared_counts.table)
            .groupBy("host", "cohort")
            .agg(F.expr("collect_list(array(place, text, members, again)) AS counts"))
        )


def _extract_page_features(sources: pa.Array) -> pa.Array:
    """Return each page's signature hash and its distinct (path hash, text hash) pairs."""
    rows = []
    for source in sources.cast(pa.large_binary()).to_pylist():
        root = parse(source.decode(errors="replace"), BOILERPLATE_NAME_PATTERN)
        features = {
            (path_hash, _hash(node.text)) for node, path_hash in _hash_node_paths(root)
        }
        rows.append((_hash("\n".join(_page_signature(root))), *zip(*sorted(features))))
    hash_list_type = pa.list_(pa.int64())
    return pa.array(
        rows,
        pa.struct(
            {"identity": pa.int64(), "places": hash_list_type, "texts": hash_list_type}
        ),
    )


def _hash_node_paths(root: Node) -> list[tuple[Node, int]]:
    """Pair each node with its path hash. Same-label shapes are keyed by rank, e.g. "2nd of 3"."""
    node_paths = [(root, 0)]
    for node, path_hash in node_paths:
        if node.children:
            child_hashes = dict(
                zip(
                    node.shape[1],
                    _hash_child_paths(path_hash, next(zip(*node.shape[1]))),
                )
            )
            node_paths += [
                (child, child_hashes[child.shape]) for child in node.children
            ]
    return node_paths


def _hash_child_paths(parent_hash: int, labels: Sequence[str]) -> list[int]:
    """Return the path hashes of a node's distinct child shapes, given their labels."""
    label_counts, ranks = {}, []
    for label in labels:
        label_counts[label] = label_counts.get(label, 0) + 1
        ranks.append(label_counts[label])
    return [
        _hash(f"{rank}/{label_counts[label]} {label}", parent_hash)
        for rank, label in zip(ranks, labels)
    ]


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1 if text else _ANY_TEXT


class Slot:
    """A template node, with statistics from the page nodes aligned to it."""

    def __init__(self, label: str) -> None:
        self.label = label
        self.children: list[Slot] = []
        self.pages = 0
        self.texts: Counter[str] = Counter()
        self.content = 0.0
        """The fraction of each page's content that is in this slot, summed over pages."""
        self.around = 0.0
        """The same sum for the parent slot, restricted to pages with content in this slot."""
        self.rotates = False
        """Whether nearly all of the slot's texts recur on other pages, as with rotating notices."""


def match(slot: Slot, shape: Shape) -> tuple[int, Alignment]:
    """Find the largest mapping that preserves parents and sibling order (simple tree matching)."""
    if slot.label != shape[0]:
        return 0, {}
    shared_labels = {child.label for child in slot.children} & {
        label for label, _ in shape[1]
    }
    slots = [child for child in slot.children if child.label in shared_labels]
    # One DP entry per prefix of the slots: the best size so far, and its pairs as a linked list.
    dp_row = [(0, None)] * (len(slots) + 1)
    for child in (child for child in shape[1] if child[0] in shared_labels):
        prev_row, dp_row = dp_row, [(0, None)]
        for index, candidate in enumerate(slots):
            size, child_alignment = match(candidate, child)
            paired = prev_row[index][0] + size, (
                child,
                (candidate, child_alignment),
                prev_row[index][1],
            )
            dp_row.append(
                max(dp_row[-1], prev_row[index + 1], paired, key=itemgetter(0))
            )
    (size, pairs), alignment = dp_row[-1], {}
    while pairs:
        child, alignment[child], pairs = pairs
    return size + 1, alignment


def _insert_unmatched_nodes(
    slot: Slot, shape: Shape, alignment: Alignment
) -> Alignment:
    """Complete an alignment by inserting a slot for each unmatched node after its left sibling."""
    position = 0
    for child in shape[1]:
        if child not in alignment:
            slot.children.insert(position, Slot(child[0]))
            alignment[child] = slot.children[position], {}
        position = slot.children.index(alignment[child][0], position) + 1
        _insert_unmatched_nodes(alignment[child][0], child, alignment[child][1])
    return alignment


class Wrapper:
    """Induces a template from a set of pages and identifies their content nodes."""

    def __init__(self, roots: Sequence[Node], counts: HostCounts | None = None) -> None:
        self._slots: dict[Node, Slot] = {}
        self._content: dict[Node, float] = {}
        template, alignments = Slot(roots[0].shape[0]), {}
        for root in roots:
            if root.shape not in alignments:
                _, partial_alignment = match(template, root.shape)
                alignments[root.shape] = _insert_unmatched_nodes(
                    template, root.shape, partial_alignment
                )
            self._place(root, template, alignments[root.shape])
        self._count(roots, counts or {})
        for root in roots:
            self._prune(
                root, self._slots[root].pages, _text_length(root), in_article=False
            )
            for node in root.walk():
                share = self._content[node] / max(1, self._content[root])
                self._slots[node].content += share
                for slot in {self._slots[child] for child in node.children}:
                    slot.around += share

    def article(self, node: Node) -> list[str]:
        """Return the article's text blocks by descending into the host's main content region."""
        main = None if node.tag == "article" else self._main_region(node)
        if main is None:
            return [
                block for child in self._running_text(node) for block in _blocks(child)
            ]
        blocks = []
        has_article_tag = _contains_tags(main, "article", "main")
        lacks_headline = not _contains_tags(main, "h1")
        for child in node.children:
            if child is main:
                blocks += self.article(child)
            elif not (has_article_tag or _is_layout_region(child)) or (
                lacks_headline and _contains_tags(child, "h1")
            ):
                blocks += _blocks(child)
        return blocks

    def _main_region(self, node: Node) -> Node | None:
        """Find the child that holds the article, based on headline, tag or content share."""
        regions = list(filter(_is_layout_region, node.children))
        with_article_tag = [
            region for region in regions if _contains_tags(region, "article", "main")
        ]
        with_headline = [
            region
            for region in regions
            if _contains_tags(region, "h1") and self._has_share(region, 1 / 5)
        ]
        best = max(
            with_headline or with_article_tag or regions,
            key=lambda region: (self._slots[region].content, self._content[region]),
            default=None,
        )
        if best is None or with_headline or with_article_tag:
            return best
        is_unique = sum(_are_similar_regions(region, best) for region in regions) == 1
        return best if is_unique and self._has_share(best, 1 / 2) else None

    def _has_share(self, region: Node, min_share: float) -> bool:
        """Return whether a region has `min_share` of its parent's content, ignoring other layouts."""
        return self._slots[region].content >= min_share * self._slots[region].around

    def _running_text(self, node: Node) -> list[Node]:
        """Return a node's children, dropping bare-text and record regions if it is mostly prose."""
        prose_content = sum(
            self._content[child]
            for child in node.children
            if not _is_layout_region(child)
        )
        return [
            child
            for child in node.children
            if 2 * prose_content < self._content[node]
            or not _is_layout_region(child)
            or (
                _contains_tags(child, *PROSE_TAGS - {TEXT_TAG})
                and 2 * self._content[child] > _text_length(child)
            )
            or _contains_tags(child, "h1")
        ]

    def _place(self, node: Node, slot: Slot, alignment: Alignment) -> None:
        self._slots[node] = slot
        for child in node.children:
            self._place(child, *alignment[child.shape])

    def _count(self, roots: Sequence[Node], counts: HostCounts) -> None:
        """Aggregate the host's counts into each slot, over the paths aligned to that slot.

        If one path is aligned to several slots, its host-wide counts apply to none of them, so
        counts from these pages are used instead.
        """
        features, features_by_signature = set(), {}
        for root in roots:
            page_features = {
                (self._slots[node], path_hash, node.text)
                for node, path_hash in _hash_node_paths(root)
            }
            features_by_signature[_page_signature(root)] = page_features
            features |= page_features
        local_counts = Counter(chain.from_iterable(features_by_signature.values()))
        slot_paths = {(slot, path_hash) for slot, path_hash, _ in features}
        slots_per_path = Counter(path_hash for _, path_hash in slot_paths)
        total = Counter()
        recurring = Counter()
        host_wide_paths = set()
        local_entries = []
        for slot, path_hash in slot_paths:
            if slots_per_path[path_hash] == 1 and (
                sums := counts.get((path_hash, _ANY_TEXT))
            ):
                host_wide_paths.add(path_hash)
                total[slot] += sums[0]
                recurring[slot] += sums[1]
        for slot, path_hash, text in features:
            if path_hash in host_wide_paths and (
                sums := counts.get((path_hash, _hash(text)))
            ):
                slot.texts[text] += sums[0]
            else:
                num_pages = local_counts[slot, path_hash, text]
                slot.texts[text] += num_pages
                total[slot] += 0 if path_hash in host_wide_paths else num_pages
                local_entries.append((slot, text, num_pages))
        for slot, text, num_pages in local_entries:
            recurring[slot] += num_pages if slot.texts[text] > 1 else 0
        for slot in total:
            slot.pages = slot.texts[""]
            slot.rotates = recurring[slot] >= max(1, CONSTANT_SHARE * total[slot])

    def _prune(
        self, node: Node, num_pages: int, page_length: int, in_article: bool
    ) -> int:
        """Remove template text, boilerplate and menus below a node; return the remaining length.

        `num_pages` is the number of pages that have the enclosing region. Articles occasionally
        share a line, so plain prose must appear on at least three pages to count as template text.
        """
        is_plain_prose = node.tag in PROSE_TAGS and not node.names
        num_pages = num_pages if is_plain_prose else self._slots[node].pages
        template_threshold = max(3 if is_plain_prose else 2, CONSTANT_SHARE * num_pages)
        in_article = in_article or node.tag in ("article", "main")
        kept_children, total_length = [], 0
        for child in node.children:
            if child.tag == TEXT_TAG:
                self._content[child], slot = (
                    len(child.text) - child.linked,
                    self._slots[child],
                )
                is_rotating = slot.rotates and node.tag == "div"
                length = (
                    0
                    if is_rotating or slot.texts[child.text] >= template_threshold
                    else len(child.text)
                )
            elif _is_boilerplate(child, page_length, in_article):
                length = 0
            else:
                length = self._prune(child, num_pages, page_length, in_article)
            if length and not _is_menu(child, length):
                kept_children.append(child)
                total_length += length
        node.children = kept_children
        record_counts = Counter(
            child.shape
            for child in kept_children
            if child.tag == "div" and len(child.shape[1]) > 1
        )
        self._content[node] = sum(
            self._content[child]
            * (RECORD_WEIGHT if record_counts[child.shape] > 1 else 1)
            for child in kept_children
        )
        return total_length


def _is_menu(node: Node, length: int) -> bool:
    if node.tag not in MENU_TAGS or _contains_tags(node, "h1"):
        return False
    return (
        sum(descendant.linked for descendant in node.walk()) >= MENU_LINK_SHARE * length
    )


def _are_similar_regions(first: Node, second: Node) -> bool:
    """Return whether two regions share a label, or their full shape for an unnamed `div` or `td`."""
    is_generic = first.tag in ("div", "td") and not first.names
    return (
        first.shape == second.shape if is_generic else first.shape[0] == second.shape[0]
    )


def _is_boilerplate(node: Node, page_length: int, in_article: bool) -> bool:
    """Return whether an element is marked as boilerplate and does not wrap the article."""
    has_boilerplate_tag = node.tag in BOILERPLATE_TAGS and not (
        in_article and node.tag == "header"
    )
    if not has_boilerplate_tag and not BOILERPLATE_NAME_PATTERN.search(node.names):
        return False
    return not (
        _contains_tags(node, "main", "h1") and 2 * _text_length(node) > page_length
    )


def _is_layout_region(node: Node) -> bool:
    """Return whether an element is a layout container, including tables that contain paragraphs."""
    return node.tag not in PROSE_TAGS or (
        node.tag == "table" and _contains_tags(node, *PARAGRAPH_TAGS)
    )


def _page_signature(root: Node) -> tuple[str, ...]:
    """Return a page's headlines and longest block, which duplicates share despite boilerplate."""
    headlines = [
        block for node in root.walk() if node.tag == "h1" for block in _blocks(node)
    ]
    return *headlines, max(_blocks(root), key=len, default="")


def _contains_tags(node: Node, *tags: str) -> bool:
    return any(descendant.tag in tags for descendant in node.walk())


def _blocks(node: Node) -> list[str]:
    return [descendant.text for descendant in node.walk() if descendant.text]


def _text_length(node: Node) -> int:
    return sum(map(len, _blocks(node)))
