"""Small test corpora. All texts are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from itertools import accumulate, product

import pyarrow as pa

VOCABULARY = [
    "".join(letters) for letters in product("bdklmnrst", "aeiou", "lmnrs", "aeiou")
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "before block bucket bytes carried class draw epoch features group host item key leaks load"
    " member node number parts record row score shard size slot total value"
).split() + ["dotted.name"]


def words_of(text: str | None) -> list[str]:
    """Tokenize text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def generate_text(rng: random.Random, length: int) -> str:
    """Generate sentences of random words."""
    words = rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=length)
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace or remove `num_edits` randomly chosen words."""
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["", "changed", rng.choice(VOCABULARY)])
    return " ".join(words)


def corrupt_text(rng: random.Random, text: str) -> str:
    """Apply one randomly chosen corruption to the text."""
    words = text.split()
    return rng.choice(
        [
            " ~ ".join(words),
            " ".join(word.upper() + "??" for word in words),
            " ".join(words[:4] * (len(words) // 4)),
            " ".join(f"{word}={rng.randrange(999)}" for word in words),
        ]
    )


def documents(texts: Sequence[str | None], **columns: Sequence) -> pa.Table:
    """Build a documents table, with IDs from 0 and one source unless overridden by `columns`."""
    num_docs = len(texts)
    metadata = {
        "doc_id": range(num_docs),
        "lang": ["en"] * num_docs,
        "source": ["web"] * num_docs,
        **columns,
    }
    schema = {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
    }
    return pa.table({**metadata, "text": texts}, pa.schema(schema))


def with_conflicting_columns(table: pa.Table) -> pa.Table:
    """Append a string column for each name in `CONFLICTING_COLUMN_NAMES`."""
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(
            name, pa.array([name] * table.num_rows, pa.string())
        )
    return table


def make_edge_case_documents() -> pa.Table:
    """Build documents with nulls, blank, duplicate and long texts, and extreme or duplicate IDs."""
    rng = random.Random(1)
    typical_text = generate_text(rng, 60)
    long_text = generate_text(rng, 120_000)
    rows = [
        (1, typical_text, "en", "web"),
        (1, typical_text, "en", "web"),
        (2, typical_text, None, None),
        (None, typical_text, "de", "Web"),
        (3, None, "en", "web"),
        (4, "", "en", ""),
        (5, " \t\n\x0b\x0c\r", "", "web"),
        (6, "One", "en", "é"),
        (7, " ONE\n", "en", "é"),
        (8, "ÄÖÜ straße 🙂 \x00 \x1f二", "de", "🙂"),
        (8, "another text under the same id", "en", "web"),
        (None, "a text without an id", "en", "web"),
        (None, None, None, None),
        (-(2**63), long_text, "en", "books"),
        (2**63 - 1, long_text + " the end", "en", "books"),
        (9, "x" * 300_000, "en", "web"),
    ]
    doc_id, texts, lang, source = zip(*rows)
    return with_conflicting_columns(
        documents(texts, doc_id=doc_id, lang=lang, source=source)
    )
