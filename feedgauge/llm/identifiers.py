"""Detect format-validated PII and unvalidated candidate identifiers in a text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
MIN_CANDIDATE_LENGTH = 6

# Lookbehinds and possessive quantifiers keep the search linear without changing what matches.
_ADDRESS = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_ADDRESS}")
_EMAIL_HERE = re.compile(_ADDRESS)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER = r"(?:\([0-9]++\)|[0-9][0-9./-]*+)(?![A-Za-z_@])"
_CANDIDATE = re.compile(
    rf"(?<![\w@.+/-])(?:{_NUMBER}(?: ?{_NUMBER})*+|[A-Za-z.+/-]*+[0-9@_][\w@.+/-]*+)"
)


class Span(NamedTuple):
    """A half-open range `[start, end)` of code points. `kind` is None for unvalidated candidates."""

    kind: str | None
    start: int
    end: int


def find_validated_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per PII kind, skipping any that fail validation."""
    position = 0 if "@" in text else len(text)
    while match := _EMAIL_HERE.match(text, position) or _EMAIL.search(text, position):
        yield Span("email", *match.span())
        position = match.end()
    detectors = {
        "ip": (_IP, _is_ip),
        "card": (_CARD, _is_card),
        "phone": (_PHONE, _is_phone),
    }
    for kind, (pattern, is_valid) in detectors.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())


def find_all_spans(text: str) -> list[Span]:
    """Return the validated spans plus the candidate spans that do not overlap them.

    A candidate is a number, or a token containing a digit, `@` or `_`, that is at least
    `MIN_CANDIDATE_LENGTH` characters long.
    """
    spans = list(find_validated_spans(text))
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    for match in _CANDIDATE.finditer(text):
        start = match.start()
        length = len(match[0].rstrip("./-"))
        if (
            length >= MIN_CANDIDATE_LENGTH
            and covered.find(1, start, start + length) < 0
        ):
            spans.append(Span(None, start, start + length))
    return spans


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    """Check for 16 to 19 digits with a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(found) if digit.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15
