"""Regex-based PII detection: email addresses, IPv4 addresses, card numbers and international phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span with code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    start: int
    end: int
    kind: str


def passes_luhn(digits: str) -> bool:
    terms = (
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(terms) % 10 == 0


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII kind, dropping those that fail validation."""
    spans = list(_find_email_spans(text))
    for kind, pattern, is_valid in (
        ("ip", _IPV4_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += (
            Span(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans by scanning backwards from each domain, since a forward search is quadratic on long words."""
    last_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(last_end, text.rfind("@", 0, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            last_end = domain.end()
            yield Span(start, last_end, "email")


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15
