"""Column expressions for parsing HTML and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([\w-]+)"""
_META_LANG_PATTERN = r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale["']))[^<>]*?\bcontent\s*=\s*["']?([\w-]+)"""

# Common second-level domains under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|go|gob|gov|ne|net|or|org"


def extract_page_text(html: Column) -> Column:
    """Extract the page text, stripping tags, entities, comments, scripts, styles, navigation and footers."""
    return F.regexp_replace(html, _BOILERPLATE_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the language tag of the ``html`` element, falling back to a ``meta`` element, then to null."""
    matches = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
    )
    return F.coalesce(*matches)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = F.regexp_extract(
        F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def extract_registered_domain(host: Column) -> Column:
    """Return the registered domain of a host. A host without dots is returned unchanged."""
    return F.regexp_extract(
        host,
        rf"(?:^|\.)([^.]+(?:\.(?:{_SECOND_LEVEL_DOMAINS})\.[a-z][a-z]|\.[^.]+)?)$",
        1,
    )


def extract_tld(host: Column) -> Column:
    """Return the top-level domain of a host, or an empty string if the host has no dots."""
    return F.regexp_extract(host, r"\.([^.]+)$", 1)
