"""Keyword matching and sender formatting as native column expressions."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The alert keywords used when none are given.
DEFAULT_KEYWORDS = ("interrupted", "Electricity supply", "Water supply")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_FOLD = str.maketrans(_UPPER, _LOWER)


def parse_keywords(keywords) -> list[str]:
    """Keywords as a list.

    A string is split on commas and each part trimmed (the interactive search
    form); a list or tuple is used as given (the alert rule).  An empty list is
    an error, while an empty keyword is allowed and matches every body.
    """
    if isinstance(keywords, str):
        words = [w.strip() for w in keywords.split(",")]
    else:
        words = list(keywords)
    if not words:
        raise ValueError("at least one keyword is required")
    return words


def fold_ascii(col: Column) -> Column:
    """Map A-Z to a-z and nothing else (accented capitals keep their case)."""
    return F.translate(col, _UPPER, _LOWER)


def keyword_pattern(keyword: str) -> str:
    """A LIKE pattern for 'contains keyword', folded to lower ASCII.

    ``%`` and ``_`` inside the keyword stay wildcards; a backslash is doubled so
    that it matches itself (Spark's LIKE uses it as the escape character).
    """
    return "%" + keyword.translate(_ASCII_FOLD).replace("\\", "\\\\") + "%"


# Above this many keywords one regular expression replaces the chain of LIKE tests.
REGEX_FROM = 16


def keyword_regex(keywords) -> str:
    """One regular expression equivalent to the OR of the keywords' LIKE tests."""
    parts = []
    for k in parse_keywords(keywords):
        folded = k.translate(_ASCII_FOLD)
        parts.append("".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
                             for ch in folded))
    return "(?s)(?:" + "|".join(parts) + ")"


def keyword_match(text: Column, keywords) -> Column:
    """True when ``text`` contains any keyword, ignoring ASCII case; null text never matches.

    One ``LIKE`` per keyword joined with OR; Catalyst rewrites a plain
    ``%word%`` into a ``Contains`` test, so there is no regex engine involved.
    A long keyword list becomes a single regular expression instead, so each
    body is scanned once rather than once per keyword.
    """
    words = parse_keywords(keywords)
    folded = fold_ascii(text)
    if len(words) > REGEX_FROM:
        return F.coalesce(folded.rlike(keyword_regex(words)), F.lit(False))
    tests = [folded.like(keyword_pattern(k)) for k in words]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def normalize_sender(raw: Column) -> Column:
    """Format a raw sender address the way alerts display it.

    Every ``+`` is trimmed from both ends; then an ASCII value of 11 characters
    that starts with ``1`` loses that ``1``, and an ASCII value of 10 characters
    is written ``XXX-XXX-XXXX``.  There is no digit check, so ``CITYWATER1``
    becomes ``CIT-YWA-TER1``.  Non-ASCII values only lose their ``+``; null
    becomes the empty string.
    """
    trimmed = F.btrim(raw, F.lit("+"))
    dashed = F.regexp_replace(
        trimmed, r"\A1?(\p{ASCII}{3})(\p{ASCII}{3})(\p{ASCII}{4})\z", "$1-$2-$3")
    return F.coalesce(dashed, F.lit(""))
