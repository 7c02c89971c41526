"""Texts of notices: near misses of the keywords, and the templates that notices are made from."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import fold_ascii, keyword_match, parse_keywords
from tidings.operators.filters import distinct_messages

#: What separates words; stands in for it inside a keyword.
_SPACE, _INSIDE = " \t\n\r", "\x01"


def _any_case(text: str) -> str:
    """A pattern for ``text`` in which A-Z and a-z are alike and every space also matches its stand-in."""
    each = lambda c: f"[{c.lower()}{c.upper()}]" if c.isascii() and c.isalpha() else f"[{re.escape(c)}{_INSIDE}]" if c in _SPACE else re.escape(c)
    return "".join(map(each, text))


def _one_edit(keyword: str) -> str:
    """A pattern for the texts that are one character away from ``keyword``, the shorter first."""
    parts = [(_any_case(keyword[:i]), _any_case(keyword[i:i + 1]), _any_case(keyword[i + 1:])) for i in range(len(keyword))]
    missing = [a + c for a, _, c in parts if a + c]
    replaced = [f"{a}.{c}" for a, _, c in parts]
    added = [f"{a}.{b}{c}" for a, b, c in parts]
    return f"(?s)(?:{'|'.join(dict.fromkeys(missing + replaced + added))})"


def misspelt_keywords(messages: DataFrame, keywords) -> DataFrame:
    """Messages that miss every keyword by one character inserted, deleted or replaced.

    ``messages`` (message_id, text) are searched inside words too, ignoring ASCII case.  Returns
    message_id, keyword and spelling: the leftmost near spelling as it stands in the text, the
    shortest if several start there.  ``%`` and ``_`` in keywords stand for themselves here.

    One edit leaves one half of the keyword as it is, so only texts that hold either half are
    searched for near spellings.
    """
    words = list(dict.fromkeys(k for k in parse_keywords(keywords) if len(k) > 1))
    missed = distinct_messages(messages.where(~keyword_match(F.col("text"), keywords)).select("message_id", "text"))
    folded, near = fold_ascii(F.col("text")), []
    for word in words:
        low, half = _fold(word), len(word) // 2
        likely = folded.contains(low[:half]) | folded.contains(low[half:])
        found = F.when(likely, F.regexp_extract("text", _one_edit(word), 0)).otherwise("")
        near.append(F.struct(F.lit(word).alias("keyword"), found.alias("spelling")))
    if not near:
        near = [F.struct(F.lit("").alias("keyword"), F.lit("").alias("spelling"))]
    return missed.select("message_id", F.explode(F.array(*near)).alias("n")).where("n.spelling != ''").select("message_id", "n.*")


def _fold(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def template(text: Column, keywords) -> Column:
    """The notice without what differs from one to the next.

    Words that begin with a capital or hold a digit (places, names, times, numbers) become ``*``,
    and neighbouring ones a single ``*``.  Words that a keyword touches are kept, in small letters.
    """
    for keyword in parse_keywords(keywords):
        for i, c in enumerate(keyword):
            if c in _SPACE:  # so that a keyword of several words stays in one piece
                text = F.regexp_replace(text, f"(?<={_any_case(keyword[:i])}){re.escape(c)}(?={_any_case(keyword[i + 1:])})", _INSIDE)
    def word(w: Column) -> Column:
        plain = F.translate(w, _INSIDE, " ")
        return F.when(keyword_match(plain, keywords), fold_ascii(plain)).when(w.rlike("^[A-Z]|[0-9]"), "*").otherwise(plain)
    words = F.transform(F.filter(F.split(text, f"[{_SPACE}]+"), lambda w: w != ""), word)
    return F.array_join(_single_stars(words), " ")


def _single_stars(words: Column) -> Column:
    """``words`` with runs of ``*`` made one."""
    start = F.array().cast("array<string>")
    return F.aggregate(words, start, lambda kept, w: F.when((w == "*") & (F.try_element_at(kept, F.lit(-1)) == "*"), kept)
                       .otherwise(F.concat(kept, F.array(w))))


def with_template(notices: DataFrame, keywords) -> DataFrame:
    """message_id and template of each distinct notice."""
    return distinct_messages(notices.select("message_id", "text")).select("message_id", template(F.col("text"), keywords).alias("template"))


def notice_templates(templates: DataFrame) -> DataFrame:
    """Each template with its number of notices and the least message_id as an example."""
    return templates.groupBy("template").agg(F.count("*").alias("notices"), F.min("message_id").alias("example"))
