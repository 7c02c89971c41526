"""Token counts of whole texts, with huge documents encoded in overlapping chunks."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.words import slices

#: Characters of a chunk, and by how many neighbouring chunks overlap at first.
CHUNK, OVERLAP = 1 << 16, 256
#: Words whose counts a task remembers before it starts afresh.
MEMORY = 500_000
#: Characters that separate words for every tokenizer's idea of white space.
_BLANKS = str.maketrans("\n\t\r", "   ")


def splices(text: str, encode: Callable[[str], list[tuple[int, int]]], chunk: int = CHUNK,
            overlap: int = OVERLAP) -> Iterator[list[tuple[int, int]]]:
    """Encode ``text`` in overlapping chunks; yield each chunk's own tokens as (start, end).

    Neighbours are joined at a stable boundary of their overlap: a blank follows a character
    that is none there, no token of either chunk crosses it, and the tokens of both agree from
    it to a second such boundary.  Where the overlap has no such pair, it is doubled, at the
    utmost to the whole rest of the text, so the tokens always equal those of the undivided text.
    """
    cut, stop = 0, min(len(text), chunk)
    left = encode(text[:stop])
    while stop < len(text):
        width, where = overlap, None
        after = min(len(text), stop + max(chunk, stop - cut))
        while where is None:
            begin = max(cut, stop - width)
            right = [(a + begin, b + begin) for a, b in encode(text[begin:after])]
            where = _common_boundary(text, left, right, begin, stop)
            if begin == cut:  # as wide as can be: this chunk holds all of the last one
                break
            width *= 2
        if where is not None:
            yield [t for t in left if cut <= t[0] < where]
            cut = where
        left, stop = right, after
    yield [t for t in left if t[0] >= cut]


def _common_boundary(text: str, left: list, right: list, begin: int, stop: int) -> int | None:
    """Where a stretch between two stable boundaries begins on which both chunks agree."""
    left = left[bisect_left(left, (begin, 0)):]
    right = right[:bisect_left(right, (stop, 0))]
    crossed = {i for tokens in (left, right) for a, b in tokens for i in range(a + 1, b)}
    places = [i for i in range(begin + 1, stop)
              if text[i].isspace() and not text[i - 1].isspace() and i not in crossed]
    for i, j in zip(places, places[1:]):
        mine = left[bisect_left(left, (i, 0)):bisect_left(left, (j, 0))]
        if mine and mine == right[bisect_left(right, (i, 0)):bisect_left(right, (j, 0))]:
            return i
    return None


def _forgets_blanks(spec: dict) -> bool:
    """Whether the tokenizer drops white space and treats the words between it one by one."""
    steps = spec.get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    return (first.get("type") == "Split" and first.get("behavior") == "Removed" and bool(first.get("invert"))
            and "\\s" in str(first.get("pattern")) and bool(spec["model"].get("end_of_word_suffix")))


def _counter(source: str, chunk: int, overlap: int) -> Callable[[list[str]], list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    by_word = _forgets_blanks(json.loads(source))
    known: dict[str, int] = {}

    def offsets(text: str) -> list[tuple[int, int]]:
        return tokenizer.encode(text, add_special_tokens=False).offsets

    def lengths(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(texts: list[str]) -> list[int]:
        huge = {i: sum(map(len, splices(t, offsets, chunk, overlap))) for i, t in enumerate(texts) if len(t) > chunk}
        rest = ["" if i in huge else t for i, t in enumerate(texts)]
        if by_word:  # a word's tokens do not depend on its neighbours: encode each word once
            words = [t.translate(_BLANKS).split(" ") for t in rest]
            if len(known) > MEMORY:
                known.clear()
            new = list({w for ws in words for w in ws}.difference(known))
            known.update(zip(new, lengths(new)))
            found = [sum(map(known.__getitem__, ws)) for ws in words]
        else:
            found = lengths(rest)
        return [huge.get(i, n) for i, n in enumerate(found)]

    return count


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Count each whole text's tokens as the vocabulary file ``tokenizer`` (.json) gives them.

    A text of over ``chunk`` characters is encoded in chunks that overlap, so a task's memory
    does not grow with the longest document.  No special tokens are added; special strings in
    a text are handled as the library's default does.  A null or empty text has no tokens.
    Repeated rows are counted each; an empty table gives no rows.
    Returns doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).
    """
    source = Path(tokenizer).read_text(encoding="utf-8")  # tasks get the text, not the path

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = None
        for batch in slices(batches):
            count = count or _counter(source, chunk, overlap)
            found = count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(found, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
