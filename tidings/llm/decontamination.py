"""Benchmark passages in training text, found by spaced seeds and verified with substitutions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.rows import without
from tidings.llm.words import mix, slices, split_words

#: Word positions that a seed compares (1) and ignores (0).  Wherever up to a fifth of the words
#: of a passage of 13 to 25 are substituted, at least one seed misses them all.  A longer passage
#: can be cut into such ones, of which at least one has no greater share substituted.
MASKS = ("1111011", "110100010011", "110101011", "1110111")
#: An overlap has so many words at least, and this share of them equal.
LEAST, SHARE = 13, 0.8
#: Bits of a hash that the first sieve looks at; it takes 2 ** SIEVE bytes whatever it is made from.
SIEVE = 24


def seeds(key: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hashes of each mask; a document shorter than a mask has none."""
    counts, factor = np.diff(first), mix(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)
    for number, mask in enumerate(MASKS):
        n = len(mask)
        if len(key) >= n:
            total = np.full(len(key) - n + 1, number, np.uint64)
            for j in (j for j in range(n) if mask[j] == "1"):
                total += key[j:len(key) - n + 1 + j] * factor[j]
            last = np.repeat(first[1:], counts)[:len(total)]
            at = np.flatnonzero(np.arange(len(total)) + n <= last)
            yield at, mix(total[at])


def _seed_rows(sieve: bytes | None, name: str):
    """Seeds of a column of texts as rows (name, at, seed), through the sieve if there is one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = None if sieve is None else np.frombuffer(sieve, np.uint8)
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            doc = words.documents()
            for at, seed in seeds(words.key, words.first):
                if passes is not None:
                    hit = passes[seed >> np.uint64(64 - SIEVE)] > 0
                    at, seed = at[hit], seed[hit]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name).take(pa.array(doc[at])), pa.array((at - words.first[doc[at]]).astype(np.int32)),
                     pa.array(seed.view(np.int64))], [name, "at", "seed"])

    return run


def _sieve(seeded: DataFrame) -> bytes:
    """A table of the leading bits of all seeds; its size does not depend on their number."""
    slots = seeded.select(F.shiftrightunsigned("seed", 64 - SIEVE).cast("int").alias("slot")).distinct()
    out = np.zeros(1 << SIEVE, np.uint8)
    out[slots.toPandas()["slot"].to_numpy(np.int64)] = 1
    return out.tobytes()


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest stretch on each diagonal of which ``SHARE`` of the words are equal."""
    names = ["text_key", "item_id", "start", "length", "equal"]
    for batch in slices(batches):
        mine, theirs, rows = split_words(batch.column("text")), split_words(batch.column("item")), []
        for i, shifts in enumerate(batch.column("shifts").to_pylist()):
            a = mine.key[mine.first[i]:mine.first[i + 1]]
            b = theirs.key[theirs.first[i]:theirs.first[i + 1]]
            best = (0, 0, 0)
            for shift in shifts:
                low = max(0, -shift)
                high = min(len(b), len(a) - shift)
                same = a[low + shift:high + shift] == b[low:high]
                best = max(best, _stretch(same, low + shift))
            if best[0]:
                rows.append((batch.column("text_key")[i].as_py(), batch.column("item_id")[i].as_py(),
                             best[2], best[0], best[1]))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 5, [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int32()])], names)


def _stretch(same: np.ndarray, offset: int) -> tuple[int, int, int]:
    """Length, equal words and start of the longest stretch with enough equal words.

    Substituted words at its edges count towards ``LEAST``, but not to the length returned.

    With a score that rises at an equal word and falls at another, a stretch from i to j is
    good enough if the score after j is no less than before i.  The least score so far falls
    from the left and the greatest from the right, so one search finds the farthest j for each i.
    """
    score = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - SHARE, -SHARE))]).round(6)
    farthest = np.maximum.accumulate(score[::-1])[::-1]
    end = np.searchsorted(-farthest, -score, "right") - 1
    length = end - np.arange(len(score))
    i = int(length.argmax())
    where = np.flatnonzero(same[i:i + length[i]]) + i
    if length[i] < LEAST:
        return 0, 0, 0
    return int(where[-1] - where[0] + 1), len(where), int(where[0]) + offset


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``docs``, with up to a fifth of the words substituted.

    Both sides are hashed by spaced seeds and joined on them; the words around each hit are
    then compared on its diagonal.  Reported are overlaps of at least ``LEAST`` words.  Texts are
    compared once each, however many documents repeat them.

    Returns doc_id, item_id, start (word of the text), length (words), equal (equal words): the
    longest overlap of each document and item, from its first equal word to its last.  Null or empty texts, and those of under
    ``LEAST`` words, have none; repeated rows have theirs each; empty tables give no rows.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.md5("text"))
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    theirs = items.mapInArrow(_seed_rows(None, "item_id"), "item_id long, at int, seed long")
    mine = keyed.select("text_key", "text").mapInArrow(_seed_rows(_sieve(theirs), "text_key"),
                                                       "text_key string, at int, seed long")
    theirs = theirs.withColumnRenamed("at", "item_at").distinct()
    hits = mine.join(theirs, "seed").select("text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")) \
               .groupBy("text_key", "item_id").agg(F.collect_set("shift").alias("shifts"))
    texts = keyed.join(hits.select("text_key").distinct(), "text_key", "left_semi") \
                 .groupBy("text_key").agg(F.first("text").alias("text"))
    pairs = hits.join(texts, "text_key").join(items.withColumnRenamed("text", "item"), "item_id")
    found = pairs.select("text_key", "item_id", "text", "item", "shifts").mapInArrow(
        _overlaps, "text_key string, item_id long, start int, length int, equal int")
    found = found.groupBy("text_key", "item_id").agg(F.max(F.struct("length", "equal", "start")).alias("best"))
    return keyed.select("doc_id", "text_key").join(found, "text_key").select(
        "doc_id", "item_id", "best.start", "best.length", "best.equal")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of ``benchmark``, see ``find_leaks``."""
    text = F.md5(F.coalesce("text", F.lit("")))
    leaks = find_leaks(docs.select(text.alias("doc_id"), "text"), benchmark)
    return without(docs, text, leaks.select("doc_id"))
