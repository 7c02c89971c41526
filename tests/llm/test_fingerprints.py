"""Fingerprints against a plain version of the same anchors, and on texts that are hard to tell apart."""

import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidings.llm.syncmers import KEPT, LONG_RUN, PLACE, RUN, SHARE, likeness, sketch


def hashed(*values):
    """The 64-bit hash of a row of strings and longs, each seeded with the one before."""
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else struct.pack("<q", v), seed % 2**64)
        seed -= 2**64 * (seed >= 2**63)
    return seed


def plain_anchors(letters, run):
    """First place of each anchor by its shortened hash, the smallest ones only."""
    (k, width), h, first = run, [hashed(x) for x in letters], {}
    for i in range(len(h) - k + 1):
        inner = [hashed(*h[i + j:i + j + width]) for j in range(k - width + 1)]
        if min(inner) in (inner[0], inner[-1]):
            first.setdefault(hashed(*h[i:i + k]) % 2**64 >> PLACE + 2, i)
    return dict(sorted(first.items())[:max(KEPT, len(first) // SHARE)])


def plain_likeness(x, y):
    least = sorted({*x, *y})[:max(KEPT, min(len(x), len(y)))]
    shifts = sorted(x[h] - y[h] for h in least if h in x and h in y)
    slack = max(16, max(x.values()) / 16)
    return sum(abs(s - shifts[len(shifts) // 2]) <= slack for s in shifts) / len(least)


def drawn(seed, letters, n):
    return "".join(np.random.default_rng(seed).choice(list(letters), n))


def words(seed, n):
    draw = np.random.default_rng(seed)
    return " ".join("w%d" % v for v in draw.integers(0, 5000, n))


@pytest.fixture
def compared(spark):
    def compare(*pairs):
        rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i long, a string, b string")
        return [r.like for r in rows.select("i", likeness(sketch(F.col("a")), sketch(F.col("b"))).alias("like")).orderBy("i").collect()]
    return compare


def test_sketches_and_likeness_equal_the_plain_version(spark, compared):
    text, run = words(1, 900), drawn(2, "abcdefgh", 3000)
    pairs = [(text, text[:3000] + words(3, 300)), (text, words(4, 20) + " " + text), (text, words(5, 900)),
             (run, run[:2000] + drawn(3, "abcdefgh", 1000)), ("a short line", "a short lime"), (words(6, 9000), words(6, 8000))]
    kinds = [(str.split, RUN)] * 3 + [(list, LONG_RUN), (list, RUN), (str.split, RUN)]
    want = [plain_likeness(*(plain_anchors(split(t), run) for t in pair)) for pair, (split, run) in zip(pairs, kinds)]
    assert compared(*pairs) == pytest.approx(want)
    assert want[0] > 0.4 and want[1] > 0.8 and want[2] < 0.1


def test_unrelated_long_texts_without_words_are_told_apart(compared):
    pairs = [(drawn(1, a, n), drawn(2, a, n)) for a, n in (("abcd", 60_000), ("abcdefgh", 60_000), ("0123456789", 30_000), ("abcd", 900))]
    assert max(compared(*pairs)) < 0.15


def test_order_counts(compared):
    a, b = words(1, 400), words(2, 400)
    swapped, same = compared((f"{a} {b}", f"{b} {a}"), (f"{a} {b}", f"{a} {b} end"))
    assert swapped < 0.7 and same > 0.9


def test_texts_without_anchors(compared):
    assert compared((None, ""), ("", "x"), ("abc", "abc"), ("abc", "abd"), (" ", " ")) == [1.0, 0.0, 1.0, 0.0, 1.0]
