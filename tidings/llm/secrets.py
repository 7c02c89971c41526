"""Finds secrets in texts: known shapes of credentials, and strings that pass for random ones.

Any long string of letters and digits may be a key or just a long word, a path or a name.  Each is
read in the smallest encoding that fits it and put through a battery of randomness tests: how
evenly it uses the encoding's characters, how often it changes between digits, small and capital
letters, and whether neighbours are correlated.  Random keys pass at every length; ordinary
strings fail more clearly the longer they are.  How clearly is measured once on made-up ordinary
strings, so a short string needs stronger evidence than a long one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from math import erfc, log, sqrt
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.words import slices

#: Name, pattern, the group that holds the secret, and the least characters of that group.
SHAPES = (
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
_COMPILED = [(kind, re.compile(pattern), group, least) for kind, pattern, group, least in SHAPES]
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{16,}")

#: Alphabets of the encodings that keys are written in, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "capital hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "capital base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
    "mixed": ascii_uppercase + ascii_lowercase + digits + "+/-_",
}
#: Letters of English prose, the commonest first; the k-th is drawn in proportion to 1 / (k + 3).
COMMON = "etaoinshrdlcumwfgypbvkjxqz"
#: Lengths at which ordinary strings are measured, and how many for each.
LENGTHS, TRIALS = (16, 24, 40, 80, 160, 320), 400
#: A string that random ones exceed this rarely is not random: 1 in 1,000, by chi-squared with 3 degrees.
NOT_RANDOM = 16.27
#: Share of ordinary strings accepted among those reported in a text.
FALSE_SHARE = 1e-3


def infer_encoding(token: str) -> str:
    used = set(token)
    return next(name for name, alphabet in ENCODINGS.items() if used <= set(alphabet))


@cache
def _alphabet(encoding: str) -> tuple[np.ndarray, np.ndarray, float, float, float]:
    """Value and class of each character, and what the number of class changes between neighbours should be."""
    letters = ENCODINGS[encoding]
    value, kind = np.zeros(128, np.int64), np.zeros(128, np.int64)
    for k, letter in enumerate(letters):
        value[ord(letter)] = k
        kind[ord(letter)] = 0 if letter.isdigit() else 1 if letter.islower() else 2 if letter.isupper() else 3
    share = np.bincount(kind[[ord(letter) for letter in letters]]) / len(letters)
    change = 1 - (share**2).sum()
    both = 1 - 2 * (share**2).sum() + (share**3).sum()  # two changes in a row
    return value, kind, change, change - change**2, both - change**2


def randomness(token: str, encoding: str) -> float:
    """The battery's joint statistic: about 3 for random strings of any length, more for others.

    It is the sum of the squared standard scores of a chi-squared test for even use of the
    alphabet, a runs test over classes of characters, and the correlation of neighbours.
    """
    value, kind, change, spread, overlap = _alphabet(encoding)
    code = np.frombuffer(token.encode(), np.uint8)
    n, size = len(code), len(ENCODINGS[encoding])
    x = value[code]
    uneven = (np.bincount(x).astype(float)**2).sum() * size / n - n
    free = size - 1
    even = ((max(uneven, 0) / free)**(1 / 3) - 1 + 2 / (9 * free)) / sqrt(2 / (9 * free))
    changes = int((np.diff(kind[code]) != 0).sum())
    runs = (changes - (n - 1) * change) / sqrt((n - 1) * spread + 2 * (n - 2) * overlap)
    centred = x - x.mean()
    total = (centred**2).sum()
    serial = ((centred[1:] * centred[:-1]).sum() / total + 1 / n) * sqrt(n) if total else sqrt(n)
    return float(even**2 + runs**2 + serial**2)


def _ordinary(encoding: str, n: int) -> str:
    """Made-up names run together: words, some capitalised, some followed by a separator or a number."""
    alphabet, draw = ENCODINGS[encoding], Random(0)
    letters = [c for c in COMMON if c in alphabet.lower()]
    weights = [1 / (COMMON.index(c) + 4) for c in letters]
    numbers, marks = [c for c in digits if c in alphabet], [c for c in "-_/" if c in alphabet]
    small, capital = letters[0] in alphabet, letters[0].upper() in alphabet
    out = ""
    while len(out) < n:
        word = "".join(draw.choices(letters, weights, k=draw.randint(2, 9)))
        out += word.upper() if not small else word.capitalize() if capital and draw.random() < 0.3 else word
        if draw.random() < 0.15:
            out += "".join(draw.choices(numbers, k=draw.randint(1, 4)))
        elif marks and draw.random() < 0.5:
            out += draw.choice(marks)
    return out[:n]


@cache
def _ordinary_scores(encoding: str) -> tuple[list[float], list[float]]:
    """Mean and deviation of the statistic's logarithm over ordinary strings of each length."""
    text, means, deviations = _ordinary(encoding, TRIALS * LENGTHS[-1]), [], []
    for n in LENGTHS:
        found = [log(randomness(text[k:k + n], encoding) + 1) for k in range(0, len(text), LENGTHS[-1])][:TRIALS]
        means.append(float(np.mean(found)))
        deviations.append(float(np.std(found)))
    return means, deviations


def ordinary_chance(token: str) -> float:
    """How rarely an ordinary string of this length and encoding looks as random as ``token``."""
    encoding = infer_encoding(token)
    found = randomness(token, encoding)
    if found > NOT_RANDOM or token.isdigit():
        return 1.0
    means, deviations = _ordinary_scores(encoding)
    at = log(len(token))
    lengths = np.log(LENGTHS)
    score = (log(found + 1) - np.interp(at, lengths, means)) / np.interp(at, lengths, deviations)
    return 0.5 * erfc(-score / sqrt(2))


def passes_for_random(tokens: list[str], share: float = FALSE_SHARE) -> np.ndarray:
    """Which of a text's strings are keys, with at most ``share`` of them ordinary strings on average.

    This is the Benjamini-Hochberg procedure with each chance divided by the string's length
    relative to the others', since long strings tell keys from names more reliably.
    """
    if not tokens:
        return np.zeros(0, bool)
    length = np.array([len(token) for token in tokens], float)
    chance = np.array([ordinary_chance(token) for token in tokens]) * length.mean() / length
    order = np.argsort(chance)
    good = np.flatnonzero(chance[order] <= share * np.arange(1, len(tokens) + 1) / len(tokens))
    return chance <= (chance[order[good[-1]]] if len(good) else -1)


def text_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters) of a text's secrets, by start, then as ``SHAPES`` lists the kinds."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(_COMPILED):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    matches = list(RANDOM.finditer(text))
    random = passes_for_random([m.group() for m in matches])
    found += [(m.start(), len(SHAPES), m.end(), "random") for m, yes in zip(matches, random) if yes]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and secrets, an array of (kind, start, end), of every whole text.

    Kinds are ``assign`` (a password or token with its name), ``access`` (cloud access keys),
    ``hex`` (long hexadecimal strings) and ``random`` (strings that pass for random ones).
    Positions count characters and ``end`` is exclusive.  Spans of one kind don't overlap; a
    ``random`` one may lie inside another span and then tells a real key from a placeholder.

    A null or empty text has no secrets.  Repeated rows are searched each; an empty table gives no
    rows.  Other columns of ``docs`` are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in text_spans(text)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "secrets"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def span_text(secrets: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
