"""Words of a text column as flat NumPy arrays, for use inside Arrow batches.

A word is a run of bytes other than space and the control characters 9 to 13, with A-Z
lower-cased.  All words of a batch are found and hashed with array operations, so the cost is a
few nanoseconds a byte; nothing here keeps a Python object per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; also the text bytes of one slice of a batch.
BLOCK = 1 << 20
#: Words whose features are made at once; each takes about a kilobyte meanwhile.
PART = 1 << 14
_RATIO = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole value (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """White-space flags, lower-cased bytes, powers of the ratio and of its inverse."""
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    powers = np.full(BLOCK + 1, _RATIO, _U)
    inverse = np.full(BLOCK + 1, pow(_RATIO, -1, 2**64), _U)
    powers[0] = inverse[0] = 1
    return space, lower, np.cumprod(powers), np.cumprod(inverse)


@dataclass
class Words:
    """``data[start[i]:end[i]]`` is word i; document d has words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    key: np.ndarray

    def text(self, i: int) -> str:
        return self.data[self.start[i]:self.end[i]].tobytes().decode("utf-8", "replace")

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def _keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, from running sums."""
    _, _, powers, inverse = _tables()
    out, at = np.empty(len(start), _U), 0
    letters = mix(np.arange(1, 257, dtype=_U))
    while at < len(start):
        base = start[at]
        stop = int(np.searchsorted(end, base + BLOCK, "right"))
        if stop <= at:  # one word longer than a block
            digest = hashlib.blake2b(data[base:end[at]].tobytes(), digest_size=8).digest()
            out[at] = int.from_bytes(digest, "little")
            at += 1
            continue
        part = data[base:end[stop - 1]]
        sums = np.zeros(len(part) + 1, _U)
        np.cumsum(letters[part] * powers[:len(part)], out=sums[1:])
        a, b = start[at:stop] - base, end[at:stop] - base
        out[at:stop] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(_U))
        at = stop
    return out


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """The words of every text of an Arrow column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    space, lower, _, _ = _tables()
    _, offsets, values = texts.buffers()
    n = len(texts)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8)[at[0]:at[-1]] if values is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    inside = ~space[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    start, end = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    data = lower[data]
    return Words(data, start, end, np.searchsorted(start, at), _keys(data, start, end))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct hashed runs of ``size`` words, sorted, and where each set begins.

    A document with fewer words has its whole sequence as its one shingle, and one without
    words has none.
    """
    counts = words.counts()
    key, doc = words.key, words.documents()
    runs = np.zeros(max(len(key) - size + 1, 0), _U)
    for j in range(size):
        runs = mix(runs + key[j:len(key) - size + 1 + j] + _U(j + 1)) if len(runs) else runs
    whole = doc[:len(runs)] == doc[size - 1:size - 1 + len(runs)]
    values, owner = [runs[whole]], [doc[:len(runs)][whole]]
    for length in range(1, size):
        few = np.flatnonzero(counts == length)
        short = np.full(len(few), length, _U) << _U(32)
        for j in range(length):
            short = mix(short + key[words.first[few] + j] + _U(j + 1))
        values.append(short)
        owner.append(few)
    value, own = np.concatenate(values), np.concatenate(owner)
    order = np.lexsort((value, own))
    value, own = value[order], own[order]
    keep = np.ones(len(value), bool)
    keep[1:] = (value[1:] != value[:-1]) | (own[1:] != own[:-1])
    value, own = value[keep], own[keep]
    return value, np.searchsorted(own, np.arange(len(counts) + 1))


def distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """One occurrence of each different word, and for every word its place among those."""
    _, index, inverse = np.unique(words.key, return_index=True, return_inverse=True)
    return index, inverse


def parts(values: np.ndarray) -> list[np.ndarray]:
    """``values``, one a word, cut so that a part's features need little memory; one part at least."""
    return [values[k:k + PART] for k in range(0, max(len(values), 1), PART)]


def word_features(words: Words, index: np.ndarray, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the words at ``index``: the word itself, then its runs of ``sizes`` bytes.

    Runs also cover a mark before and after the word, so they tell beginnings and ends from
    inner parts.  Returns the features word by word, and where each word's begin.
    """
    if len(index) > PART:
        found = [word_features(words, part, sizes) for part in parts(index)]
        widths = np.concatenate([np.diff(first) for _, first in found])
        return np.concatenate([feature for feature, _ in found]), np.concatenate([[0], np.cumsum(widths)])
    length = (words.end - words.start)[index] + 2
    begin = np.concatenate([[0], np.cumsum(length)])
    marked = np.full(begin[-1] + max(sizes), 1, np.uint64)
    inner = np.ones(begin[-1], bool)
    inner[begin[:-1]] = inner[begin[1:] - 1] = False
    source = np.repeat(words.start[index] - begin[:-1] - 1, length) + np.arange(begin[-1])
    marked[:begin[-1]][inner] = words.data[source[inner]]
    left = np.repeat(begin[1:], length) - np.arange(begin[-1])
    owners, values = [np.arange(len(index))], [words.key[index]]
    for size in sizes:
        runs = np.zeros(begin[-1], np.uint64)
        for j in range(size):
            runs = runs << _U(8) | marked[j:begin[-1] + j]
        at = np.flatnonzero(left >= size)
        owners.append(np.searchsorted(begin, at, "right") - 1)
        values.append(mix(runs[at] + _U(size << 56)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(values)[order], np.searchsorted(owner[order], np.arange(len(index) + 1))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 2 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice have about ``limit`` bytes, or are a single text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(sizes.astype(np.int64)), 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, done + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop
