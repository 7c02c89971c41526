"""Encoding with merge-type SentencePiece vocabularies, and decoding, on Arrow batches."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.words import slices

#: What the library writes for a space.
MARK = "▁"
#: Words that a task remembers before it starts afresh, and the longest one merged in a table.
MEMORY, WIDTH = 250_000, 32
#: Calls after which a word that has not been met again is forgotten.
PATIENCE = 2
#: Words merged together, and the symbol of a character that the vocabulary lacks.
ROWS, UNKNOWN = 4096, 2**30
_WORDS = re.compile(" +[^ ]+| +")
_NONE = np.int32(2**31 - 1)


def _split(text: str) -> list[str]:
    """The words of a text, each with the spaces before it."""
    text = text.replace(MARK, " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return _WORDS.findall(" " + text)
    return [" " + w for w in text.split(" ")] if text else []


class Merger:
    """Encodes by merging adjacent symbols, best-scored pair first.

    The vocabulary's pieces have a space only at their start, so no merge reaches across the
    start of a word and words can be encoded one by one, each word once.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_proto=model)
        pieces = [lib.id_to_piece(i).replace(MARK, " ") for i in range(lib.get_piece_size())]
        plain = [i for i in range(len(pieces)) if not (lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i))]
        if any(" " in pieces[i].lstrip(" ") for i in plain):
            raise ValueError("a piece of this vocabulary reaches across words")
        self.end = lib.eos_id()
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte = {i: b for b, i in enumerate(self.bytes)}
        self.text = {i: pieces[i] for i in plain}
        # Characters that are no pieces take part in merges too, under numbers past the pieces'.
        self.symbol = {pieces[i]: i for i in plain}
        for c in sorted({c for i in plain for c in pieces[i]} - self.symbol.keys()):
            self.symbol[c] = len(pieces) + len(self.symbol)
        # A higher score merges first; equal scores of different pieces merge from the left.
        order = {s: k for k, s in enumerate(sorted({-lib.get_score(i) for i in plain}))}
        pairs = {}
        for i in plain:
            for cut in range(1, len(pieces[i])):
                a, b = self.symbol.get(pieces[i][:cut]), self.symbol.get(pieces[i][cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = (order[-lib.get_score(i)], i)
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], np.int32)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()], np.int32)
        self.name = [str(i) for i in range(len(pieces))]
        self.plain = len(pieces)
        self.known: dict[str, str] = {}
        self.changed: dict[str, str] = {}
        self.once: list[list[str]] = []

    def _ids(self, symbols: list[int], word: str) -> list[int]:
        """Pieces as they are; characters that are no piece as their bytes."""
        if max(symbols) < self.plain:
            return symbols
        out, at = [], 0
        for s in symbols:
            if s in self.text:
                out.append(s)
                at += len(self.text[s])
            else:
                out += [self.bytes[b] for b in word[at].encode()]
                at += 1
        return out

    def merge(self, word: str) -> list[int]:
        """The ids of one word, from an agenda of its adjacent pairs ordered by score."""
        symbols = [self.symbol.get(c, UNKNOWN) for c in word]
        after = list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(word) and (found := self.pairs.get(symbols[a] << 32 | symbols[b])):
                heapq.heappush(agenda, (found[0], a, symbols[a], symbols[b], found[1]))

        for a in range(len(word) - 1):
            offer(a, a + 1)
        while agenda:
            _, a, left, right, piece = heapq.heappop(agenda)
            b = after[a]
            if symbols[a] != left or b >= len(word) or symbols[b] != right:
                continue  # one of the two has been merged since
            symbols[a], symbols[b], after[a] = piece, -2, after[b]
            if after[b] < len(word):
                before[after[b]] = a
            offer(before[a], a)
            offer(a, after[a])
        return self._ids([s for s in symbols if s != -2], word)

    def _rank(self, a: np.ndarray, b: np.ndarray, at: np.ndarray | int) -> np.ndarray:
        """The pairs' places in the order of merges, each followed by its position; or ``_NONE``."""
        want = a.astype(np.int64) << 32 | b
        found = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
        return np.where(self.keys[found] == want, self.ranks[found] * WIDTH + at, _NONE).astype(np.int32)

    def _merge_block(self, words: list[str]) -> list[list[int]]:
        """Symbols by position and word, so that each step works on whole rows of words."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        width, get = int(length.max()), self.symbol.get
        column = np.arange(width, dtype=np.int32)[:, None]
        table = np.full((len(words), width + 1), UNKNOWN, np.int32)
        table[np.arange(width + 1) < length[:, None]] = [get(c, UNKNOWN) for w in words for c in w]
        table = np.ascontiguousarray(table.T)
        rank = self._rank(table[:-1], table[1:], column)
        final: list[list[int]] = [[]] * len(words)
        rows = np.arange(len(words))
        while len(rows):
            least = rank.min(0)
            done, more = np.flatnonzero(least == _NONE), np.flatnonzero(least != _NONE)
            for r, symbols in zip(rows[done].tolist(), table[:, done].T.tolist()):
                final[r] = symbols[:length[r]]
            rows, table, rank, best = rows[more], table[:, more], rank[:, more], least[more] % WIDTH
            each = np.arange(len(rows))
            pair = table[best, each].astype(np.int64) << 32 | table[best + 1, each]
            table[best, each] = self.merged[np.searchsorted(self.keys, pair)]
            length[rows] -= 1
            # What stands right of the merged pair moves up by one.
            np.copyto(table[:-1], table[1:].copy(), where=column > best)
            table[-1] = UNKNOWN
            np.copyto(rank[:-1], rank[1:] - (rank[1:] != _NONE), where=column[:-1] >= best)
            rank[-1] = _NONE
            for at in (np.maximum(best - 1, 0), best):
                rank[at, each] = self._rank(table[at, each], table[at + 1, each], at)
        return final

    def decode(self, ids: list[int]) -> str:
        """The text of ids as the library decodes them, but for the space added before a text."""
        try:
            return "".join([self.text[i] for i in ids])
        except KeyError:  # bytes, or an id without a text
            pass
        out, pending = [], bytearray()
        for i in [*ids, None]:
            if i in self.byte:
                pending.append(self.byte[i])
                continue
            out.append(pending.decode("utf-8", "replace"))
            pending.clear()
            out.append(self.text.get(i, ""))
        return "".join(out)

    def learn(self, words: set[str]) -> None:
        """Encode new words and hold each against the library, which sees them as a text of their own.

        A word is remembered with its ids in one string, and with its decoding only if that is
        another text.  Lists of ids, which take far more memory, exist for one block at a time.
        Most words of a text are rare: those that the next ``PATIENCE`` calls do not bring again
        are forgotten.
        """
        if len(self.known) > MEMORY:
            self.known.clear()
            self.changed.clear()
            self.once.clear()
        self.once = [[w for w in rare if w not in words] for rare in self.once]
        if len(self.once) == PATIENCE:
            for word in self.once.pop(0):
                del self.known[word]
                self.changed.pop(word, None)
        new = sorted(words.difference(self.known), key=len)  # words of a block are about equally long
        self.once.append(new)
        for at in range(0, len(new), ROWS):
            block = new[at:at + ROWS]
            short = [w for w in block if len(w) <= WIDTH]
            merged = [self._ids(symbols, w) for symbols, w in zip(self._merge_block(short), short)] if short else []
            merged += [self.merge(w) for w in block[len(short):]]
            # The library puts one space before a text, so the word is given without its first.
            for word, ids, theirs in zip(block, merged, self.library.encode([w[1:] for w in block], num_threads=1)):
                if word != " " and theirs != ids:
                    raise ValueError(f"merging {word!r} gives {ids}, the library {theirs}")
                self.known[word] = " ".join([self.name[i] for i in ids])
                if (decoded := self.decode(ids)) != word:
                    self.changed[word] = decoded

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """Each text's ids, as decimal numbers joined by spaces and with the end id, and its decoding."""
        words: set[str] = set()
        for text in texts:
            words.update(_split(text))
        self.learn(words)
        del words
        for text in texts:  # cut again, since the words of all texts take far more memory than the texts
            cut = _split(text)
            ids = " ".join([*map(self.known.__getitem__, cut), str(self.end)])
            yield ids, "".join([self.changed.get(w, w) for w in cut] if self.changed else cut)[1:]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode each whole text with the merge-type vocabulary ``model``, and decode its ids again.

    The ids equal the sentencepiece library's with an end id and no begin id or sampling; each
    word's are compared with the library's in the batch that meets it first, and a difference
    raises an error.  A null or empty text has the end id alone.  Repeated rows are encoded
    each; an empty table gives no rows.  Returns doc_id, n_tokens, ids (decimal numbers joined
    by one space) and decoded.
    """
    return _run(docs, model, lambda ids, text: (ids, text), "ids string, decoded string")


def piece_digests(docs: DataFrame, model: str) -> DataFrame:
    """``encode_pieces`` with lower-case SHA-256 digests in place of ids and decoded text."""
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return _run(docs, model, lambda ids, text: (sha(ids), sha(text)), "ids_sha256 string, decoded_sha256 string")


def _run(docs: DataFrame, model: str, form, columns: str) -> DataFrame:
    source = Path(model).read_bytes()  # tasks get the vocabulary, not its path

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = None
        for batch in slices(batches):
            merger = merger or Merger(source)
            tokens, first, second = [], [], []
            for ids, text in merger.encode(batch.column("text").to_pylist()):
                a, b = form(ids, text)
                tokens.append(ids.count(" ") + 1)
                first.append(a)
                second.append(b)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tokens, pa.int64()), pa.array(first, pa.string()), pa.array(second, pa.string())],
                ["doc_id", "n_tokens", *(c.split()[0] for c in columns.split(", "))])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, n_tokens long, {columns}")
