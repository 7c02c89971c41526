"""Log-probabilities of whole texts from a log-bilinear model over frequent words and word classes.

The model predicts a symbol from the two before it.  A symbol is one of the most frequent words,
the end of a text, or a class of all other words with like endings; within a class, words are
weighed by their counts over the whole training corpus.  The probabilities of all words,
including one that was never seen, sum to one after any context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.words import BLOCK, Words, mix, slices, split_words
from tidings.session import materialize

#: Word classes, and all symbols: the end, frequent words, classes.
CLASSES, SYMBOLS = 256, 512
#: Words whose counts every task holds; the others' are looked up where they were counted.
HELD = 1 << 16
WIDTH, NOISE, BATCH = 24, 64, 512
#: Bits of a symbol with its context; the count stands above them.
CODE = 27
#: A context that is this many times as frequent as the mean is learned in several parts.
HEAVY = 4
#: Text bytes that are counted and scored together.
PAGE = 8 * BLOCK


def word_keys(words: Words) -> np.ndarray:
    """Word hashes whose low byte is the word's class, taken from its last three bytes."""
    end = np.zeros(len(words.key), np.uint64)
    for back in range(1, 4):
        at = words.end - back
        end = end << np.uint64(8) | np.where(at >= words.start, words.data[np.maximum(at, 0)], 0).astype(np.uint64)
    return words.key & ~np.uint64(CLASSES - 1) | mix(end) & np.uint64(CLASSES - 1)


def _bucket(key: np.ndarray, buckets: int) -> np.ndarray:
    return (key >> np.uint64(8)) % np.uint64(buckets)


def _cut(key: np.ndarray, buckets: int, *more: np.ndarray) -> Iterator[tuple]:
    """The bytes of parallel arrays for each bucket that has any."""
    bucket = _bucket(key, buckets)
    order = np.argsort(bucket, kind="stable")
    first = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for b in np.flatnonzero(np.diff(first)):
        pick = order[first[b]:first[b + 1]]
        yield int(b), key[pick].tobytes(), *(m[pick].tobytes() for m in more)


def _join(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def count_words(texts: DataFrame, buckets: int) -> DataFrame:
    """Count all words, as one row (bucket, keys, counts, n, v, top, top_counts) for each bucket of hashes.

    Words are first counted within a few megabytes of text, and travel as arrays.  ``n`` and
    ``v`` hold each class's tokens and different words; ``top`` the bucket's most frequent.
    """

    def page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=PAGE):
            key, count = np.unique(word_keys(split_words(batch.column("text"))), return_counts=True)
            rows = list(_cut(key, buckets, count))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "keys", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        key, place = np.unique(_join(table["keys"], np.uint64), return_inverse=True)
        count = np.bincount(place, _join(table["counts"], np.int64)).astype(np.int64)
        kind = (key & np.uint64(CLASSES - 1)).astype(np.int64)
        top = np.lexsort((key, -count))[:-(-HELD // buckets)]
        values = [key, count, np.bincount(kind, count, CLASSES).astype(np.int64), np.bincount(kind, minlength=CLASSES),
                  key[top], count[top]]
        return pa.Table.from_arrays([table["bucket"].slice(0, 1), *(pa.array([v.tobytes()], pa.binary()) for v in values)],
                                    ["bucket", "keys", "counts", "n", "v", "top", "top_counts"])

    pages = texts.select("text").mapInArrow(page, "bucket int, keys binary, counts binary")
    return materialize(pages.groupBy("bucket").applyInArrow(
        merge, "bucket int, keys binary, counts binary, n binary, v binary, top binary, top_counts binary"))


@dataclass
class Lexicon:
    """Totals of the training corpus and the counts of its frequent words."""

    tokens: int
    different: int
    ends: int
    held: np.ndarray
    held_count: np.ndarray
    held_symbol: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, ends: int) -> Lexicon:
        rows = counts.select("n", "v", "top", "top_counts").toPandas()  # a few kilobytes a bucket
        add = lambda c: np.frombuffer(b"".join(rows[c]), np.int64).reshape(-1, CLASSES).sum(0)
        n, v = add("n"), add("v")
        key, count = np.frombuffer(b"".join(rows["top"]), np.uint64), np.frombuffer(b"".join(rows["top_counts"]), np.int64)
        kind = (key & np.uint64(CLASSES - 1)).astype(np.int64)
        symbol = SYMBOLS - CLASSES + kind
        own = np.lexsort((key, -count))[:SYMBOLS - CLASSES - 1]
        symbol[own] = 1 + np.arange(len(own))
        order = np.argsort(key)
        return cls(int(n.sum()) + ends, int(v.sum()) + (ends > 0), ends, key[order], count[order], symbol[order],
                   n - np.bincount(kind[own], count[own], CLASSES).astype(np.int64), v - np.bincount(kind[own], minlength=CLASSES))

    def sequence(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Symbols and counts (-1: not held) of all tokens, each text's end included; keys; first tokens."""
        key = word_keys(words)
        symbol = SYMBOLS - CLASSES + (key & np.uint64(CLASSES - 1)).astype(np.int64)
        count = np.full(len(key), -1)
        if len(self.held):
            at = np.minimum(np.searchsorted(self.held, key), len(self.held) - 1)
            hit = self.held[at] == key
            symbol, count = np.where(hit, self.held_symbol[at], symbol), np.where(hit, self.held_count[at], -1)
        ends = words.first[1:]
        return (np.insert(symbol, ends, 0), np.insert(count, ends, self.ends), np.insert(key, ends, 0),
                words.first + np.arange(len(words.first)))


def _before(symbol: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last symbol and the one before it; an end stands before each text."""
    one, two = np.concatenate([[0], symbol[:-1]]), np.concatenate([[0, 0], symbol[:-2]])[:len(symbol)]
    second = first[:-1] + 1
    two[second[second < first[1:]]] = 0
    two[first[:-1]] = 0
    return one, two


class LogBilinear:
    """Scores a symbol by the product of its vector with a linear mix of the context's vectors."""

    def __init__(self, frequency: np.ndarray):
        draw = np.random.default_rng(0).normal
        self.chance = (frequency + 0.5) / (frequency + 0.5).sum()
        self.weights = {"context": draw(0, 0.1, (SYMBOLS, WIDTH)), "target": draw(0, 0.1, (SYMBOLS, WIDTH)),
                        "near": np.eye(WIDTH), "far": 0.5 * np.eye(WIDTH), "bias": np.log(self.chance)}

    def fit(self, counted: list[np.ndarray], passes: int = 4, rate: float = 0.1) -> None:
        """Noise-contrastive estimation: tell true next symbols from ``NOISE`` times as many drawn by frequency.

        ``counted`` has all symbols in context, see ``count_contexts``.  A step takes ``BATCH``
        contexts with the counts of all that follows them, and the noise as expected, not drawn,
        so a pass costs no more than there are contexts, however large the counts.
        """
        if not sum(map(len, counted)):
            return
        found = [np.unique((c & (1 << CODE) - 1) // SYMBOLS, return_counts=True) for c in counted]
        context, size = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        symbol = np.concatenate([(c % SYMBOLS).astype(np.int16) for c in counted])
        count = np.concatenate([(c >> CODE).astype(np.float32) for c in counted])
        first = np.cumsum(size) - size
        total = np.add.reduceat(count, first, dtype=np.float64)
        parts = 1 + (total / (HEAVY * total.mean())).astype(np.int64)
        rng, w = np.random.default_rng(1), {k: v.astype(np.float32) for k, v in self.weights.items()}
        seen = {k: np.full_like(v, 1e-3) for k, v in w.items()}
        noise, prior = (NOISE * self.chance).astype(np.float32), np.log(NOISE * self.chance).astype(np.float32)
        for _ in range(passes):
            order = rng.permutation(np.repeat(np.arange(len(context)), parts))
            for at in range(0, len(order), BATCH):
                pick = order[at:at + BATCH]
                a, b = np.divmod(context[pick], SYMBOLS)
                n = size[pick]
                own = np.arange(n.sum()) + np.repeat(first[pick] - np.cumsum(n) + n, n)
                true = np.zeros((len(pick), SYMBOLS), np.float32)
                true[np.repeat(np.arange(len(pick)), n), symbol[own]] = count[own] / np.repeat(parts[pick], n)
                true /= true.sum()
                ra, rb = w["context"][a], w["context"][b]
                q = ra @ w["near"] + rb @ w["far"]
                taken = 0.5 * (1 + np.tanh((q @ w["target"].T + w["bias"] - prior) / 2))
                d = (true + true.sum(1)[:, None] * noise) * taken - true
                dq = d @ w["target"]
                grad = {"target": d.T @ q, "bias": d.sum(0), "near": ra.T @ dq, "far": rb.T @ dq, "context": np.zeros_like(w["context"])}
                np.add.at(grad["context"], a, dq @ w["near"].T)
                np.add.at(grad["context"], b, dq @ w["far"].T)
                for k, g in grad.items():
                    seen[k] += g * g
                    w[k] -= rate * g / np.sqrt(seen[k])
        self.weights = w

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each symbol after a near and a far one, normalised by matrix product.

        The exponential of a sum is a product, so the normaliser of every pair of context
        symbols is one entry of a product of two matrices.
        """
        w = self.weights
        near = w["context"] @ w["near"] @ w["target"].T + w["bias"]
        far = w["context"] @ w["far"] @ w["target"].T
        total = np.log(np.exp(near) @ np.exp(far).T)
        return np.stack([near, far]).astype(np.float32), total.astype(np.float32)


def count_contexts(texts: DataFrame, lexicon: Lexicon, buckets: int) -> DataFrame:
    """Count every symbol of all texts with the two before it, as arrays in a row for each bucket.

    An entry has the count above ``CODE`` bits for the last symbol, the one before it and the
    next.  There are at most ``SYMBOLS`` ** 3 entries, however long the texts; those of a
    context are in one row, in order.
    """

    def page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=PAGE):
            symbol, _, _, first = lexicon.sequence(split_words(batch.column("text")))
            code, count = np.unique(np.ravel_multi_index((*_before(symbol, first), symbol), (SYMBOLS,) * 3).astype(np.int32),
                                    return_counts=True)
            rows = list(_cut((code // SYMBOLS).astype(np.uint64) << np.uint64(8), buckets, count << CODE | code))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[2] for r in rows], pa.binary())],
                                             ["bucket", "counted"])

    def merge(table: pa.Table) -> pa.Table:
        counted = _join(table["counted"], np.int64)
        code, place = np.unique(counted & (1 << CODE) - 1, return_inverse=True)
        count = np.bincount(place, counted >> CODE).astype(np.int64)
        return pa.table({"counted": pa.array([(count << CODE | code).tobytes()], pa.binary())})

    pages = texts.select("text").mapInArrow(page, "bucket int, counted binary")
    return pages.groupBy("bucket").applyInArrow(merge, "counted binary")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log-probability of each whole text under a model learned from ``training`` (doc_id, text).

    Tokens are words (split at white space, A-Z lower-cased) and one end a text.  All training
    texts are counted, words as well as symbols in context, and the neural part is fitted on
    those counts.  Null counts as an empty text, which has only its end.  Repeated rows are
    counted and scored each; without training texts every word is a surprise of its class; an
    empty table gives no rows.

    Returns doc_id, n_tokens, n_known (tokens that occur in training), train_tokens, base_score
    (log10 under smoothed word counts alone) and score (log10 under the model).
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clean = lambda df: df.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs, training = clean(docs), clean(training)
    counts = count_words(training, buckets)
    lexicon = Lexicon.of(counts, training.count())
    contexts = [np.frombuffer(r["counted"], np.int64) for r in count_contexts(training, lexicon, buckets).toLocalIterator()]
    frequency = np.zeros(SYMBOLS)
    frequency[0], frequency[SYMBOLS - CLASSES:] = lexicon.ends, lexicon.class_tokens
    own = lexicon.held_symbol < SYMBOLS - CLASSES
    frequency[lexicon.held_symbol[own]] = lexicon.held_count[own]
    model = LogBilinear(frequency)
    model.fit(contexts)
    (near, far), total = model.tables()
    in_class = np.zeros(SYMBOLS)
    in_class[SYMBOLS - CLASSES:] = np.log10(lexicon.class_tokens + 0.5 * (lexicon.class_words + 1))
    overall = np.log10(lexicon.tokens + 0.5 * (lexicon.different + 1))

    def page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of parts for each page of texts, and its open words by the bucket that counted them."""
        number = TaskContext.get().partitionId() << 32
        names = ["page", "bucket", "keys", "places", "docs", "parts"]
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
        for batch in slices(batches, limit=PAGE):
            number += 1
            symbol, count, key, first = lexicon.sequence(split_words(batch.column("text")))
            one, two = _before(symbol, first)
            held, of_class = count >= 0, symbol >= SYMBOLS - CLASSES
            model_part = (near[one, symbol] + far[two, symbol] - total[one, two]) / np.log(10) - in_class[symbol]
            log_count = np.where(held, np.log10(np.maximum(count, 0) + 0.5), 0)
            sums = lambda x: np.add.reduceat(x.astype(np.float64), first[:-1])
            parts = np.stack([np.diff(first), sums(held & (count > 0)), sums(log_count - overall),
                              sums(model_part + np.where(of_class, log_count, 0))], 1)
            place = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(first))
            rows = [(number, b, k, p, None, None) for b, k, p in _cut(key[~held], buckets, place[~held])]
            rows.append((number, None, None, None, batch.column("doc_id").to_pylist(), parts.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    def look_up(asked: pa.Table, counted: pa.Table) -> pa.Table:
        """For each page, the sums over its words of this bucket, by document."""
        known, number = _join(counted["keys"], np.uint64), _join(counted["counts"], np.int64)
        rows = []
        for own, keys, places in zip(*(asked[c].to_pylist() for c in ("page", "keys", "places"))):
            keys, places = np.frombuffer(keys, np.uint64), np.frombuffer(places, np.int32)
            count = np.zeros(len(keys), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                count = np.where(known[at] == keys, number[at], 0)
            place, back = np.unique(places, return_inverse=True)
            sums = np.stack([np.bincount(back, count > 0), np.bincount(back, np.log10(count + 0.5))], 1)
            rows.append((own, place.tobytes(), sums.tobytes()))
        return pa.table([pa.array([r[0] for r in rows], pa.int64()), *(pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2)),
                         pa.nulls(len(rows), pa.list_(pa.int64()))], ["page", "places", "parts", "docs"])

    def combine(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = next(r for r in rows if r["docs"] is not None)
        parts = np.frombuffer(own["parts"], np.float64).reshape(-1, 4).copy()
        for r in rows:
            if r["docs"] is None:
                sums = np.frombuffer(r["parts"], np.float64).reshape(-1, 2)
                parts[np.frombuffer(r["places"], np.int32), 1:] += sums[:, [0, 1, 1]]
        return pa.table([pa.array(own["docs"], pa.int64()), pa.array(parts[:, 0].astype(np.int64)),
                         pa.array(parts[:, 1].round().astype(np.int64)), pa.array(parts[:, 2]), pa.array(parts[:, 3])],
                        ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    pages = materialize(docs.mapInArrow(
        page, "page long, bucket int, keys binary, places binary, docs array<long>, parts binary"))
    found = pages.where("bucket is not null").groupBy("bucket").cogroup(counts.groupBy("bucket")).applyInArrow(
        look_up, "page long, places binary, parts binary, docs array<long>")
    own = pages.where("bucket is null").select("page", "places", "parts", "docs")
    scored = own.union(found).groupBy("page").applyInArrow(
        combine, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
