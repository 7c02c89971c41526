"""Language of texts by word: a linear-chain conditional random field over code-switched text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.rows import labelled_sample, result_schema
from tidings.llm.words import BLOCK, Words, distinct, parts, slices, split_words, word_features

#: Words of a chain, and those of a training piece; documents that the model is fitted on at most.
CHAIN, PIECE, SAMPLE = 64, 16, 1500
#: Hashed weights of a language, and lengths in bytes of affixes and n-grams.
WEIGHTS, RUNS = 1 << 16, (2, 3, 4)


@dataclass
class Field:
    """Feature weights (feature, language) and transition weights (language before, after)."""

    languages: list[str]
    feature: np.ndarray
    transition: np.ndarray

    def emissions(self, words: Words, index: np.ndarray) -> np.ndarray:
        """Scores of words for each language: the sum of their features' weights."""
        if not len(index):
            return np.zeros((0, len(self.languages)), np.float32)
        found = (word_features(words, part, RUNS) for part in parts(index))
        return np.concatenate([np.add.reduceat(self.feature[feature % np.uint64(WEIGHTS)], first[:-1], axis=0) for feature, first in found])


def marginals(score: np.ndarray, transition: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: each word's chance of each language, and expected transitions.

    ``score`` is (step, chain, language); words past a chain's end (``real`` is false) come last.
    """
    steps, n, k = score.shape
    step = np.exp(transition - transition.max())
    local = np.exp(score - score.max(2, keepdims=True))
    local[~real] = 1
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[0] = local[0] / local[0].sum(1, keepdims=True)
    for t in range(1, steps):
        now = local[t] * (ahead[t - 1] @ step)
        ahead[t] = np.where(real[t][:, None], now / now.sum(1, keepdims=True), ahead[t - 1])
    pairs = np.zeros((k, k))
    for t in range(steps - 2, -1, -1):
        onward = local[t + 1] * back[t + 1]
        now = onward @ step.T
        joint = ahead[t][:, :, None] * step * onward[:, None, :]
        total = joint.sum((1, 2))
        pairs += (joint * (real[t + 1] / total)[:, None, None]).sum(0) if n else 0
        back[t] = np.where(real[t + 1][:, None], now / now.sum(1, keepdims=True), 1)
    both = ahead * back
    return both / both.sum(2, keepdims=True), pairs


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document cut into pieces, as the features of their words."""
    for batch in slices(batches, limit=BLOCK // 4):  # the features take some 100 times a text's bytes
        words = split_words(batch.column("text"))
        number = -(-words.counts() // PIECE)
        doc = np.repeat(np.arange(len(number)), number)
        start = words.first[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)) * PIECE
        feature, first = word_features(words, np.arange(len(words.key)), RUNS)
        feature = (feature % np.uint64(WEIGHTS)).astype(np.int32)
        rows = []
        for a, b in zip(start.tolist(), np.minimum(start + PIECE, words.first[doc + 1]).tolist()):
            rows.append((feature[first[a]:first[b]].tobytes(), (first[a:b + 1] - first[a]).astype(np.int32).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("label").take(pa.array(doc)), pa.array([r[0] for r in rows], pa.binary()),
                                          pa.array([r[1] for r in rows], pa.binary())], ["lang", "feature", "first"])


def train(labelled: DataFrame) -> Field:
    """Fit on all words of at most ``SAMPLE`` of the ``labelled`` documents (doc_id, text, lang).

    Pieces of different documents are joined to chains, half of them with the next piece in
    another language, so that the transitions are learned too.
    """
    sample = labelled_sample(labelled, labelled.select("doc_id", "lang"), SAMPLE)
    rows = sample.mapInArrow(_pieces, "lang string, feature binary, first binary").toPandas()
    languages = sorted(set(rows["lang"]))
    k = len(languages)
    weight, transition = np.zeros((WEIGHTS, k), np.float32), np.zeros((k, k))
    seen, seen_pairs = np.full((WEIGHTS, k), 1e-2, np.float32), np.full((k, k), 1e-2)
    label = np.array([languages.index(x) for x in rows["lang"]], np.int64)
    pieces = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.int32)) for a, b in zip(rows["feature"], rows["first"])]
    rng = np.random.default_rng(0)
    epochs = 4 if len(pieces) > 4000 else 12
    for _ in range(epochs if k > 1 else 0):
        order = rng.permutation(len(pieces))
        half = len(order) // 2
        order[:half] = order[:half][np.argsort(label[order[:half]], kind="stable")]  # neighbours in one language
        for at in rng.permutation(np.arange(0, len(order), 256)):
            pick = order[at:at + 256]
            pick = pick[:len(pick) // 4 * 4]
            if not len(pick):
                continue
            widths = np.array([len(pieces[i][1]) - 1 for i in pick]).reshape(-1, 4)
            feature = np.concatenate([pieces[i][0] for i in pick])
            size = np.concatenate([np.diff(pieces[i][1]) for i in pick])
            word = np.repeat(np.arange(len(size)), size)
            chain = np.repeat(np.arange(len(widths)), widths.sum(1))
            place = np.arange(len(size)) - np.repeat(np.cumsum(widths.sum(1)) - widths.sum(1), widths.sum(1))
            truth = np.repeat(label[pick], widths.ravel())
            score = np.zeros((4 * PIECE, len(widths), k), np.float32)
            real = np.zeros((4 * PIECE, len(widths)), bool)
            score[place, chain] = np.add.reduceat(weight[feature], np.cumsum(size) - size, axis=0)
            real[place, chain] = True
            chance, pairs = marginals(score, transition, real)
            wrong = chance[place, chain].astype(np.float32)
            wrong[np.arange(len(truth)), truth] -= 1
            gradient = np.zeros_like(weight)
            for j in range(k):
                gradient[:, j] = np.bincount(feature, wrong[word, j], WEIGHTS)
            same = chain[1:] == chain[:-1]
            np.add.at(pairs, (truth[:-1][same], truth[1:][same]), -1.0)
            gradient, pairs = gradient / len(widths), pairs / len(widths) + 1e-3 * transition
            seen += gradient**2
            seen_pairs += pairs**2
            weight -= 0.1 * gradient / np.sqrt(seen)
            transition -= 0.1 * pairs / np.sqrt(seen_pairs)
    return Field(languages, weight, transition)


def label_words(docs: DataFrame, field: Field) -> DataFrame:
    """Label every word of each whole text with its language, and the text with the most likely one.

    The words' chances come from forward-backward over chains of ``CHAIN`` words; a text's
    language is the one with the greatest mean chance, which is its score.  Returns doc_id (of any
    type, even a struct of the whole row), lang_pred, score and runs: neighbouring words of one
    language as (lang, start, words).

    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    nothing could be learned.  Repeated rows are labelled each; an empty table gives no rows.
    """
    languages = field.languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("words", pa.int32())]))
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            index, inverse = distinct(words)
            emission, counts = field.emissions(words, index), words.counts()
            chains = -(-counts // CHAIN)
            doc = np.repeat(np.arange(len(counts)), chains)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(chains) - chains, chains)
            total = np.zeros((len(counts), len(languages)))
            label = np.zeros(len(words.key), np.int64)
            for k in range(0, len(doc), 2048):
                own = doc[k:k + 2048]
                at = words.first[own] + nth[k:k + 2048] * CHAIN + np.arange(CHAIN)[:, None]
                real = at < words.first[own + 1]
                at = np.where(real, at, 0)
                chance, _ = marginals(emission[inverse[at]], field.transition, real)
                label[at[real]] = chance.argmax(2)[real]
                np.add.at(total, own, (chance * real[:, :, None]).sum(0))
            best = total.argmax(1)
            score = total[np.arange(len(best)), best] / np.maximum(counts, 1)
            turn = np.ones(len(label), bool)
            turn[1:] = label[1:] != label[:-1]
            turn[words.first[:-1][counts > 0]] = True
            at = np.flatnonzero(turn)
            owner = np.searchsorted(words.first, at, "right") - 1
            size = np.diff(np.append(at, len(label)))
            flat = pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()).take(pa.array(label[at])), pa.array((at - words.first[owner]).astype(np.int32)),
                 pa.array(size.astype(np.int32))], fields=list(kind.value_type))
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)), flat, type=kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("letters"), pa.array(languages, pa.string()).take(pa.array(best)),
                 pa.array(np.minimum(score, 1.0)), runs], ["doc_id", "letters", "lang_pred", "score", "runs"])

    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not languages:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<struct<lang:string,start:int,words:int>>").alias("runs"))
    out = rows.mapInArrow(run, result_schema(rows, "doc_id", "letters boolean, lang_pred string, score double, "
                                                             "runs array<struct<lang:string,start:int,words:int>>"))
    return out.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                      F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"), "runs")
