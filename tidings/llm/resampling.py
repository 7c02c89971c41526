"""Draws documents that resemble a target set, by importance weights of hashed word runs.

Words are found a batch at a time: the texts are joined with a separator, one regular
expression runs over the whole, and a search among the separators' places tells which document
each word is in, so that no run of words crosses from one document into the next.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.words import slices
from tidings.operators.ranking import with_position
from tidings.session import materialize

#: Stands between two texts; a word is a run of digits, small letters and characters beyond ASCII.
BETWEEN = b"\x00"
WORD = re.compile(rb"\x00|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and blanks the separator where a text itself holds it.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\x00", b"abcdefghijklmnopqrstuvwxyz ")


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, hashed into ``buckets``."""

    longest: int = 1
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document and bucket of every feature of a batch, and the words of each document."""
        found = WORD.findall(BETWEEN.join([text.encode().translate(PLAIN) for text in texts.to_pylist()]))
        words = list(dict.fromkeys([BETWEEN, *found]))  # each different word of the batch, numbered
        code = dict(zip(words, range(len(words))))
        word = np.fromiter(map(code.__getitem__, found), np.int64, len(found))
        real = np.flatnonzero(word)
        doc = np.searchsorted(np.flatnonzero(word == 0), real)
        word, hashed = word[real], np.array([crc32(w) for w in words], np.int64)
        docs, buckets = [doc], [hashed[word] % self.buckets]
        run, last = word, hashed
        for size in range(2, self.longest + 1):
            pair = run[:-1] * len(words) + word[size - 1:]
            different, run = np.unique(pair, return_inverse=True)
            last = np.array([crc32(b" " + words[p % len(words)], int(last[p // len(words)])) for p in different.tolist()], np.int64)
            whole = doc[:len(run)] == doc[size - 1:]
            docs.append(doc[:len(run)][whole])
            buckets.append(last[run[whole]] % self.buckets)
        return np.concatenate(docs), np.concatenate(buckets), np.bincount(doc, minlength=len(texts))

    def counts(self, table: DataFrame) -> np.ndarray:
        """Features in each bucket over all texts; a task sends one row for each bucket it met."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(self.buckets, np.int64)
            for batch in slices(batches):
                total += np.bincount(self.of(batch.column("text"))[1], minlength=self.buckets)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

        rows = table.select("text").where("text is not null").mapInArrow(run, "bucket long, n long") \
                    .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(self.buckets, np.int64)
        total[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
        return total


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Smoothed log-ratio of each bucket's share in the target and in the raw texts, in thousandths."""
    raw, target, buckets = raw.astype(float), target.astype(float), len(raw)
    ratio = (target + 1) * (raw.sum() + buckets) / ((raw + 1) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, features: Features) -> DataFrame:
    """doc_id, n_words, n_features and weight (the floored mean gain of its features) of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc, bucket, words = features.of(batch.column("text"))
            n = np.bincount(doc, minlength=batch.num_rows)
            total = np.bincount(doc, gains[bucket], batch.num_rows).astype(np.int64)  # exact below 2**53
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             features: Features = Features()) -> DataFrame:
    """Draw ``percent`` % of the documents without replacement, likelier the more they resemble ``target``.

    A document's score is its weight plus Gumbel noise, drawn from ``seed`` and the doc_id; the
    highest scores are drawn, ties going to the smaller doc_id.  Only documents of at least
    ``least_words`` words take part.  Returns doc_id, n_features, weight, score and rank (null
    unless drawn) of every document.

    A null text counts as empty; a text without words has weight 0.  Repeated rows count as
    documents of their own; rows without doc_id share one draw; without rows there is no result.
    With an empty target the weights only favour rare words.
    """
    gains = bucket_gains(features.counts(docs), features.counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance))).cast("long")
    takes_part = F.col("n_words") >= least_words
    scored = weigh(docs, gains, features).withColumn("score", F.col("weight") + noise).withColumn("takes_part", takes_part)
    # The sort reads its input twice, first for the bounds of its ranges: don't weigh the texts again.
    placed = with_position(materialize(scored), [F.col("takes_part").desc(), F.col("score").desc(), F.col("doc_id")], "place")
    drawn = placed.where("takes_part").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("takes_part") & (F.col("place") <= drawn), F.col("place").cast("long")).alias("rank"))
