"""Ranked search over a stored word index, which grows with each load of messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions.text import fold_ascii
from tidings.operators.filters import distinct_messages
from tidings.sinks.partitions import next_value, read_partitions, replace_partition

#: White space and ASCII punctuation, which separate words.
_BETWEEN = r"[ \t\n\r!-/:-@\[-`{-~]+"
#: Parts of the index by word; a search reads only those of its own words.
PARTS = 64
#: How soon repeated words stop adding to a score, and how much long messages are discounted.
SATURATION, LENGTH = 1.2, 0.75

_MESSAGES = T.StructType().add("message_id", "long").add("text", "string").add("n_words", "integer")
_WORDS = T.StructType().add("word", "string").add("message_id", "long").add("n_words", "integer").add("times", "long")


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z in lower case."""
    return F.filter(F.split(fold_ascii(text), _BETWEEN), lambda w: w != "")


def count_words(messages: DataFrame) -> DataFrame:
    """Each different word of a message (message_id, words, n_words) and how often it occurs there.

    Equal words stand together once a message's words are sorted, so each row is counted by itself.
    """
    ordered = messages.select("message_id", "n_words", F.array_sort("words").alias("ordered"))
    begins = F.filter(F.sequence(F.lit(0), F.size("ordered") - 1),
                      lambda i: (i < F.size("ordered")) & ((i == 0) | (F.get("ordered", i) != F.get("ordered", i - 1))))
    found = F.transform("begins", lambda at, i: F.struct(
        F.get("ordered", at).alias("word"),
        (F.coalesce(F.get("begins", i + 1), F.size("ordered")) - at).cast("long").alias("times")))
    return ordered.withColumn("begins", begins).select("message_id", "n_words", F.inline(found))


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS))


def extend_index(messages: DataFrame, root: str) -> None:
    """Add the ``messages`` (message_id, text) that the index at ``root`` does not have yet.

    A message's words are counted in its own row, and the tasks that write are dealt by size, so a
    task's memory does not grow with the load.  The words are written before the messages.  A load
    that fails in between is not searched, and the next one takes its place.
    """
    spark = messages.sparkSession
    load = next_value(spark, f"{root}/messages", "load")
    known = read_partitions(spark, f"{root}/messages", _MESSAGES, "load").select("message_id")
    new = distinct_messages(messages.select("message_id", "text")).join(known, "message_id", "left_anti")
    split = new.withColumn("words", words_of(F.col("text"))).withColumn("n_words", F.size("words"))
    count_words(split).select("word", "message_id", "n_words", "times", _part(F.col("word")).alias("part"), F.lit(load).cast("long").alias("load")) \
           .hint("rebalance", "part") \
           .write.mode("overwrite").partitionBy("part", "load").option("partitionOverwriteMode", "dynamic").parquet(f"{root}/words")
    replace_partition(split.select("message_id", "text", "n_words"), f"{root}/messages", "load", load)


def search_index(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Every indexed message with a word of ``query``: message_id, text and its relevance (BM25).

    Rare words weigh more, and repeated ones ever less.  Case and order of the query's words do
    not matter, nor does the number of loads that built the index.
    """
    messages = read_partitions(spark, f"{root}/messages", _MESSAGES, "load")
    asked = spark.range(1).select(F.explode(F.array_distinct(words_of(F.lit(query)))).alias("word"))
    terms = [(r.word, r.part) for r in asked.select("word", _part(F.col("word")).alias("part")).collect()]
    found = read_partitions(spark, f"{root}/words", _WORDS, "part", "load") \
        .where(F.col("part").isin([p for _, p in terms]) & F.col("word").isin([w for w, _ in terms])) \
        .join(messages.select("message_id", "load", "text"), ["message_id", "load"])
    total = messages.agg(F.count("*").alias("all"), F.avg("n_words").alias("mean")).first()
    having = found.groupBy("word").agg(F.count("*").alias("having"))
    rarity = F.log(1 + (total["all"] - F.col("having") + 0.5) / (F.col("having") + 0.5))
    long = 1 - LENGTH + LENGTH * F.col("n_words") / F.lit(total["mean"] or 1.0)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * long)
    return found.join(having, "word").groupBy("message_id").agg(F.first("text").alias("text"), F.sum(weight).alias("score"))
