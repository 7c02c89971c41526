"""Choosing and removing documents by their ids, without moving the texts of all others."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.session import hadoop_fs, materialize, new_work_dir

#: Keys up to this many are broadcast (some 40 bytes each in memory); more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """text and label of at most ``size`` documents, chosen by hashed id among ``labels`` (doc_id, label).

    Ids and labels alone are read to choose, and only as many as the sample needs are sorted; then
    the chosen texts are fetched and kept in the shared folder.  A null text counts as empty.
    Rows without id or label are never chosen; of rows that share an id, the greatest text is taken.
    """
    known = labels.toDF("doc_id", "label").where("doc_id is not null and label is not null")
    share = (size + 5 * sqrt(size)) / max(known.count(), 1)  # that many rows, five deviations more to be safe
    chosen = known.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= share).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = texts.groupBy("doc_id").agg(F.max(F.struct("text", "label")).alias("best")).select("best.*")
    return materialize(best.repartition(spread))


def counted(keys: DataFrame) -> DataFrame:
    """``keys`` from a table of their own, to be broadcast if their number allows it.

    So texts that are joined with few enough keys stay where they are.
    """
    path = new_work_dir(keys.sparkSession, "keys")
    keys.write.parquet(path)
    keys = keys.sparkSession.read.schema(keys.schema).parquet(path)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def without(docs: DataFrame, key: Column, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not among those of ``gone`` (one column, nulls match nothing)."""
    keys = counted(gone.toDF("removed_key").distinct())
    return docs.join(keys, key == keys["removed_key"], "left_anti")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table that the same run wrote below its own work folder and reads no more."""
    fs, place = hadoop_fs(spark, path)
    fs.delete(place, True)


def result_schema(rows: DataFrame, carried: str, results: str) -> T.StructType:
    """Schema of ``results`` (as DDL) after the column ``carried`` of ``rows``, whatever its type."""
    return T.StructType([rows.schema[carried], *T.StructType.fromDDL(results).fields])
