"""Contiguous shards of near-equal byte size, cut from global prefix sums of document sizes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import materialize

#: Bytes that a document adds to a shard besides its text (its length field).
ROW_BYTES = 8


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of a partition and sum the sizes before each."""
    rows = total = 0
    for batch in batches:
        size = batch.column("size").to_numpy()
        before = total + np.cumsum(size) - size
        place = rows + np.arange(len(size), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before), pa.array(place)],
                                         [*batch.schema.names, "before", "place"])
        rows, total = rows + len(size), total + int(size.sum())


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Deal documents, in ascending ``doc_id``, to contiguous shards of near-equal bytes.

    Sizes are summed within range partitions; each partition's total (one row a partition)
    gives the sum of all before it.  A document belongs to the shard whose equal share of the
    bytes holds its middle, so a shard is off its target by one document at most.

    A null text has no bytes but still ``ROW_BYTES``; a null ``doc_id`` comes first; rows that
    are equal in ``doc_id`` stay in order of checksum and size.  An empty table gives no rows.
    Returns doc_id, size, text_crc32, shard, slot (position in the shard, from 0).
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sizes = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    order = [F.col("doc_id").asc_nulls_first(), "text_crc32", "size"]
    ranged = sizes.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "doc_id long, size long, text_crc32 long, before long, place long"
    ranged = ranged.withColumn("doc_id", F.col("doc_id").cast("long"))
    # The bounds of the ranges come from a sample: both reads below need the same partitions.
    placed = materialize(ranged.mapInArrow(_running, schema).withColumn("part", F.spark_partition_id()))
    totals = placed.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("rows")) \
                   .orderBy("part").collect()  # one row a partition
    offsets, size, rows = [], 0, 0
    for t in totals:
        offsets.append((t["part"], size, rows))
        size, rows = size + t["size"], rows + t["rows"]
    offset = F.broadcast(docs.sparkSession.createDataFrame(offsets, "part int, size_before long, rows_before long"))
    middle = F.col("before") + F.col("size_before") + F.col("size") / 2
    placed = placed.join(offset, "part").select(
        "doc_id", "size", "text_crc32", (F.col("place") + F.col("rows_before")).alias("place"),
        F.least(F.floor(middle * shards / max(size, 1)), F.lit(shards - 1)).cast("int").alias("shard"))
    firsts = F.broadcast(placed.groupBy("shard").agg(F.min("place").alias("first")))  # one row a shard
    return placed.join(firsts, "shard").select("doc_id", "size", "text_crc32", "shard",
                                               (F.col("place") - F.col("first")).alias("slot"))
