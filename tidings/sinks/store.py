"""A deduplicated message store table keyed by message id.

The table is partitioned by ranges of ids and, within them, by load (a batch, or one stream
micro-batch).  A load writes only ids that no other load holds yet, and retrying it replaces its
own partitions, so loading the same input again leaves the same store.  Ids grow with arrival, so
a load looks for its ids in the few ranges that it touches, not in the whole store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.sinks.partitions import read_partitions

#: Message ids in a range.
RANGE = 1 << 22


def _parts(spark: SparkSession, root: str) -> DataFrame:
    return read_partitions(spark, root, schemas.MESSAGE, "id_range", "load")


def store_rows(spark: SparkSession, root: str) -> DataFrame:
    """The store: one row per message id."""
    return _parts(spark, root).drop("id_range", "load")


def held_ids(spark: SparkSession, root: str, incoming: DataFrame, load_id: int) -> DataFrame:
    """Ids that other loads hold in the ranges that ``incoming`` touches."""
    ranges = F.floor(F.col("message_id") / RANGE)
    span = incoming.agg(F.min(ranges).alias("first"), F.max(ranges).alias("last")).first()
    return _parts(spark, root).where(F.col("id_range").between(span["first"], span["last"]) & (F.col("load") != load_id)) \
                              .select("message_id")


def ingest(batch: DataFrame, root: str, load_id: int) -> None:
    """Upsert ``batch`` (declared message schema) into the store as load ``load_id``.

    Ids already held by another load are skipped; repeats inside the batch
    collapse to one row.  Retrying the same ``load_id`` replaces that load.
    """
    incoming = batch.select(*schemas.MESSAGE.fieldNames()).distinct()
    held = held_ids(batch.sparkSession, root, batch, load_id).join(incoming.select("message_id"), "message_id", "left_semi")
    fresh = incoming.join(held, "message_id", "left_anti")
    fresh.withColumn("id_range", F.floor(F.col("message_id") / RANGE)).withColumn("load", F.lit(load_id).cast("long")) \
         .write.mode("overwrite").partitionBy("id_range", "load").option("partitionOverwriteMode", "dynamic").parquet(root)


def start_ingest_stream(messages: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True, processing_time: str = "5 minutes"):
    """Load a message stream into the store; each micro-batch is one load keyed by its id.

    The checkpoint records which input files were consumed, so a restart
    resumes after the last committed micro-batch; a micro-batch that is replayed
    after a failure rewrites its own load, and ids already held by other loads
    are skipped, so the store ends up the same.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, root, batch_id)

    writer = messages.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()
