"""Outage notices kept as messages stream in, for reports that late messages may still change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions.time import unix_seconds
from tidings.operators import outages
from tidings.operators.joins import store_rows
from tidings.plans.alerts import matching_messages
from tidings.sinks.partitions import read_partitions, replace_partition

_NOTICES = T.StructType().add("message_id", "long").add("date_ns", "long").add("text", "string").add("sender", "string")
_CLOCK = T.StructType().add("newest", "long")


def start_notice_stream(messages: DataFrame, store, keywords, root: str, checkpoint: str, available_now: bool = True,
                        processing_time: str = "30 minutes"):
    """Keep each micro-batch's keyword matches, with their senders, as a partition of the table at ``root``.

    A batch that is run again after a restart replaces its partition, so no message counts twice.
    """
    def keep(batch: DataFrame, number: int) -> None:
        found = store_rows(matching_messages(batch, keywords), store)
        replace_partition(found.select(*_NOTICES.names), f"{root}/notices", "batch", number)
        replace_partition(batch.agg(F.max(unix_seconds("date_ns")).alias("newest")), f"{root}/clock", "batch", number)

    writer = messages.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of the notices so far; a late notice may have joined two of them."""
    return outages.outage_episodes(read_partitions(spark, f"{root}/notices", _NOTICES, "batch"))


def unanswered_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outages never reported as restored so far; a late restoration takes its outage off the list."""
    newest = read_partitions(spark, f"{root}/clock", _CLOCK, "batch").agg(F.max("newest")).first()[0]
    return outages.unanswered_outages(read_partitions(spark, f"{root}/notices", _NOTICES, "batch"), F.lit(newest).cast("long"))
