"""The ledger of alerted message ids.

The ledger is append-only and never pruned.  History tables (for example the
ledger a previous system left behind) are read as they are; this library adds
one partition per alert batch to a table of its own, so appending the same batch
again replaces that batch instead of adding duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions.time import to_instant
from tidings.sinks.partitions import read_partitions, replace_partition
from tidings.sources.store import read_ledger

BATCH_PERIOD_S = 1800


def batch_for(now, origin, period_s: int = BATCH_PERIOD_S) -> int:
    """The batch id of a run at ``now``: 30-minute periods since ``origin``, the first being 1."""
    return int((to_instant(now) - to_instant(origin)).total_seconds() // period_s) + 1


class Ledger:
    """History tables plus the batches this library appended below ``root``."""

    def __init__(self, spark: SparkSession, history: list[str] | str | None = None,
                 root: str | None = None):
        self.spark = spark
        self.history = [history] if isinstance(history, str) else list(history or [])
        self.root = root

    def rows(self, before_batch: int | None = None, except_batch: int | None = None) -> DataFrame:
        """Ledger rows: all of history, and the appended batches except ``except_batch``."""
        hist = read_ledger(self.spark, self.history)
        if self.root is not None:
            appended = read_partitions(self.spark, self.root, schemas.LEDGER, "run")
            if except_batch is not None:
                appended = appended.filter(F.col("run") != except_batch)
            hist = hist.unionByName(appended.drop("run"))
        if before_batch is not None:
            hist = hist.filter(F.col("batch_id") < before_batch)
        return hist

    def ids(self, **kw) -> DataFrame:
        """Distinct alerted ids."""
        return self.rows(**kw).select("message_id").distinct()

    def append(self, alerts: DataFrame, batch_id: int) -> None:
        """Record the alerted ids of ``alerts`` as what the run ``batch_id`` appended (one row per id).

        A run that stands for several polls gives each alert its own ``batch_id`` column.
        """
        if self.root is None:
            raise ValueError("this ledger has no root to append to")
        batch = F.col("batch_id") if "batch_id" in alerts.columns else F.lit(batch_id).cast("long")
        rows = alerts.groupBy("message_id").agg(F.min(batch).alias("batch_id"))
        replace_partition(rows, self.root, "run", batch_id)


def compact_ledger(ledger_rows: DataFrame) -> DataFrame:
    """One row per alerted id: first_batch = smallest batch, appends = number of rows."""
    return ledger_rows.groupBy("message_id").agg(
        F.min("batch_id").alias("first_batch"), F.count("*").alias("appends"))


def write_compacted(ledger_rows: DataFrame, target: str) -> DataFrame:
    """Write the compacted ledger to ``target`` and return it read back.

    The source is left untouched; a caller switches readers to ``target`` only
    after this returns, i.e. after Spark committed the complete copy.
    """
    compact_ledger(ledger_rows).write.mode("errorifexists").parquet(target)
    return ledger_rows.sparkSession.read.parquet(target)
