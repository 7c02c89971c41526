"""Newest match per sender, ledger exclusion, per-id collapse and global positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidings.session import materialize


def latest_per_sender(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each raw sender's newest row: largest ``date_ns``, ties to the higher ``message_id``.

    All null senders form one group.  Written as ``max(struct(date_ns,
    message_id, ...))`` per sender: the aggregate runs partially on every map
    task, so a sender that owns a third of all rows still contributes one row
    per task to the shuffle.  ``carry`` names extra columns returned with the
    winner (they are compared only on exact ties of time and id, which means
    the same message).
    """
    best = F.max(F.struct("date_ns", "message_id", *carry)).alias("best")
    return rows.groupBy("sender").agg(best).select(
        "sender", "best.date_ns", "best.message_id", *[f"best.{c}" for c in carry])


# Candidate ids up to this many are broadcast into the ledger probe (8 bytes each).
BROADCAST_CANDIDATES = 2_000_000


def exclude_notified(latest: DataFrame, ledger_ids: DataFrame,
                     candidate_count: int | None = None) -> DataFrame:
    """Drop rows whose message id is already in the ledger; nothing older is promoted.

    The ledger is never pruned and grows with history, while the candidates
    are one row per sender.  So the ledger is probed with the candidate ids (a
    left-semi join) and only the few hits are anti-joined back.  When the
    caller knows the number of candidates and it is within
    ``BROADCAST_CANDIDATES``, the ids are broadcast, so the ledger is scanned
    but never shuffled; otherwise adaptive execution picks the join from
    runtime sizes.
    """
    cand_ids = latest.select("message_id")
    if candidate_count is not None and candidate_count <= BROADCAST_CANDIDATES:
        cand_ids = F.broadcast(cand_ids)
    hits = ledger_ids.select("message_id").join(cand_ids, "message_id", "left_semi").distinct()
    return latest.join(hits, "message_id", "left_anti")


def distinct_alerts(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per message id; sender = smallest non-null sender by code point, else null.

    ``carry`` columns are constant per id (they come from the message row).
    """
    aggs = [F.min("sender").alias("sender")] + [F.max(c).alias(c) for c in carry]
    return df.groupBy("message_id").agg(*aggs)


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based global position in ``order`` without funnelling rows through one task.

    The rows are range-partitioned on the order and sorted inside each
    partition; a monotonically increasing id then numbers rows within their
    partition.  That numbering is checkpointed, because the range bounds come
    from sampling and both branches below must see the same partitions.
    Per-partition counts (one row per partition, a size bounded by the
    partition count) are turned into offsets and broadcast back.
    """
    # An explicit partition count keeps adaptive execution from coalescing the
    # two reads of this exchange differently.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("__part", F.shiftright("__mid", 33)) \
                   .withColumn("__local", F.col("__mid") - F.shiftleft("__part", 33))
    tagged = materialize(tagged)
    counts = tagged.groupBy("__part").agg(F.count("*").alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(
            Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__part", "__offset")
    out = tagged.join(F.broadcast(offsets), "__part")
    return out.withColumn(name, (F.col("__offset") + F.col("__local") + 1).cast("int")) \
              .drop("__mid", "__part", "__local", "__offset")


def newest_first(alerts: DataFrame) -> DataFrame:
    """Alerts with ``pos`` by ``date_ns`` descending, then ``message_id`` descending."""
    return with_position(alerts, [F.col("date_ns").desc(), F.col("message_id").desc()])
