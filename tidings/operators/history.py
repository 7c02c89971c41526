"""Replay of half-hourly polling over a message history.

Polling at ticks ``T = start + k * period`` alerts, at each tick, each raw
sender's newest match among the rows visible then (``T - lookback <= t < T``),
unless that id was alerted at an earlier tick.  Ranking ignores earlier
alerts, so an id's alert tick is simply the first tick at which it wins its
sender's group.  Each row is visible at about ``lookback / period`` ticks, so
the replay expands every match to those ticks (a sliding window), takes the
winner per (tick, sender) with a map-side-combining aggregate, and keeps the
earliest tick per id.  The work grows linearly with the matches and a busy
sender never lands in one task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.time import to_instant, unix_seconds

REPLAY_START = datetime(2024, 1, 1, 0, 30, tzinfo=timezone.utc)
REPLAY_END = datetime(2024, 4, 1, 0, 0, tzinfo=timezone.utc)
SPAN_START = datetime(2024, 1, 1, 0, 0, tzinfo=timezone.utc)


def _floor_div(x: Column, d: int) -> Column:
    return F.floor(x.cast("decimal(20,0)") / F.lit(d)).cast("long")


def first_alerts(rows: DataFrame, start, end, period_s: int = 1800, lookback_s: int = 3600,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Every message that polling from tick ``start`` to tick ``end`` alerts, once.

    ``rows`` are match rows with ``message_id``, ``sender`` and ``date_ns``; ``carry`` names
    further columns of the message to return.  Returns message_id, sender (at the first tick,
    the smallest that is not null), date_ns, alerted_at_s (the tick in unix seconds), carry.
    """
    s0 = int(to_instant(start).timestamp())
    last_k = (int(to_instant(end).timestamp()) - s0) // period_s
    t = unix_seconds("date_ns")
    k_lo = F.greatest(_floor_div(t - F.lit(s0), period_s) + 1, F.lit(0))
    k_hi = F.least(_floor_div(t + F.lit(lookback_s - s0), period_s), F.lit(last_k))
    visible = rows.select("message_id", "sender", "date_ns", *carry, k_lo.alias("k_lo"), k_hi.alias("k_hi")) \
        .filter(F.col("k_lo") <= F.col("k_hi"))
    at_ticks = visible.select("message_id", "sender", "date_ns", *carry,
                              F.explode(F.sequence("k_lo", "k_hi")).alias("k"))
    winners = at_ticks.groupBy("k", "sender").agg(
        F.max(F.struct("date_ns", "message_id", *carry)).alias("w"))
    first = F.min(F.struct("k", F.col("sender").isNull(), "sender", "w")).alias("f")
    found = winners.groupBy(F.col("w.message_id").alias("message_id")).agg(first)
    return found.select("message_id", "f.sender", "f.w.date_ns",
                        (F.lit(s0) + F.col("f.k") * F.lit(period_s)).alias("alerted_at_s"),
                        *[f"f.w.{c}" for c in carry])


def replay_alerts(rows: DataFrame, start=REPLAY_START, end=REPLAY_END, period_s: int = 1800,
                  lookback_s: int = 3600) -> DataFrame:
    """message_id and alerted_at (the tick, as a UTC timestamp) of every replayed alert."""
    return first_alerts(rows, start, end, period_s, lookback_s).select(
        "message_id", F.timestamp_seconds("alerted_at_s").alias("alerted_at"))


def alert_latency(rows: DataFrame) -> DataFrame:
    """Per alert that polling the match ``rows`` gives: seconds from the message to its poll."""
    return first_alerts(rows, REPLAY_START, REPLAY_END).select(
        "message_id", (F.col("alerted_at_s") - unix_seconds("date_ns")).alias("latency_s"))


def approx_latency_quantiles(latency: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row: approximate p50, p90 and p99 of ``latency_s`` (nulls for no input).

    ``percentile_approx`` keeps a mergeable quantile sketch per partition; with
    accuracy 10,000 the rank error is at most n / 10,000.
    """
    q = F.percentile_approx("latency_s", [0.5, 0.9, 0.99], accuracy)
    return latency.agg(q.alias("q")).select(
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"))


def superseded_matches(matches: DataFrame, alerts: DataFrame, span_start=SPAN_START,
                       span_end=REPLAY_END) -> DataFrame:
    """Matched messages with ``span_start <= t < span_end`` that polling never alerted."""
    lo = int(to_instant(span_start).timestamp())
    hi = int(to_instant(span_end).timestamp())
    t = unix_seconds("date_ns")
    inside = matches.select("message_id", "date_ns").filter((t >= lo) & (t < hi)) \
        .distinct()
    return inside.join(alerts.select("message_id"), "message_id", "left_anti")
