"""Keyword alerts and keyword search over a message store.

The alert job finds recent inbound messages that mention a keyword, keeps the
newest per raw sender, drops those already in the ledger, collapses a message
that won under two chats into one alert, and renders each alert as a chat
notification.  The search is the same match without ranking, ledger or sender
formatting.  Everything is one lazy plan: the message filters run on the scan
(the time bound is a pushed Parquet predicate), then the joins, then the
ranking aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.render import alert_text, json_payload, report_block
from tidings.functions.text import DEFAULT_KEYWORDS, normalize_sender, parse_keywords
from tidings.functions.time import local_text, parse_lookback, unix_seconds
from tidings.operators.filters import (
    inbound_only,
    match_keywords,
    non_empty_text,
    within_lookback,
)
from tidings.operators.joins import store_rows
from tidings.operators.ranking import (
    distinct_alerts,
    exclude_notified,
    latest_per_sender,
    newest_first,
    with_position,
)
from tidings.operators.summary import match_summary


@dataclass(frozen=True)
class AlertRule:
    """What to look for: keywords, how far back from ``now``, and the display zone."""

    now: object
    keywords: tuple = field(default=DEFAULT_KEYWORDS)
    lookback: object = "1 hour"
    tz: str = "UTC"


def matching_messages(message: DataFrame, keywords, now=None, lookback=None) -> DataFrame:
    """Inbound, non-empty messages that mention a keyword (and, with ``now``, are recent)."""
    rows = match_keywords(non_empty_text(inbound_only(message)), keywords)
    if now is not None:
        rows = within_lookback(rows, now, lookback if lookback is not None else "1 hour")
    return rows


def match_rows(store, keywords, now=None, lookback=None) -> DataFrame:
    """Store rows (one per message and chat) of matching messages, with their raw sender."""
    return store_rows(matching_messages(store.message, keywords, now, lookback), store)


def with_message_date(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``message_date``: the message second as local text in ``tz``."""
    return df.withColumn("message_date", local_text(unix_seconds("date_ns"), tz))


def project_matches(store, rule: AlertRule) -> DataFrame:
    """Every recent match with the alert columns: message_id, sender, service, message_date, text."""
    rows = with_message_date(match_rows(store, rule.keywords, rule.now, rule.lookback), rule.tz)
    return rows.select("message_id", "sender", "service", "message_date", "text")


def keyword_search(store, keywords, lookback, now, tz: str = "UTC") -> DataFrame:
    """Every recent match row, newest first, with a 1-based ``pos``.

    ``keywords`` given as text are split on commas and trimmed; a list is taken as it is.
    An empty list, or text that holds no keyword, is an error; an empty keyword
    in a list matches every text.  A message in two chats appears twice.  Order: ``date_ns`` descending, then
    ``message_id`` descending, then sender ascending with nulls last.
    """
    words = parse_keywords(keywords)
    if isinstance(keywords, str) and not any(words):
        raise ValueError("a search needs at least one keyword")
    rows = with_message_date(match_rows(store, words, now, lookback), tz)
    rows = rows.select("message_id", "sender", "date_ns", "message_date", "text")
    ranked = with_position(rows, [F.col("date_ns").desc(), F.col("message_id").desc(),
                                  F.col("sender").asc_nulls_last()])
    return ranked.select("message_id", "sender", "message_date", "text", "pos")


def search_count_line(n: int) -> str:
    """The search's count line."""
    return f"Found {n} matching messages" if n else "No matching messages found"


def search_report(search: DataFrame) -> DataFrame:
    """Report blocks ``(pos, block)`` for search rows; a null sender prints as ''."""
    return search.select("pos", report_block(F.col("message_date"), F.col("sender"),
                                             F.col("text")).alias("block"))


def ranked_matches(store, rule: AlertRule) -> DataFrame:
    """Each raw sender's newest recent match (service and text carried along)."""
    rows = match_rows(store, rule.keywords, rule.now, rule.lookback)
    return latest_per_sender(rows, carry=("service", "text"))


@dataclass(frozen=True)
class AlertRun:
    """The frames of one alert pass."""

    ranked: DataFrame      # newest match per sender, before the ledger
    remaining: DataFrame   # ranked minus already-alerted ids
    alerts: DataFrame      # one rendered alert per message id
    summary: DataFrame     # one row: n, found, summary


def keyword_alerts(store, ledger_ids: DataFrame, rule: AlertRule) -> AlertRun:
    """The alert pass: rank, exclude the ledger, collapse per id, render.

    ``alerts`` columns: message_id, sender, display, service, message_date,
    text, payload, date_ns.
    """
    return alerts_from_ranked(ranked_matches(store, rule), ledger_ids, rule)


def alerts_from_ranked(ranked: DataFrame, ledger_ids: DataFrame, rule: AlertRule,
                       ranked_count: int | None = None) -> AlertRun:
    """The alert pass after ranking (ranked rows: sender, date_ns, message_id, service, text).

    ``ranked_count``, when known (e.g. the ranking was written), lets the
    ledger probe broadcast the candidate ids after that size check.
    """
    remaining = exclude_notified(ranked, ledger_ids, ranked_count)
    alerts = rendered_alerts(distinct_alerts(remaining, carry=("date_ns", "service", "text")), rule.tz)
    return AlertRun(ranked, remaining, alerts, match_summary(ranked, parse_lookback(rule.lookback)))


def rendered_alerts(rows: DataFrame, tz: str = "UTC", carry: tuple[str, ...] = ()) -> DataFrame:
    """Alerts of rows with message_id, sender, date_ns, service and text; see ``keyword_alerts``."""
    rendered = with_message_date(rows, tz) \
        .withColumn("display", normalize_sender(F.col("sender")))
    rendered = rendered.withColumn(
        "alert_text", alert_text(F.col("message_date"), F.col("display"), F.col("text")))
    return rendered.withColumn("payload", json_payload(F.col("alert_text"))).select(
        "message_id", "sender", "display", "service", "message_date", "text", "payload",
        "date_ns", *carry)


def render_alerts(alerts: DataFrame) -> DataFrame:
    """message_id and the chat-ready alert text."""
    return alerts.select("message_id", alert_text(F.col("message_date"), F.col("display"),
                                                  F.col("text")).alias("alert_text"))


def order_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts newest first: pos, message_id, date_ns."""
    return newest_first(alerts.select("message_id", "date_ns")).select("pos", "message_id",
                                                                        "date_ns")
