"""Notification texts and JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FENCE = "```"


def alert_text(message_date: Column, display: Column, text: Column) -> Column:
    """Chat-ready alert: bold labels with inline-code values, then the fenced body.

    Each part is null-coalesced first, since a single null would make the whole
    concatenation null.
    """
    return F.concat(
        F.lit("*Date:* `"), F.coalesce(message_date, F.lit("")), F.lit("`\n\n"),
        F.lit("*From:* `"), F.coalesce(display, F.lit("")), F.lit("`\n\n"),
        F.lit(FENCE), F.coalesce(text, F.lit("")), F.lit(FENCE),
    )


def digest_text(heading: str, section: Column, flagged: Column, advisory: str) -> Column:
    """Digest: heading, fenced section, and the advisory when the watched package appears."""
    body = F.concat(F.lit(heading + "\n" + FENCE + "\n"), section, F.lit("\n" + FENCE))
    return F.when(flagged, F.concat(body, F.lit("\n" + advisory))).otherwise(body)


def json_payload(text: Column) -> Column:
    """``{"text": ...}`` with quotes, backslashes and control characters escaped."""
    return F.to_json(F.struct(text.alias("text")))


def report_block(message_date: Column, sender: Column, text: Column) -> Column:
    """One search hit as ``Date:``, ``From:`` and ``Message:`` lines plus a separator line."""
    return F.concat(
        F.lit("Date: "), F.coalesce(message_date, F.lit("")), F.lit("\n"),
        F.lit("From: "), F.coalesce(sender, F.lit("")), F.lit("\n"),
        F.lit("Message: "), F.coalesce(text, F.lit("")), F.lit("\n"),
        F.lit("-" * 40 + "\n"),
    )
