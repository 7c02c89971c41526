"""Row filters over messages.

All of them read only ``message`` columns, so Catalyst pushes them below the
joins with the chat and handle tables, and the time filter compares the raw
``date_ns`` column with a literal so that it reaches the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import keyword_match
from tidings.functions.time import cutoff_date_ns, cutoff_seconds


def inbound_only(df: DataFrame) -> DataFrame:
    """Keep messages received (``is_from_me = 0``); a null flag is dropped."""
    return df.filter(F.col("is_from_me") == 0)


def non_empty_text(df: DataFrame) -> DataFrame:
    """Drop null and empty bodies; white-space-only bodies stay."""
    return df.filter(F.col("text").isNotNull() & (F.length("text") > 0))


def match_keywords(df: DataFrame, keywords) -> DataFrame:
    """Keep bodies containing any keyword, ignoring ASCII case; ``%`` and ``_`` are wildcards."""
    return df.filter(keyword_match(F.col("text"), keywords))


def within_lookback(df: DataFrame, now, lookback, day_column: str = "day") -> DataFrame:
    """Keep messages at or after ``floor(now) - lookback``; future rows pass.

    When the table is partitioned by the message's UTC day (a ``day`` date
    column), the same bound is also applied to that column, so whole day
    partitions are skipped at planning time; the exact test stays on
    ``date_ns``.
    """
    bound = cutoff_date_ns(now, lookback)
    out = df.filter(F.col("date_ns") >= F.lit(bound))
    if day_column in df.columns:
        first_day = datetime.fromtimestamp(cutoff_seconds(now, lookback), tz=timezone.utc).date()
        out = out.filter(F.col(day_column) >= F.lit(first_day))
    return out


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per ``message_id``.

    Rows that share an id are exact copies, so keeping any one is exact.  The
    aggregate combines map-side before its shuffle, so even an id repeated
    millions of times leaves each map task as a single row; and its output is
    hash-partitioned by ``message_id``, which the following join with the
    message-chat links reuses instead of shuffling again.
    """
    if "message_id" not in df.columns:
        raise ValueError("distinct_messages needs the message_id column")
    return df.dropDuplicates(["message_id"])
