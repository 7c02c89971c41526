"""The alert run's summary line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.time import parse_lookback


def match_summary(ranked: DataFrame, lookback) -> DataFrame:
    """Exactly one row: n, found = n > 0, and the summary sentence.

    ``n`` counts ranked matches before the ledger, so already-alerted ones and
    a message that won under two chats are all counted.  A global aggregate
    returns one row even for empty input.
    """
    label = parse_lookback(lookback).label()
    n = F.count(F.lit(1))
    return ranked.agg(n.alias("n")).select(
        F.col("n"),
        (F.col("n") > 0).alias("found"),
        F.when(F.col("n") > 0, F.concat(F.lit("Found "), F.col("n").cast("string"),
                                        F.lit(f" message(s) matching keywords in the last {label}")))
         .otherwise(F.lit(f"No new messages containing any of the keywords found in the last {label}"))
         .alias("summary"),
    )
