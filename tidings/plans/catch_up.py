"""Catching up after a pause: every missed alert poll, in order, with lasting state.

The polls run in blocks of consecutive ones, each block in one plan.  A block writes its alerts,
merges its notifications into the outbox and, last, appends to the ledger, in one partition.  So
the ledger alone tells where to go on: a run that stopped half-way repeats its unfinished block,
which gives the same alerts, keys and partitions again.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions.render import alert_text
from tidings.functions.time import APPLE_EPOCH_OFFSET, NANOS, cutoff_seconds, to_instant
from tidings.operators.history import first_alerts
from tidings.operators.ranking import exclude_notified
from tidings.plans.alerts import match_rows, rendered_alerts
from tidings.sinks.ledger import BATCH_PERIOD_S, Ledger, batch_for
from tidings.sinks.outbox import Outbox, alert_keys
from tidings.sinks.partitions import read_partitions, replace_partition

#: Polls of a block: a week of half-hourly ones.
BLOCK = 336
_ALERTS = T.StructType([T.StructField("message_id", T.LongType()), T.StructField("batch_id", T.LongType()),
                        T.StructField("sender", T.StringType()), T.StructField("alert_text", T.StringType()),
                        T.StructField("payload", T.StringType())])


def poll_alerts(store, ledger: Ledger, first: int, last: int, origin: datetime, keywords, lookback, tz: str = "UTC") -> DataFrame:
    """The alerts of polls ``first`` to ``last``: message_id, batch_id (its poll), sender, alert_text, payload.

    Poll 1 is at ``origin`` and the others follow each half an hour.  Only messages that one of
    the polls can see are read.
    """
    start, end = (to_instant(origin) + timedelta(seconds=(batch - 1) * BATCH_PERIOD_S) for batch in (first, last))
    oldest = cutoff_seconds(start, lookback)
    as_date_ns = lambda second: (second - APPLE_EPOCH_OFFSET) * NANOS
    seen = store.message.where(F.col("date_ns").between(as_date_ns(oldest), as_date_ns(int(end.timestamp()))))
    rows = match_rows(type(store)(seen, store.handle, store.chat, store.chat_message_join), keywords)
    found = first_alerts(rows, start, end, BATCH_PERIOD_S, int(start.timestamp()) - oldest, carry=("service", "text"))
    fresh = rendered_alerts(exclude_notified(found, ledger.ids()), tz, carry=("alerted_at_s",))
    poll = F.floor((F.col("alerted_at_s") - int(to_instant(origin).timestamp())) / BATCH_PERIOD_S) + 1
    return fresh.select("message_id", poll.alias("batch_id"), "sender",
                        alert_text(F.col("message_date"), F.col("display"), F.col("text")).alias("alert_text"), "payload")


def catch_up_alerts(store, ledger: Ledger, outbox: Outbox, alerts_root: str, now, origin: datetime, keywords, lookback,
                    tz: str = "UTC", block: int = BLOCK) -> DataFrame:
    """Run every poll after the ledger's last up to ``now``; returns the alerts of these polls.

    Alerts are queued in ``outbox``, recorded in ``ledger`` and kept at ``alerts_root``.  Calling
    it again, also after a failure, goes on where the ledger ends and repeats no alert.
    """
    done = ledger.rows().agg(F.max("batch_id")).first()[0] or 0
    for first in range(done + 1, batch_for(now, origin) + 1, block):
        last = min(first + block - 1, batch_for(now, origin))
        fresh = replace_partition(poll_alerts(store, ledger, first, last, origin, keywords, lookback, tz), alerts_root, "first_poll", first)
        outbox.upsert(alert_keys(fresh))
        ledger.append(fresh, last)
    return read_partitions(outbox.spark, alerts_root, _ALERTS, "first_poll").where(F.col("first_poll") > done).drop("first_poll", "payload")
