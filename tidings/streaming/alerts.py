"""Keyword alerts on a message stream (the scheduled alert job, run continuously).

Ranking cannot run on a stream directly (and ranking a micro-batch alone would
let a late, older match alert), so each micro-batch is handled in
``foreachBatch``:

1. the batch's matches are appended to a candidates table partitioned by UTC
   day, so later batches read only the days inside the lookback (a replayed
   batch appends copies, which the pass removes like any repeated row);
2. the clock gives the polls that the batch stands for, from the one after the
   last batch's to ``now``; they are stored, so a replayed batch reuses them;
3. every one of those polls is run over the candidates, in one plan, against the
   ledger history plus the stream's ledger rows of *earlier* batches.  So a
   batch that spans many periods, as after a pause, alerts like polling would;
4. the batch's alerts and ledger rows are written as partitions keyed by
   the batch id, and its notifications are merged into the outbox by key, so a
   replay neither alerts twice nor changes what earlier batches see.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings import schemas
from tidings.functions.text import DEFAULT_KEYWORDS
from tidings.functions.time import cutoff_seconds, day_of_seconds, local_text, to_instant, unix_seconds
from tidings.operators.filters import inbound_only, match_keywords, non_empty_text
from tidings.operators.history import first_alerts
from tidings.operators.ranking import exclude_notified
from tidings.plans.alerts import match_rows, rendered_alerts
from tidings.session import path_exists
from tidings.sinks.ledger import batch_for
from tidings.sinks.outbox import Outbox, alert_keys
from tidings.sinks.partitions import read_partitions, replace_partition
from tidings.sources.store import read_ledger

# Given the batch's matches and the last poll before it, the first and last poll of the batch.
Clock = Callable[[DataFrame, datetime | None], tuple[datetime, datetime]]
PERIOD_S = 1800

_CANDIDATES = T.StructType([*schemas.MESSAGE.fields, T.StructField("day", T.DateType())])
_POLLS = T.StructType([T.StructField("start", T.StringType()), T.StructField("now", T.StringType())])


def wall_clock(_matches: DataFrame, previous: datetime | None) -> tuple[datetime, datetime]:
    """Processing time: polls every period up to now, from the first after the last batch's."""
    now = datetime.now(timezone.utc).replace(microsecond=0)
    missed = int((now - previous).total_seconds() - 1) // PERIOD_S if previous else 0
    return now - timedelta(seconds=max(missed, 0) * PERIOD_S), now


def event_clock(period_s: int = PERIOD_S, ahead: timedelta = timedelta(days=1),
                since: datetime | None = None) -> Clock:
    """Data time: the polls that the batch's own matches fall into (never moving backwards).

    Useful to replay history through the stream.  Matches dated more than ``ahead`` of the
    wall clock are wrong and do not move the time; nor do those before ``since``, when polling
    began.
    """
    def clock(matches: DataFrame, previous: datetime | None) -> tuple[datetime, datetime]:
        second = unix_seconds("date_ns")
        latest = int((datetime.now(timezone.utc) + ahead).timestamp())
        earliest = int(since.timestamp()) if since else 0
        span = matches.filter((second >= earliest) & (second <= latest)).agg(F.min(second).alias("lo"), F.max(second).alias("hi")).first()
        after = lambda s: datetime.fromtimestamp((s // period_s + 1) * period_s, tz=timezone.utc)
        if span.hi is None:
            start = previous or datetime(1970, 1, 1, tzinfo=timezone.utc)
            return start, start
        if previous is None:
            return after(span.lo), after(span.hi)
        now = max(previous, after(span.hi))
        return min(previous + timedelta(seconds=period_s), now), now
    return clock


_ALERT = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("sender", T.StringType()),
    T.StructField("display", T.StringType()), T.StructField("service", T.StringType()),
    T.StructField("message_date", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("payload", T.StringType()), T.StructField("date_ns", T.LongType()),
    T.StructField("alerted_at", T.StringType()), T.StructField("epoch", T.LongType())])


class StreamAlerts:
    """State folders and the ``foreachBatch`` handler of one alert stream."""

    def __init__(self, spark: SparkSession, store, work: str, ledger_history=None,
                 keywords=DEFAULT_KEYWORDS, lookback="1 hour", tz: str = "UTC",
                 clock: Clock = wall_clock,
                 ledger_origin=datetime(2024, 1, 1, tzinfo=timezone.utc)):
        self.spark = spark
        self.store = store
        self.work = work.rstrip("/")
        self.history = ledger_history or []
        self.keywords = keywords
        self.lookback = lookback
        self.tz = tz
        self.clock = clock
        self.origin = ledger_origin

    def _dir(self, name: str) -> str:
        return f"{self.work}/{name}"

    def _stored_polls(self, batch_id: int) -> tuple[datetime, datetime] | None:
        row = read_partitions(self.spark, self._dir("polls"), _POLLS, "epoch").where(F.col("epoch") == batch_id).first()
        return (to_instant(row.start), to_instant(row.now)) if row else None

    def _polls(self, matches: DataFrame, batch_id: int) -> tuple[datetime, datetime]:
        stored = self._stored_polls(batch_id)
        if stored is not None:
            return stored
        last = self._stored_polls(batch_id - 1)
        start, now = self.clock(matches, last[1] if last else None)
        replace_partition(self.spark.createDataFrame([(start.isoformat(), now.isoformat())], _POLLS),
                          self._dir("polls"), "epoch", batch_id)
        return start, now

    def _candidates(self, now: datetime) -> DataFrame:
        path = self._dir("candidates")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schemas.MESSAGE)
        first_day = (datetime.fromtimestamp(cutoff_seconds(now, self.lookback), tz=timezone.utc)
                     - timedelta(days=1)).date()
        return self.spark.read.schema(_CANDIDATES).parquet(path) \
            .filter(F.col("day") >= F.lit(first_day)).drop("day")

    def _earlier_ledger(self, batch_id: int) -> DataFrame:
        own = read_partitions(self.spark, self._dir("ledger"), schemas.LEDGER, "epoch").filter(F.col("epoch") < batch_id)
        history = read_ledger(self.spark, self.history)
        return history.select("message_id").unionByName(own.select("message_id"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        matches = match_keywords(non_empty_text(inbound_only(batch)), self.keywords) \
            .select(*schemas.MESSAGE.fieldNames())
        matches.withColumn("day", day_of_seconds(unix_seconds("date_ns"))) \
            .write.mode("append").partitionBy("day").parquet(self._dir("candidates"))
        start, now = self._polls(matches, batch_id)
        store = type(self.store)(self._candidates(start), self.store.handle, self.store.chat,
                                 self.store.chat_message_join)
        lookback_s = int(now.timestamp()) - cutoff_seconds(now, self.lookback)
        fired = first_alerts(match_rows(store, self.keywords), start, now, PERIOD_S, lookback_s,
                             carry=("service", "text"))
        fired = replace_partition(fired, self._dir("fired"), "epoch", batch_id)
        fresh = exclude_notified(fired, self._earlier_ledger(batch_id), fired.count())
        stamped = rendered_alerts(fresh, self.tz, carry=("alerted_at_s",)) \
            .withColumn("alerted_at", F.translate(local_text(F.col("alerted_at_s"), "UTC"), " ", "T")).drop("alerted_at_s")
        written = replace_partition(stamped, self._dir("alerts"), "epoch", batch_id)
        Outbox(spark, self._dir("outbox")).upsert(alert_keys(written))
        period = batch_for(now, self.origin)
        replace_partition(written.select("message_id", F.lit(period).cast("long").alias("batch_id")),
                          self._dir("ledger"), "epoch", batch_id)

    def start(self, messages: DataFrame, available_now: bool = True,
              processing_time: str = "30 minutes"):
        writer = messages.writeStream.foreachBatch(self.handle) \
            .option("checkpointLocation", self._dir("checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime=processing_time)
        return writer.start()

    def alerts(self) -> DataFrame:
        """Every alert sent so far, with the batch that sent it."""
        return read_partitions(self.spark, self._dir("alerts"), _ALERT, "epoch")
