"""Outage notices: the planned interruptions that their texts announce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidings.functions.time import NANOS, day_of_seconds, unix_seconds
from tidings.operators.filters import distinct_messages

_DATE, _CLOCK = r"(\d\d)/(\d\d)", r"(\d{1,2}):(\d\d)"
#: "... in PLACE from 9:00 to 17:30 on 05/03", as it reads after an " in".
_PLACE_FIRST = rf"(?s)^ (.+?) from {_CLOCK} to {_CLOCK} on {_DATE}"
#: "... on 05/03 9:00-17:30 in PLACE & ..."
_DATE_FIRST = rf" on {_DATE} {_CLOCK}-{_CLOCK} in (.+?) &"
#: An " in" before a place, unless the word belongs to the place itself ("Drive in from 9:00 to ...").
_IN = r" in(?= (?!from \d{1,2}:\d\d to \d))"
#: A date in the next so many years exists: leap days are up to eight years apart.
_YEARS = 8


def _date_from(day: Column, month: Column, first: Column) -> Column:
    """The first date with this day and month on or after ``first``; null if there is none."""
    dates = F.transform(F.sequence(F.lit(0), F.lit(_YEARS)), lambda k: F.concat_ws(
        "-", (F.year(first) + k).cast("string"), month, day).try_cast("date"))
    return F.array_min(F.filter(dates, lambda d: d >= first))


def announcements(messages: DataFrame, *carry: str) -> DataFrame:
    """Every planned outage in the texts of ``messages`` (message_id, date_ns, text).

    Returns message_id, place, starts_at, ends_at and the columns named by ``carry``.  A text may
    announce several outages; what it repeats counts once.  Notices give day and month, so the
    year makes it the first such date on or after the message's own (UTC).  Times are read as UTC,
    and an end that is not after the start falls on the next day.  Impossible dates and times
    announce nothing, nor do messages from before the store's first full day, whose time is unknown.
    """
    dated = messages.where(F.col("date_ns") >= 86400 * NANOS)
    place_first = F.transform(F.slice(F.split("text", _IN), 2, 1 << 30), lambda part: F.struct(
        F.regexp_extract(part, _PLACE_FIRST, 1).alias("place"),
        *[F.regexp_extract(part, _PLACE_FIRST, k).alias(name) for k, name in enumerate(("h1", "m1", "h2", "m2", "day", "month"), 2)]))
    date_first = F.transform(F.regexp_extract_all("text", F.lit(f"(?s){_DATE_FIRST}(?= )"), F.lit(0)), lambda part: F.struct(
        F.regexp_extract(part, f"(?s){_DATE_FIRST}$", 7).alias("place"),
        *[F.regexp_extract(part, f"(?s){_DATE_FIRST}$", k).alias(name) for k, name in ((3, "h1"), (4, "m1"), (5, "h2"), (6, "m2"), (1, "day"), (2, "month"))]))
    found = dated.select("message_id", *carry, day_of_seconds(unix_seconds("date_ns")).alias("sent"),
                         F.explode(F.array_distinct(F.concat(place_first, date_first))).alias("a")).where("a.place != ''")
    number = lambda name: F.col(f"a.{name}").try_cast("int")
    timed = found.where((number("h1") < 24) & (number("h2") < 24) & (number("m1") < 60) & (number("m2") < 60)) \
                 .withColumn("date", _date_from(F.col("a.day"), F.col("a.month"), F.col("sent"))).where("date is not null")
    start, end = (number(f"h{k}") * 3600 + number(f"m{k}") * 60 for k in (1, 2))
    midnight = F.unix_date("date").cast("long") * 86400
    return timed.select("message_id", F.col("a.place").alias("place"), F.timestamp_seconds(midnight + start).alias("starts_at"),
                        F.timestamp_seconds(midnight + end + F.when(end <= start, 86400).otherwise(0)).alias("ends_at"), *carry).distinct()


def planned_outages(notices: DataFrame) -> DataFrame:
    """The calendar of announced outages: place, starts_at, ends_at and how many notices say so."""
    once = distinct_messages(notices.select("message_id", "date_ns", "text"))
    return announcements(once).groupBy("place", "starts_at", "ends_at").agg(F.count("*").alias("notices"))


def monthly_outage_time(calendar: DataFrame) -> DataFrame:
    """Minutes of each month (UTC) in which a place is announced to be without supply.

    ``calendar`` has place, starts_at and ends_at.  Minutes that several notices cover count once.
    Outages are cut at midnight, and of those that start in the same minute the longest counts, so
    a place has at most 1,440 a day to merge.
    """
    minute = lambda name: F.floor(F.unix_seconds(name) / 60)
    day = F.explode(F.sequence(F.floor(minute("starts_at") / 1440), F.floor((minute("ends_at") - 1) / 1440))).alias("day")
    cut = calendar.select("place", minute("starts_at").alias("a"), minute("ends_at").alias("b"), day).select(
        "place", "day", F.greatest(F.col("a") - F.col("day") * 1440, F.lit(0)).alias("a"),
        F.least(F.col("b") - F.col("day") * 1440, F.lit(1440)).alias("b"))
    spans = cut.groupBy("place", "day", "a").agg(F.max("b").alias("b")) \
               .groupBy("place", "day").agg(F.array_sort(F.collect_list(F.struct("a", "b"))).alias("spans"))
    none = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("minutes"))
    covered = F.aggregate("spans", none, lambda done, s: F.struct(
        F.greatest(done["upto"], s["b"]).alias("upto"),
        (done["minutes"] + F.greatest(s["b"] - F.greatest(s["a"], done["upto"]), F.lit(0))).alias("minutes")))
    month = F.trunc(F.date_from_unix_date(F.col("day").cast("int")), "month").alias("month")
    return spans.select("place", month, covered["minutes"].alias("minutes")).groupBy("place", "month").agg(F.sum("minutes").alias("minutes"))


def outage_episodes(notices: DataFrame, gap: int = 3600) -> DataFrame:
    """Bursts of notices: sender, starts_at, ends_at and the number of different messages.

    ``notices`` has message_id, date_ns and sender; all null senders are one.  A notice belongs to
    the episode of the one before it if at most ``gap`` seconds lie between them.  Notices are first
    counted by spans of that length, so a busy sender brings a row a span to the ordered step.
    """
    t = unix_seconds("date_ns")
    once = notices.where(F.col("date_ns") >= 86400 * NANOS).select("sender", "message_id", t.alias("t")).distinct()
    spans = once.groupBy("sender", F.floor(F.col("t") / gap).alias("span")) \
                .agg(F.min("t").alias("a"), F.max("t").alias("b"), F.count("*").alias("n"))
    order = Window.partitionBy("sender").orderBy("span")
    begins = F.coalesce(F.col("a") - F.lag("b").over(order) > gap, F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(order))
    return numbered.groupBy("sender", "episode").agg(
        F.timestamp_seconds(F.min("a")).alias("starts_at"), F.timestamp_seconds(F.max("b")).alias("ends_at"),
        F.sum("n").alias("notices")).drop("episode")


def _restored_places(text: Column) -> Column:
    """Every text that stands between a " to " and a " has been restored"."""
    parts = F.split(text, "(?= has been restored)")
    heads = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), ""))
    tails = lambda head: F.transform(F.array(F.split(head, "(?<= to )")), lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p)), lambda k: F.array_join(F.slice(p, k + 1, F.size(p)), "")))[0]
    return F.array_distinct(F.flatten(F.transform(F.slice(heads, F.lit(1), F.size(parts) - 1), tails)))


def unanswered_outages(notices: DataFrame, newest: Column, grace: int = 86400) -> DataFrame:
    """Announced outages whose sender has not said within ``grace`` seconds of the end that supply is back.

    ``notices`` has message_id, date_ns, text and sender; all null senders are one.  Outages
    whose time is not up at ``newest`` (Unix seconds) are left out.  Restorations are reduced to the first and
    last of each day, which is exact for a ``grace`` of a day or more.
    """
    planned = announcements(notices, "sender").select("sender", "place", "starts_at", "ends_at").distinct() \
        .withColumn("a", F.unix_seconds("starts_at")).withColumn("b", F.unix_seconds("ends_at") + grace).where(F.col("b") < newest)
    restored = notices.where(F.col("text").contains(" has been restored")) \
        .select("sender", unix_seconds("date_ns").alias("t"), F.explode(_restored_places(F.col("text"))).alias("place")) \
        .groupBy("sender", "place", F.floor(F.col("t") / 86400).alias("day")).agg(F.min("t").alias("first"), F.max("t").alias("last"))
    p = planned.withColumn("day", F.explode(F.sequence(F.floor(F.col("a") / 86400), F.floor(F.col("b") / 86400)))).alias("p")
    r = restored.alias("r")
    answered = p.join(r, F.col("p.sender").eqNullSafe(F.col("r.sender")) & (F.col("p.place") == F.col("r.place"))
                      & (F.col("p.day") == F.col("r.day")) & (F.col("last") >= F.col("a")) & (F.col("first") <= F.col("b")), "left")
    return answered.groupBy("p.sender", "p.place", "starts_at", "ends_at").agg(F.count("first").alias("answers")) \
                   .where("answers = 0").drop("answers")
