"""Column expressions: sender formatting, time decoding, lookbacks and keyword rules."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidings.functions.text import keyword_match, keyword_pattern, normalize_sender, parse_keywords
from tidings.functions.time import cutoff_seconds, day_of_seconds, local_text, parse_lookback, unix_seconds


@pytest.mark.parametrize("raw,shown", [
    ("+12025550123", "202-555-0123"), ("2025550123", "202-555-0123"), ("+447700900123", "447700900123"),
    ("22025550123", "22025550123"), ("CITYWATER1", "CIT-YWA-TER1"), ("+123+", "123"), (None, ""),
    ("ééééé", "ééééé"), ("＋12025550123", "＋12025550123"), (" +12025550123", " +12025550123"),
    ("++2025550123++", "202-555-0123"), ("", ""), ("1234567890", "123-456-7890"),
    ("1ééééééééé", "1ééééééééé"),
])
def test_normalize_sender(spark, raw, shown):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(normalize_sender(F.col("s"))).first()[0] == shown


def test_time_decoding(spark):
    df = spark.createDataFrame([(725846400999999999,), (0,), (5,)], "d long")
    t = unix_seconds("d")
    rows = df.select(t.alias("t"), local_text(t).alias("utc"), local_text(t, "Asia/Kolkata").alias("ist")).collect()
    assert rows[0].t == 1704153600 and rows[0].utc == "2024-01-02 00:00:00" and rows[0].ist == "2024-01-02 05:30:00"
    assert rows[1].utc == "2001-01-01 00:00:00"
    assert rows[2].t == 978307200


def test_time_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(725846400999999999,)], "d long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(local_text(unix_seconds("d"), "Asia/Kolkata"),
                        day_of_seconds(unix_seconds("d"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == "2024-01-02 05:30:00" and str(got[1]) == "2024-01-02"


def test_lookbacks():
    now = datetime(2024, 3, 31, 12, 0, 0, 900000, tzinfo=timezone.utc)
    base = int(datetime(2024, 3, 31, 12, tzinfo=timezone.utc).timestamp())
    assert cutoff_seconds(now, "1 hour") == base - 3600
    assert cutoff_seconds(now, (90, "minutes")) == base - 5400
    assert cutoff_seconds(now, "2 days") == base - 2 * 86400
    assert cutoff_seconds(now, "1 month") == int(datetime(2024, 2, 29, 12, tzinfo=timezone.utc).timestamp())
    assert cutoff_seconds(now, "1 year") == int(datetime(2023, 3, 31, 12, tzinfo=timezone.utc).timestamp())
    assert parse_lookback("1 hours").label() == "1 hour"
    assert parse_lookback("3 days").label() == "3 days"
    with pytest.raises(ValueError):
        parse_lookback("1 fortnight")


def test_keyword_rules(spark):
    rows = [("Power INTERRUPTED",), ("uninterrupted",), ("Électricity supply",), ("electricity supply",),
            ("Water  supply",), ("a%b",), ("axxb",), ("c\\d",), (None,), ("",)]
    df = spark.createDataFrame(rows, "text string")

    def hits(words):
        return [r.text for r in df.filter(keyword_match(F.col("text"), words)).collect()]

    assert hits(["interrupted"]) == ["Power INTERRUPTED", "uninterrupted"]
    assert hits(["Electricity supply"]) == ["electricity supply"]
    assert hits(["Water supply"]) == []
    assert hits(["a%b"]) == ["a%b", "axxb"]
    assert hits(["c\\d"]) == ["c\\d"]
    assert hits([""]) == [r[0] for r in rows if r[0] is not None]
    assert keyword_pattern("Water_Supply") == "%water_supply%"


def test_keyword_lists():
    assert parse_keywords(" interrupted , Water supply,") == ["interrupted", "Water supply", ""]
    assert parse_keywords(["  x "]) == ["  x "]
    with pytest.raises(ValueError):
        parse_keywords([])


def test_long_keyword_lists_use_one_regex_with_the_same_answers(spark):
    from tidings.functions import text as T
    rows = [("Power INTERRUPTED",), ("uninterrupted",), ("Électricity supply",), ("a%b",), ("axxb",),
            ("c\\d",), ("x.y",), ("xzy",), ("multi\nline water supply",), (None,), ("",), ("(paren)",)]
    df = spark.createDataFrame(rows, "text string")
    words = ["interrupted", "Water supply", "a%b", "c\\d", "x.y", "(paren)", "q_z"] + [f"w{i}" for i in range(20)]
    assert len(words) > T.REGEX_FROM
    long_form = [r.text for r in df.filter(T.keyword_match(F.col("text"), words)).collect()]
    chained = None
    for w in words:
        test = T.keyword_match(F.col("text"), [w])
        chained = test if chained is None else chained | test
    short_form = [r.text for r in df.filter(chained).collect()]
    assert long_form == short_form
    assert "x.y" in long_form and "xzy" not in long_form and "axxb" in long_form
