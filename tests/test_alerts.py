"""Alert and search pipeline on a hand-built store."""

import json
from datetime import datetime, timezone

import pytest

from tidings.plans.alerts import AlertRule, keyword_alerts, keyword_search, order_alerts, project_matches
from tidings.sources.store import MessageStore

NOW = datetime(2024, 1, 2, tzinfo=timezone.utc)
BASE = 725846400  # NOW in store seconds


def ns(age_s):
    return (BASE - age_s) * 10**9


@pytest.fixture(scope="module")
def store(spark):
    msgs = [
        (1, 1, "SMS", ns(3000), 0, "Supply INTERRUPTED"),
        (2, 1, "SMS", ns(600), 0, "water supply is back"),
        (3, 4, "SMS", ns(1200), 0, "Water supply cut"),
        (4, 4, "SMS", ns(900), 0, "Water supply restored"),
        (5, 2, "SMS", ns(3600), 0, "interrupted"),
        (6, 3, "SMS", ns(300), 0, "Electricity supply off"),
        (7, 99, "SMS", ns(200), 0, "uninterrupted power"),
        (8, 98, "SMS", ns(-60), 0, "interrupted"),
        (9, 2, "SMS", ns(3601), 0, "interrupted"),
        (10, 1, "SMS", ns(10), 1, "interrupted"),
        (11, 1, "SMS", ns(20), 0, None),
        (12, 1, "SMS", ns(30), 0, ""),
        (13, 1, "SMS", ns(40), 0, "Your bill is ready"),
        # an exact copy of a stored row, as a store delivered twice
        (2, 1, "SMS", ns(600), 0, "water supply is back"),
    ]
    message = spark.createDataFrame(msgs, "message_id long, handle_id long, service string, date_ns long, is_from_me int, text string")
    handle = spark.createDataFrame([(1, "+12025550123"), (2, "2025550123"), (3, None), (4, "CITYWATER1")],
                                   "handle_id long, uncanonicalized_id string")
    chat = spark.createDataFrame([(10, "grid"), (11, "group-a")], "chat_id long, chat_identifier string")
    cmj = spark.createDataFrame([(1, 10), (6, 10), (6, 11)], "message_id long, chat_id long")
    return MessageStore.from_frames(message, handle, chat, cmj)


def test_search_order(store):
    out = keyword_search(store, "interrupted, Electricity supply, Water supply", "1 hour", NOW).orderBy("pos").collect()
    assert [r.message_id for r in out] == [8, 7, 6, 6, 2, 4, 3, 1, 5]
    assert [r.pos for r in out] == list(range(1, 10))
    assert out[0].message_date == "2024-01-02 00:01:00"


def test_alert_chain(spark, store):
    ledger = spark.createDataFrame([(4,)], "message_id long")
    run = keyword_alerts(store, ledger, AlertRule(now=NOW))
    ranked = sorted(r.message_id for r in run.ranked.collect())
    assert ranked == sorted([8, 6, 6, 2, 4, 5])
    assert run.summary.collect()[0].n == 6
    assert run.summary.collect()[0].summary == "Found 6 message(s) matching keywords in the last 1 hour"
    ordered = [r.message_id for r in order_alerts(run.alerts).orderBy("pos").collect()]
    assert ordered == [8, 6, 2, 5]
    alerts = {r.message_id: r for r in run.alerts.collect()}
    assert alerts[6].sender == "grid"
    assert alerts[2].display == "202-555-0123"
    assert alerts[8].sender is None and alerts[8].display == ""
    text = json.loads(alerts[2].payload)["text"]
    assert text == "*Date:* `2024-01-01 23:50:00`\n\n*From:* `202-555-0123`\n\n```water supply is back```"


def test_project_matches_keeps_both_chats(store):
    rows = project_matches(store, AlertRule(now=NOW)).collect()
    assert sorted(r.message_id for r in rows) == sorted([8, 7, 6, 6, 2, 4, 3, 1, 5])
    assert {r.service for r in rows} == {"SMS"}


def test_empty_keyword_list_is_an_error(store):
    with pytest.raises(ValueError):
        keyword_search(store, [], "1 hour", NOW)


def test_empty_result_summary(spark, store):
    ledger = spark.createDataFrame([], "message_id long")
    run = keyword_alerts(store, ledger, AlertRule(now=datetime(2030, 1, 1, tzinfo=timezone.utc), lookback="2 minutes"))
    row = run.summary.collect()[0]
    assert row.n == 0 and row.found is False
    assert row.summary == "No new messages containing any of the keywords found in the last 2 minutes"


def test_day_partition_column_is_pruned_too(spark):
    from tidings.operators.filters import within_lookback
    rows = [(1, (1711929600 - 978307200 - 10) * 10**9, "2024-03-31"),
            (2, (1711929600 - 978307200 - 7200) * 10**9, "2024-03-31"),
            (3, (1711929600 - 978307200 - 90000) * 10**9, "2024-03-30")]
    df = spark.createDataFrame(rows, "message_id long, date_ns long, day string").selectExpr(
        "message_id", "date_ns", "cast(day as date) as day")
    got = within_lookback(df, datetime(2024, 4, 1, tzinfo=timezone.utc), "1 hour")
    assert [r.message_id for r in got.collect()] == [1]
    assert "day" in got._jdf.queryExecution().optimizedPlan().toString()
