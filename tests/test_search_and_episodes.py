"""Ranked search, outage time, episodes, unanswered outages and failure causes, against plain Python.

All messages and outputs are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from tidings.operators.outages import monthly_outage_time, outage_episodes
from tidings.operators.runs import failure_causes
from tidings.operators.search import count_words, extend_index, search_index
from tidings.sources.store import scan_messages
from tidings.streaming import notices

EPOCH = datetime(2001, 1, 1, tzinfo=timezone.utc)


def ns(*when):
    return int((datetime(*when, tzinfo=timezone.utc) - EPOCH).total_seconds()) * 10**9


def ranked(texts, query):
    split = lambda t: [w for w in re.split(r"[ \t\n\r!-/:-@\[-`{-~]+", t.lower()) if w]
    words = {i: split(t) for i, t in texts.items()}
    mean, scores = sum(map(len, words.values())) / len(words), defaultdict(float)
    for q in set(split(query)):
        having = sum(q in w for w in words.values())
        for i, w in words.items():
            if f := w.count(q):
                scores[i] += math.log(1 + (len(words) - having + .5) / (having + .5)) * 2.2 * f / (f + 1.2 * (.25 + .75 * len(w) / mean))
    return scores


def test_search_equals_a_scan_however_the_index_was_loaded(spark, scratch):
    draw = random.Random(1)
    texts = {i: " ".join(draw.choices(["Water", "supply,", "ward", "27", "gas", "off.", "back"], k=draw.randint(1, 12))) for i in range(60)}
    texts[60] = "?!"
    rows = spark.createDataFrame(list(texts.items()) + [(3, texts[3])], "message_id long, text string")
    for root, cuts in ((f"{scratch}/once", [61]), (f"{scratch}/thrice", [10, 35, 61])):
        for cut in cuts:
            extend_index(rows.where(f"message_id < {cut}"), root)  # later loads repeat earlier messages
        for query in ("ward 27 WATER ward", "27 water ward"):
            found = {r.message_id: r.score for r in search_index(spark, root, query).collect()}
            assert found == pytest.approx(ranked(texts, query))
    assert search_index(spark, root, "absent").count() == search_index(spark, root, "").count() == 0
    plan = search_index(spark, root, "water")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*part#", plan)


def test_words_are_counted_within_their_own_row(spark):
    draw = random.Random(5)
    texts = {i: draw.choices(["ward", "gas", "é", "27"], k=i) for i in range(12)}
    rows = spark.createDataFrame([(i, w, len(w)) for i, w in texts.items()], "message_id long, words array<string>, n_words int")
    found = count_words(rows)
    assert sorted((r.message_id, r.word, r.times, r.n_words) for r in found.collect()) == \
        sorted((i, w, n, len(words)) for i, words in texts.items() for w, n in Counter(words).items())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_monthly_outage_time_counts_a_minute_once(spark):
    draw, start = random.Random(2), datetime(2024, 1, 30)
    rows = []
    for _ in range(80):
        a = start + timedelta(minutes=draw.randint(0, 6000))
        rows.append((draw.choice("AB"), a, a + timedelta(minutes=draw.randint(1, 1440))))
    want = defaultdict(set)
    for place, a, b in rows:
        while a < b:
            want[place, date(a.year, a.month, 1)].add(a)
            a += timedelta(minutes=1)
    found = monthly_outage_time(spark.createDataFrame(rows, "place string, starts_at timestamp, ends_at timestamp")).collect()
    assert {(r.place, r.month): r.minutes for r in found} == {k: len(v) for k, v in want.items()}


def test_episodes_equal_a_plain_scan(spark):
    draw = random.Random(3)
    rows = [(i, ns(2024, 1, 1) + draw.randint(0, 400_000) * 10**9, draw.choice(["a", "b", None])) for i in range(300)]
    rows += rows[:20] + [(900, ns(2024, 2, 1), "a"), (901, ns(2024, 2, 1, 1), "a"), (902, ns(2024, 2, 1, 2, 0, 1), "a"), (903, 5, "a")]
    want = Counter()
    for sender in ("a", "b", None):
        last = first = None
        for t, _ in sorted({(t // 10**9, i) for i, t, s in rows if s == sender and t > 10**15 // 11}):
            first = t if last is None or t - last > 3600 else first
            last = t
            want[sender, first] += 1
    found = outage_episodes(spark.createDataFrame(rows, "message_id long, date_ns long, sender string")).collect()
    assert {(r.sender, int((r.starts_at.replace(tzinfo=timezone.utc) - EPOCH).total_seconds())): r.notices for r in found} == want


def test_failure_causes(spark):
    t = [datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [(1, "a", "upgrade", t[0], 1, "Error: old\nError: disk full\r\nbye"), (2, "b", "upgrade", t[1], None, "Error: disk full"),
            (2, "b", "upgrade", t[1], None, "Error: disk full"), (3, "a", "upgrade", t[2], 0, "Error: disk full"),
            (4, "a", "update", t[2], 2, None), (5, "c", "update", t[0], 2, "an Error: inside")]
    found = failure_causes(spark.createDataFrame(rows, "run_id long, host string, step string, started_at timestamp, exit_code int, output string"))
    assert {tuple(r) for r in found.collect()} == {("upgrade", "Error: disk full", 2, 2, t[0], t[1]), ("update", None, 2, 2, t[0], t[2])}
