"""Planned outages, near misses of keywords, templates and sender identities, against plain Python."""

import os
import random
import re
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from tidings.functions.text import DEFAULT_KEYWORDS
from tidings.operators.identities import sender_identities
from tidings.operators.notices import misspelt_keywords, notice_templates, with_template
from tidings.operators.outages import announcements, planned_outages
from tidings.sources.store import scan_messages

EPOCH = datetime(2001, 1, 1, tzinfo=timezone.utc)


def ns(*when):
    return int((datetime(*when, tzinfo=timezone.utc) - EPOCH).total_seconds()) * 10**9


def notices(spark, rows):
    return spark.createDataFrame(rows, "message_id long, date_ns long, text string")


def found(df):
    return sorted((r.message_id, r.place, r.starts_at.isoformat(" ", "minutes"), r.ends_at.isoformat(" ", "minutes")) for r in df.collect())


def test_announcements(spark):
    texts = [
        (1, ns(2024, 3, 1), "Water supply in Elm Park from 9:00 to 17:30 on 05/03 due to works"),
        (2, ns(2024, 3, 1), "off on 05/03 9:00-17:30 in Elm Park & nearby. 50% by 12:00"),
        (3, ns(2024, 12, 31, 23), "supply in A from 22:00 to 6:00 on 01/01"),                      # next year, past midnight
        (4, ns(2024, 3, 5, 12), "supply in A from 08:00 to 08:00 on 05/03"),                       # the message's own day; a whole day
        (5, ns(2024, 3, 1), "Off in B from 9:00 to 10:00 on 30/02. in C from 24:00 to 10:00 on 02/03. in D from 9:60 to 10:00 on 02/03"),
        (6, ns(2023, 3, 1), "off in Leap from 9:00 to 10:00 on 29/02"),                                 # the next leap year
        (7, ns(2024, 3, 1), "in the week in North End from 1:00 to 2:00 on 02/03 and in South from 3:00 to 4:00 on 02/03, "
                            "also on 03/03 5:00-6:00 in East & on 04/03 5:00-6:00 in West & more"),
        (8, ns(2024, 3, 1), "off in Twice from 1:00 to 2:00 on 02/03. Again: in Twice from 1:00 to 2:00 on 02/03"),
        (9, ns(2024, 3, 1), "on 02/03 1:00-2:00 in Nowhere &"),                                     # no blank after the sign
        (10, ns(2024, 3, 1), "In X from 1:00 to 2:00 on 02/03; in X From 1:00 to 2:00 on 02/03; in Y from 1:00 to 2:00 on 2/3"),
        (11, 3600 * 10**9, "off in Old from 1:00 to 2:00 on 02/03"),                                    # time unknown
        (12, ns(2024, 3, 1), "Drive in from 1:00 to 2:00 on 02/03, in Drive in from 1:00 to 2:00 on 02/03"),
        (13, ns(2024, 3, 1), "off in " + "long " * 30_000 + "from 1:00 to 2:00 on 02/03"),
        (14, ns(2024, 3, 1), None), (15, ns(2024, 3, 1), ""),
    ]
    got = found(announcements(notices(spark, texts)).where("message_id != 13"))
    assert got == [
        (1, "Elm Park", "2024-03-05 09:00", "2024-03-05 17:30"), (2, "Elm Park", "2024-03-05 09:00", "2024-03-05 17:30"),
        (3, "A", "2025-01-01 22:00", "2025-01-02 06:00"), (4, "A", "2024-03-05 08:00", "2024-03-06 08:00"),
        (6, "Leap", "2024-02-29 09:00", "2024-02-29 10:00"),
        (7, "East", "2024-03-03 05:00", "2024-03-03 06:00"), (7, "North End", "2024-03-02 01:00", "2024-03-02 02:00"),
        (7, "South", "2024-03-02 03:00", "2024-03-02 04:00"), (7, "West", "2024-03-04 05:00", "2024-03-04 06:00"),
        (8, "Twice", "2024-03-02 01:00", "2024-03-02 02:00"), (12, "Drive in", "2024-03-02 01:00", "2024-03-02 02:00")]
    assert announcements(notices(spark, texts)).where("message_id = 13").count() == 1
    calendar = {(r.place, str(r.starts_at)): r.notices for r in planned_outages(notices(spark, texts + texts)).collect()}
    assert calendar[("Elm Park", "2024-03-05 09:00:00")] == 2 and calendar[("Twice", "2024-03-02 01:00:00")] == 1


# ---------------------------------------------------------------- near misses of keywords

def low(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def one_edit(a, b):
    """Whether one character inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def nearest(text, keyword):
    for start in range(len(text)):
        for size in (len(keyword) - 1, len(keyword), len(keyword) + 1):
            if size and start + size <= len(text) and one_edit(low(text[start:start + size]), low(keyword)):
                return text[start:start + size]
    return None


def test_near_spellings_equal_brute_force(spark):
    draw, keywords = random.Random(5), ["Water supply", "abab", "aa", "a.c", "é𐍈x"]
    texts = ["interupted", "Électricity supply", "the WATER  SUPPLY is", "wter supply", "ater supply", "Hater supply", "Water\nsupply", "", None, "Water supplY and wate supply"]
    texts += ["".join(draw.choices("abAxc.é𐍈 ", k=draw.randint(0, 12))) for _ in range(400)]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {(r.message_id, r.keyword): r.spelling for r in misspelt_keywords(spark.createDataFrame(rows + rows[:50], "message_id long, text string"), keywords).collect()}
    want = {}
    for i, text in rows:
        if text and not any(low(k) in low(text) for k in keywords):
            want |= {(i, k): nearest(text, k) for k in keywords if nearest(text, k)}
    assert got == want and len(want) > 100


# ---------------------------------------------------------------- templates

def by_hand(text, keywords):
    touched = [False] * len(text)
    for k in keywords:
        for i in range(len(text)):
            if low(text[i:i + len(k)]) == low(k):
                touched[i:i + len(k)] = [True] * len(k)
    out = []
    for m in re.finditer(r"[^ \t\n\r]+", text):
        word = m.group()
        if any(touched[m.start():m.end()]):
            word = low(word)
        elif re.match("[A-Z]", word) or re.search("[0-9]", word):
            word = "*"
        if not (word == "*" and out and out[-1] == "*"):
            out.append(word)
    return " ".join(out)


def test_templates_equal_brute_force(spark):
    draw, keywords = random.Random(6), ["Water supply", "Ab ab Ab", "x"]
    texts = ["Dear customer, WATER SUPPLY to Elm Park has been restored. Ref 12", "Élan * * Water supply,X9  y", "\n"]
    texts += [" ".join(draw.choices(["ab", "Ab", "AB", "xy", "Z", "7up", "*", "ok", "water", "Supply", "\n", ""], k=9)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    templates = with_template(rows.union(rows), keywords)
    assert {r.message_id: r.template for r in templates.collect()} == {i: by_hand(t, keywords) for i, t in enumerate(texts)}
    assert by_hand(texts[0], keywords) == "* customer, water supply to * has been restored. *"
    kinds = notice_templates(templates).collect()
    assert sum(r.notices for r in kinds) == len(texts) and all(by_hand(texts[r.example], keywords) == r.template for r in kinds)


# ---------------------------------------------------------------- senders

def display(raw):
    text = (raw or "").strip("+")
    if text.isascii() and len(text) == 11 and text[0] == "1":
        text = text[1:]
    return f"{text[:3]}-{text[3:6]}-{text[6:]}" if text.isascii() and len(text) == 10 else text


def senders(store):
    """The least handle of each group, by a search through all links."""
    near, handles = defaultdict(set), {r.handle_id: r.uncanonicalized_id for r in store.handle.collect()}
    chats = {r.chat_id: r.chat_identifier for r in store.chat.collect() if r.chat_identifier and not r.chat_identifier.startswith("chat")}
    def link(a, b):
        near[a].add(b)
        near[b].add(a)
    for kind, items in (("h", handles), ("c", chats)):
        for key, raw in items.items():
            if display(raw):
                link((kind, key), ("shown", display(raw)))
    handle_of = {r.message_id: r.handle_id for r in store.message.collect()}
    for r in store.chat_message_join.collect():
        if r.chat_id in chats and handle_of.get(r.message_id) in handles:
            link(("h", handle_of[r.message_id]), ("c", r.chat_id))
    out = {}
    for handle in sorted(handles):
        if handle not in out:
            group, ahead = {("h", handle)}, [("h", handle)]
            while ahead:
                new = near[ahead.pop()] - group
                group |= new
                ahead += new
            out |= {key: handle for kind, key in group if kind == "h"}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_sender_identities_equal_a_search(spark, data_root, folder):
    store = scan_messages(spark, os.path.join(data_root, folder))
    got = {r.handle_id: r.sender_id for r in sender_identities(store).collect()}
    assert got == senders(store) and len(set(got.values())) < len(got)


def test_long_chain_is_one_sender(spark):
    from types import SimpleNamespace
    n = 60  # handle i and i + 1 both write in chat i
    store = SimpleNamespace(
        handle=spark.createDataFrame([(i, f"name{i}@x") for i in range(n)] + [(900, None), (901, "")], "handle_id long, uncanonicalized_id string"),
        chat=spark.createDataFrame([(i, f"talk{i}") for i in range(n - 1)] + [(99, "chat99")], "chat_id long, chat_identifier string"),
        message=spark.createDataFrame([(2 * i + k, i + k) for i in range(n - 1) for k in (0, 1)] + [(800, 900), (801, 901)], "message_id long, handle_id long"),
        chat_message_join=spark.createDataFrame([(i, 2 * i + k) for i in range(n - 1) for k in (0, 1)] + [(99, 800), (99, 801), (7, 9999)], "chat_id long, message_id long"))
    assert {r.handle_id: r.sender_id for r in sender_identities(store).collect()} == {**{i: 0 for i in range(n)}, 900: 900, 901: 901}


def test_default_keywords_have_two_halves():
    assert all(len(k) > 1 for k in DEFAULT_KEYWORDS)
