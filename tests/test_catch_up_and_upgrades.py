"""Catching up on missed polls, failures after upgrades and lagging versions, on made-up data."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidings import schemas
from tidings.operators.upgrades import last_before, upgrade_suspects, version_drift, version_key
from tidings.plans.catch_up import catch_up_alerts
from tidings.sinks.ledger import Ledger
from tidings.sources.store import MessageStore

ORIGIN = datetime(2024, 1, 1, tzinfo=timezone.utc)
APPLE = datetime(2001, 1, 1, tzinfo=timezone.utc)
POLLS = 60


@pytest.fixture(scope="module")
def store(spark):
    """Matches of a few senders within 30 hours; some messages are in two chats, some senders are unknown."""
    draw = random.Random(4)
    rows = [(i, draw.choice([1, 2, 3, 0, 9]), "SMS", int((ORIGIN - APPLE).total_seconds() + draw.randint(-7000, 108_000)) * 10**9, 0, f"interrupted {i}")
            for i in range(250)]
    return MessageStore(
        message=spark.createDataFrame(rows + rows[:20], schemas.MESSAGE),
        handle=spark.createDataFrame([(1, "+12025550100"), (2, "GRID"), (3, None)], schemas.HANDLE),
        chat=spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], schemas.CHAT),
        chat_message_join=spark.createDataFrame([(i, c) for i in range(250) for c in (1, 2, 3) if draw.random() < 0.4], "message_id long, chat_id long"))


def poll_by_poll(store, known):
    """What polling every half an hour alerts: message -> (poll, sender)."""
    handle = {r.handle_id: r.uncanonicalized_id for r in store.handle.collect()}
    chat = {r.chat_id: r.chat_identifier for r in store.chat.collect()}
    links = {}
    for r in store.chat_message_join.collect():
        links.setdefault(r.message_id, []).append(r.chat_id)
    rows = {(r.date_ns, r.message_id, handle.get(r.handle_id) or chat.get(c)) for r in store.message.collect() for c in links.get(r.message_id, [None])}
    out, known = {}, set(known)
    for batch in range(1, POLLS + 1):
        tick = int((ORIGIN - APPLE).total_seconds()) + (batch - 1) * 1800
        newest = {}
        for row in rows:
            if tick - 3600 <= row[0] // 10**9 < tick:
                newest[row[2]] = max(newest.get(row[2], row), row, key=lambda r: r[:2])
        for _, message, sender in newest.values():
            if message not in known:
                old = out.get(message, (batch, None))
                if old[0] == batch:
                    out[message] = (batch, min(filter(None, (old[1], sender)), default=None))
        known |= set(out)
    return out


class Stopping(Ledger):
    """Fails before it records the third block, as if the job were killed there."""

    calls = 0

    def append(self, alerts, batch_id):
        self.calls += 1
        if self.calls == 3:
            raise RuntimeError("stopped")
        super().append(alerts, batch_id)


# ---------------------------------------------------------------- upgrades

def logs(spark, seed):
    """Random logs: one busy host, equal start times, runs without packages, repeated rows."""
    draw, rows = random.Random(seed), []
    for run_id in range(120):
        host, start = draw.choice("aaaaaabc"), datetime(2024, 1, 1) + timedelta(hours=draw.randint(0, 60))
        packages = draw.choices(["php", "jq", "vim", "php"], k=draw.randint(0, 3))
        text = f"==> Upgrading {len(packages)} outdated packages:\n" + "\n".join(f"{p} 1 -> 2" for p in packages)
        for k, step in enumerate(("update", "upgrade", "cleanup")):
            rows.append((run_id, host, step, start + timedelta(minutes=k * draw.randint(0, 40)), draw.choice([0, 0, 0, 1, None]), text if step == "upgrade" else ""))
    return rows, spark.createDataFrame(rows + rows[::5], "run_id long, host string, step string, started_at timestamp, exit_code int, output string")


@pytest.mark.parametrize("seed", [1, 2])
def test_suspects_equal_brute_force(spark, seed):
    from tidings.operators.sections import package_changes
    rows, steps = logs(spark, seed)
    upgrades = [(r[3], r[0], r[1], {line.split()[0] for line in r[5].split("\n")[1:] if line}) for r in rows if r[2] == "upgrade"]
    followed = []
    for _, host, _, start, code, _ in rows:
        before = [u for u in upgrades if u[2] == host and u[0] < start and u[3]]
        if before:
            followed.append((host, code != 0, max(before, key=lambda u: u[:2])[3]))
    n, f = len(followed), sum(bad for _, bad, _ in followed)
    want = {}
    for package in ("php", "jq", "vim"):
        mine = [(host, bad) for host, bad, packages in followed if package in packages]
        bad = sum(b for _, b in mine)
        if bad:
            want[package] = (len(mine), bad, len({h for h, b in mine if b}), pytest.approx(bad / len(mine) / (f / n)))
    got = {r.package: tuple(r)[1:] for r in upgrade_suspects(steps, package_changes(steps)).collect()}
    assert got == want and want


def test_busy_host_spans_tasks(spark):
    t = lambda i: datetime(2024, 1, 1) + timedelta(seconds=i)
    rows = spark.createDataFrame([("a", t(i), i) for i in range(0, 4000, 2)], "host string, started_at timestamp, i int")
    events = spark.createDataFrame([("a", t(5), 1), ("a", t(5), 2), ("a", t(3001), 3), ("b", t(1), 4)], "host string, started_at timestamp, run_id long")
    found = {r.i: r.last_run for r in last_before(rows, events).collect()}
    assert found == {i: None if i <= 5 else 2 if i <= 3001 else 3 for i in range(0, 4000, 2)}


def test_no_failures_no_suspects(spark):
    from tidings.operators.sections import package_changes
    _, steps = logs(spark, 3)
    for frame in (steps.withColumn("exit_code", F.lit(0)), steps.limit(0)):
        none = upgrade_suspects(frame, package_changes(frame))
        assert none.count() == 0 and none.columns == ["package", "steps", "failed", "hosts", "lift"]


VERSIONS = ["HEAD", "2.9", "2.9.1", "2.9.1_1", "2.10", "2.010.0", "20230169", "99999999999999999999999", "100000000000000000000000"]


def test_versions_are_ordered_by_their_numbers(spark):
    shuffled = spark.createDataFrame([(v,) for v in random.Random(1).sample(VERSIONS, len(VERSIONS))], "v string")
    assert [r.v for r in shuffled.orderBy(version_key(F.col("v"))).collect()] == VERSIONS


def test_hosts_behind_the_newest(spark):
    t = datetime(2024, 1, 1)
    rows = [(1, "a", t, "jq", 2, "1.9"), (2, "b", t, "jq", 2, "1.10"), (3, "c", t, "jq", 2, "1.10_1"), (4, "d", t, "jq", 2, "1.10-1"),
            (5, "a", t, "php", 2, "8"), (6, "b", t, "php", 2, "v8")]
    changes = spark.createDataFrame(rows, "run_id long, host string, started_at timestamp, package string, line_no int, new_version string")
    assert sorted(map(tuple, version_drift(changes).collect())) == [("a", "jq", "1.9", "1.10_1"), ("b", "jq", "1.10", "1.10_1")]


def test_jobs_run_on_odd_tables(spark, data_root):
    from tidings.plans import jobs
    for name in ("catch_up_alerts", "planned_outages", "upgrade_suspects", "version_drift", "misspelt_keywords", "notice_templates", "sender_identities"):
        assert getattr(jobs, name)(spark, os.path.join(data_root, "odd")).count() > 0, name
