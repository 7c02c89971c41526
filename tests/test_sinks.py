"""Ledger, outbox, delivery, store loading and compaction."""

import json
import os
from datetime import datetime, timezone

import pytest

from tidings.plans import jobs
from tidings.plans.jobs import RunConfig, run_alert_job
from tidings.sinks import store as message_store
from tidings.sinks.delivery import Receiver, SpoolReceiver, deliver_outbox
from tidings.sinks.ledger import Ledger, batch_for, compact_ledger


@pytest.fixture()
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


WIDE = RunConfig(now=datetime(2024, 3, 20, tzinfo=timezone.utc), lookback="3 days")


def test_batch_numbering():
    assert batch_for(datetime(2024, 1, 1, 0, 0, tzinfo=timezone.utc), datetime(2024, 1, 1, tzinfo=timezone.utc)) == 1
    assert batch_for(datetime(2024, 1, 1, 0, 29, tzinfo=timezone.utc), datetime(2024, 1, 1, tzinfo=timezone.utc)) == 1
    assert batch_for(datetime(2024, 1, 1, 0, 30, tzinfo=timezone.utc), datetime(2024, 1, 1, tzinfo=timezone.utc)) == 2


def test_rerun_same_batch_adds_nothing_and_next_run_sends_nothing(spark, tables, scratch):
    first = run_alert_job(spark, tables, scratch, WIDE)
    ids = sorted(r.message_id for r in first.alerts.collect())
    assert ids, "the wide lookback should find alerts"
    ledger_before = sorted(tuple(r) for r in first.ledger.rows().collect())
    again = run_alert_job(spark, tables, scratch, WIDE)
    assert sorted(r.message_id for r in again.alerts.collect()) == ids
    assert sorted(tuple(r) for r in again.ledger.rows().collect()) == ledger_before
    outbox = sorted(r.key for r in again.outbox.rows().collect())
    assert outbox == sorted(f"alert-{i}" for i in ids)
    later = RunConfig(now=datetime(2024, 3, 20, 0, 30, tzinfo=timezone.utc), lookback="3 days")
    nxt = run_alert_job(spark, tables, scratch, later)
    assert not set(r.message_id for r in nxt.alerts.collect()) & set(ids)


def test_missing_ledger_reads_empty(spark, scratch):
    assert Ledger(spark, history=[os.path.join(scratch, "nope")], root=os.path.join(scratch, "l")).ids().count() == 0


def test_missing_store_table_fails(spark, scratch):
    from tidings.sources.store import scan_messages
    with pytest.raises(FileNotFoundError):
        scan_messages(spark, scratch)


def test_mistyped_table_fails(spark, scratch):
    from tidings.sources.store import SchemaMismatch, read_table
    from tidings import schemas
    path = os.path.join(scratch, "handle.parquet")
    spark.createDataFrame([("1", "x")], "handle_id string, uncanonicalized_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, schemas.HANDLE, "handle")


class FlakyReceiver(Receiver):
    """Fails every key ending in an odd digit on the first try (a made-up outage for the test)."""

    def __init__(self, folder):
        self.folder = folder

    def send(self, key, payload):
        marker = os.path.join(self.folder, key)
        if key[-1] in "13579" and not os.path.exists(marker):
            os.makedirs(self.folder, exist_ok=True)
            open(marker, "w").close()
            return False, "temporary failure"
        return True, "ok"


def test_delivery_retries_only_failures(spark, scratch):
    rows = spark.createDataFrame([(f"alert-{i}", json.dumps({"text": str(i)})) for i in range(10)],
                                 "key string, payload string")
    receipts = os.path.join(scratch, "receipts")
    recv = FlakyReceiver(os.path.join(scratch, "flaky"))
    first = {r.key: r.delivered for r in deliver_outbox(rows, receipts, recv, 4).collect()}
    assert len(first) == 10 and sum(first.values()) == 5
    second = {r.key: r.delivered for r in deliver_outbox(rows, receipts, recv, 4).collect()}
    assert set(second) == {k for k, ok in first.items() if not ok} and all(second.values())
    third = deliver_outbox(rows, receipts, recv, 4).collect()
    assert third == []


def test_spool_receiver_records_payloads(spark, scratch):
    rows = spark.createDataFrame([("digest-1", json.dumps({"text": "a\nb"}))], "key string, payload string")
    spool = os.path.join(scratch, "spool")
    deliver_outbox(rows, os.path.join(scratch, "r"), SpoolReceiver(spool), 2).collect()
    lines = [json.loads(l) for f in os.listdir(spool) for l in open(os.path.join(spool, f))]
    assert lines == [{"key": "digest-1", "payload": {"text": "a\nb"}}]


def test_ingest_is_idempotent(spark, tables, scratch):
    msg = spark.read.parquet(os.path.join(tables, "message.parquet"))
    root = os.path.join(scratch, "store")
    message_store.ingest(msg, root, 1)
    n1 = message_store.store_rows(spark, root).count()
    message_store.ingest(msg, root, 1)
    message_store.ingest(msg, root, 2)
    rows = message_store.store_rows(spark, root)
    assert rows.count() == n1 == msg.select("message_id").distinct().count()
    assert rows.select("message_id").distinct().count() == n1


def test_compact_ledger(spark):
    rows = spark.createDataFrame([(1, 5), (1, 3), (2, 7), (1, 3)], "message_id long, batch_id long")
    got = sorted(tuple(r) for r in compact_ledger(rows).collect())
    assert got == [(1, 3, 3), (2, 7, 1)]


def test_append_ledger_job(spark, tables):
    out = jobs.append_ledger(spark, tables, WIDE)
    hist = spark.read.parquet(os.path.join(tables, "ledger.parquet"))
    b = WIDE.batch_id()
    new = out.filter(f"batch_id = {b}").count()
    assert new > 0
    assert out.count() == hist.filter(f"batch_id <> {b}").count() + new
