"""Delivery of outbox payloads to a receiver, with receipts.

Delivery runs inside ``mapInPandas`` on the executors, so requests go out in
parallel, one task per outbox partition; ``max_parallel`` bounds the number of
partitions and therefore the request rate.  Rows go out in rounds of bounded size; each
round's receipts are written as a partition and read back, so later actions never
re-send.  Rows without a successful receipt are retried by the next delivery.
Task retries make delivery at-least-once; the outbox key travels with every
payload so a receiver can drop duplicates.
"""

from __future__ import annotations

import json
import os
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.session import new_work_dir
from tidings.sinks.partitions import next_value, read_partitions, replace_partition


class Receiver:
    """Base receiver: override ``send`` (one payload) or ``send_batch`` (many)."""

    def send(self, key: str, payload: str) -> tuple[bool, str]:
        raise NotImplementedError

    def send_batch(self, keys: list[str], payloads: list[str]) -> list[tuple[bool, str]]:
        return [self.send(k, p) for k, p in zip(keys, payloads)]


def _filesystem(folder: str):
    """An Arrow file system and base path for a local path or a URI (hdfs://, s3://, file:)."""
    from pyarrow import fs as pafs
    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
    if "://" in folder:
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(), os.path.abspath(folder)


class SpoolReceiver(Receiver):
    """Writes each batch of payloads as one JSON-lines file into a shared folder.

    Useful as a dry-run target and for hand-off to a separate sender; every
    line holds ``key`` and the decoded ``payload``.  The folder may be a local
    path on a shared mount or a URI that Arrow's file systems understand.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def send_batch(self, keys, payloads):
        if not keys:
            return []
        fs, base = _filesystem(self.folder)
        fs.create_dir(base, recursive=True)
        name = f"batch-{uuid.uuid4().hex}.jsonl"
        body = "".join(json.dumps({"key": k, "payload": json.loads(p)}) + "\n"
                       for k, p in zip(keys, payloads))
        with fs.open_output_stream(f"{base}/{name}") as out:
            out.write(body.encode("utf-8"))
        return [(True, name)] * len(keys)


class WebhookReceiver(Receiver):
    """POSTs each payload as JSON to a webhook URL; a 2xx answer is a success."""

    def __init__(self, url: str, timeout_s: float = 10.0):
        self.url = url
        self.timeout_s = timeout_s

    def send(self, key, payload):
        req = urllib.request.Request(
            self.url, data=payload.encode("utf-8"), method="POST",
            headers={"Content-Type": "application/json", "Idempotency-Key": key})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return 200 <= resp.status < 300, f"http {resp.status}"
        except Exception as exc:  # a failed request is recorded, not raised
            return False, f"{type(exc).__name__}: {exc}"


def _deliver_fn(receiver: Receiver):
    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = receiver.send_batch(pdf["key"].tolist(), pdf["payload"].tolist())
            yield pd.DataFrame({
                "key": pdf["key"],
                "delivered": [bool(ok) for ok, _ in results],
                "detail": [str(d) for _, d in results],
            })
    return deliver


def _ship_by_value(receiver: Receiver) -> None:
    # Executors then need only pandas, not this package, to run the receiver.
    import sys
    from pyspark import cloudpickle
    for module in {sys.modules[__name__], sys.modules[type(receiver).__module__]}:
        if module.__name__ != "__main__":
            cloudpickle.register_pickle_by_value(module)


def deliver_outbox(outbox_rows: DataFrame, receipts_root: str, receiver: Receiver,
                   max_parallel: int = 8, round_size: int = 10_000) -> DataFrame:
    """Send every outbox row without a successful receipt; returns the receipts of this call.

    The rows are dealt to rounds of about ``round_size``.  A round's receipts are written before
    the next begins, so a failed job has to repeat its last round at most.  ``max_parallel`` is
    how many requests the receiver takes at a time, whatever the number of rows.
    """
    spark: SparkSession = outbox_rows.sparkSession
    _ship_by_value(receiver)
    receipts = lambda: read_partitions(spark, receipts_root, schemas.RECEIPT, "round")
    done = receipts().where("delivered").select("key").distinct()
    work = new_work_dir(spark, "pending_deliveries")
    outbox_rows.join(done, "key", "left_anti").write.parquet(f"{work}/rows")
    pending = spark.read.parquet(f"{work}/rows")
    rounds = -(-pending.count() // round_size)
    pending.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(max(rounds, 1)))).write.partitionBy("part").parquet(f"{work}/parts")
    first = next_value(spark, receipts_root, "round")
    for part in range(rounds):
        rows = read_partitions(spark, f"{work}/parts", pending.schema, "part").where(F.col("part") == part).drop("part")
        sent = rows.repartition(max_parallel, "key").mapInPandas(_deliver_fn(receiver), schemas.RECEIPT)
        replace_partition(sent, receipts_root, "round", first + part)
    return receipts().where(F.col("round") >= first).drop("round")
