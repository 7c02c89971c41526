"""Approximate answers against exact ones: distinct counts within 5%, quantiles within rank error."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tidings.plans import jobs
from tidings.plans.alerts import match_rows
from tidings.operators.sections import package_changes
from tidings.sources.store import scan_messages, scan_run_steps
from tidings.functions.time import day_of_seconds, unix_seconds


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_daily_distinct_senders(spark, tables):
    got = {r.day: r.senders for r in jobs.approx_daily_distinct_senders(spark, tables).collect()}
    rows = match_rows(scan_messages(spark, tables), jobs.DEFAULTS.keywords)
    exact = {r.day: r.n for r in rows.groupBy(day_of_seconds(unix_seconds("date_ns")).alias("day"))
             .agg(F.countDistinct("sender").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_package_hosts(spark, tables):
    got = {r.package: r.hosts for r in jobs.approx_package_host_counts(spark, tables).collect()}
    exact = {r.package: r.n for r in package_changes(scan_run_steps(spark, tables))
             .groupBy("package").agg(F.countDistinct("host").alias("n")).collect()}
    assert set(got) == set(exact)
    for pkg, n in exact.items():
        assert abs(got[pkg] - n) <= 0.05 * n, (pkg, got[pkg], n)


def test_latency_quantiles(spark, tables):
    values = sorted(r.latency_s for r in jobs.alert_latency(spark, tables).collect())
    n = len(values)
    assert all(1 <= v <= 3600 for v in values)
    q = jobs.approx_alert_latency_quantiles(spark, tables).first()
    for got, p in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        target = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks, got
        assert min(abs(r - target) for r in ranks) <= 0.01 * n
