"""Failure streaks against a sequential reading, with one very busy host."""

import random
from datetime import datetime, timedelta

import pytest

from tidings.operators.streaks import longest_failure_streaks


def sequential(rows):
    by_host = {}
    for host, start, run_id, failed in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_host.setdefault(host, []).append(failed)
    out = {}
    for host, flags in by_host.items():
        best = cur = 0
        for f in flags:
            cur = cur + 1 if f else 0
            best = max(best, cur)
        out[host] = (len(flags), best)
    return out


@pytest.mark.parametrize("parts", [1, 4, 13])
def test_matches_sequential_with_a_hot_host(spark, parts):
    rnd = random.Random(9)
    t0 = datetime(2024, 1, 1, 9)
    rows = []
    for i in range(3000):
        host = "busy" if i % 3 else f"h{i % 17}"  # one host holds two thirds of the runs
        failed = 1 if rnd.random() < (0.6 if host == "busy" else 0.2) else 0
        rows.append((host, t0 + timedelta(minutes=rnd.randint(0, 10**6)), i, failed))
    df = spark.createDataFrame(rows, "host string, run_start timestamp, run_id long, failed int")
    got = {r.host: (r.runs, r.longest) for r in longest_failure_streaks(df, parts).collect()}
    assert got == sequential(rows)
