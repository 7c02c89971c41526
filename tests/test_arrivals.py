"""Arrival lateness against a sequential reading, for several partition counts."""

import random

import pytest

from tidings.operators.arrivals import late_arrivals

DAY_NS = 86400 * 10**9


def sequential(rows):
    out, best = {}, None
    for mid, d in sorted(set(rows)):
        if d < DAY_NS:
            continue
        if best is not None and (best - d) // 10**9 > 0:
            out[mid] = (d, best, (best - d) // 10**9)
        best = d if best is None else max(best, d)
    return out


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_matches_sequential(spark, parts):
    rnd = random.Random(5)
    base = 733_000_000 * 10**9
    rows = []
    for mid in range(2000):
        d = base + mid * 60 * 10**9
        if rnd.random() < 0.05:
            d -= rnd.randint(600, 172800) * 10**9  # arrives late
        if rnd.random() < 0.01:
            d = rnd.choice([0, 725_000_000])  # zero or second-based legacy time
        rows.append((mid, d))
    rows += rows[:50]  # delivered twice
    df = spark.createDataFrame(rows, "message_id long, date_ns long")
    got = {r.message_id: (r.date_ns, r.newest_before_ns, r.lag_s)
           for r in late_arrivals(df, partitions=parts).collect()}
    assert got == sequential(rows)
    assert got
