"""Results do not depend on the number of shuffle partitions."""

import os
from datetime import datetime, timezone

import pytest

from tidings.plans import jobs
from tidings.plans.jobs import RunConfig

WIDE = RunConfig(now=datetime(2024, 3, 31, tzinfo=timezone.utc), lookback="20 days")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name,cfg", [("latest_per_sender", WIDE), ("keyword_search", WIDE),
                                      ("newest_first", WIDE), ("replay_alerts", None),
                                      ("upgrade_digest", None), ("failure_streaks", None),
                                      ("late_arrivals", None), ("top_alert_senders", None)])
def test_same_result_for_1_and_13_partitions(spark, data_root, name, cfg):
    tables = os.path.join(data_root, "odd")
    fn = getattr(jobs, name)
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = fn(spark, tables, cfg) if cfg is not None else fn(spark, tables)
            results.append(rows(df))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
    assert results[0]
