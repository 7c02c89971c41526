"""Every job against its expected-result SQL, run by DuckDB over the same tables."""

import inspect
import os
from datetime import datetime

import pytest

from tidings.plans.jobs import RunConfig
from tidings.plans.expected_sql import TEMPLATES
from tests_support import compare_with_sql, job


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TEMPLATES))
def test_job_matches_expected_sql(spark, data_root, sf, name):
    tables = os.path.join(data_root, sf)
    compare_with_sql(spark, tables, name)


ALERT_CHAIN = ["latest_per_sender", "exclude_notified", "distinct_alerts", "newest_first",
               "render_alerts", "build_outbox", "match_summary", "project_matches",
               "keyword_search", "search_report", "within_lookback", "keyword_alerts"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ALERT_CHAIN)
@pytest.mark.parametrize("lookback,label", [("30 days", "30 days"), ("1 months", "1 month")])
def test_alert_chain_longer_lookback(spark, data_root, sf, name, lookback, label):
    tables = os.path.join(data_root, sf)
    cfg = RunConfig(lookback=lookback, now=datetime(2024, 3, 31, 12, 0))
    if "cfg" not in inspect.signature(job(name)).parameters:
        pytest.skip("no settings")
    compare_with_sql(spark, tables, name, cfg, lookback=lookback, label=label, now=cfg.now)
