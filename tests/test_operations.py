"""Jobs as they run in production: tables stored as folders, backlogs, and state kept between runs."""

import os
from datetime import datetime, timezone

import pytest

from tidings.operators.history import replay_alerts
from tidings.operators.sections import truncated_sections
from tidings.plans import jobs
from tidings.plans.alerts import match_rows
from tidings.sources.store import scan_messages

NOW = datetime(2024, 3, 31, 12, 0, tzinfo=timezone.utc)
STREAMS = ["stream_alert_once", "stream_search", "stream_step_failures", "stream_upgrade_digest", "stream_alerts"]


@pytest.fixture(scope="module")
def folder_tables(spark, data_root, tmp_path_factory):
    """The small tables, each written as a folder of part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("message", "handle", "chat", "chat_message_join", "ledger", "run_steps"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).repartition(3) \
            .write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_folders_like_files(spark, data_root, folder_tables, name):
    run = getattr(jobs, name)
    rows = lambda tables: sorted(map(repr, run(spark, tables).drop("epoch").collect()))
    want = rows(os.path.join(data_root, "sf0.001"))
    assert want and rows(folder_tables) == want


def test_jobs_remember_alerts_between_runs(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    run = lambda now: jobs.with_config(jobs.keyword_alerts, state=scratch, now=now, lookback="30 days")(spark, tables)
    first = {r.message_id for r in run(NOW).collect()}
    assert first
    assert {r.message_id for r in run(NOW).collect()} == first  # the same batch again
    later = {r.message_id for r in run(NOW.replace(hour=13)).collect()}
    assert not first & later
    again = jobs.with_config(jobs.stream_alert_once, state=scratch)
    assert again(spark, tables).count() == again(spark, tables).count()


def test_search_needs_a_keyword(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    with pytest.raises(ValueError, match="keyword"):
        jobs.with_config(jobs.keyword_search, keywords=())(spark, tables)
    search = jobs.with_config(jobs.keyword_search, keywords=("no such, phrase",), lookback="30 days")
    assert search(spark, tables).count() == 0


def test_absurd_count_leaves_other_runs_alone(spark):
    # Made-up outputs that end before the announced number of packages.
    outputs = ["==> Upgrading 3000000000 outdated packages:\na 1 -> 2", "==> Upgrading 3 outdated packages:\na 1 -> 2",
               f"==> Upgrading {'9' * 30} outdated packages:\na 1 -> 2"]
    df = spark.createDataFrame([(i, "h", "upgrade", NOW, 0, o) for i, o in enumerate(outputs)],
                               "run_id long, host string, step string, started_at timestamp, exit_code int, output string")
    assert sorted((r.run_id, r.declared, r.missing) for r in truncated_sections(df).collect()) == \
        [(0, None, None), (1, 3, 2), (2, None, None)]
