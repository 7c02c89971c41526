"""Physical plans: pushed time filter, pruned columns, no Python and no cartesian products."""

import os

import pytest

from tidings.plans import jobs


def plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


PURE = ["keyword_search", "latest_per_sender", "exclude_notified", "distinct_alerts", "newest_first",
        "render_alerts", "build_outbox", "project_matches", "match_summary", "replay_alerts",
        "superseded_matches", "alert_latency", "approx_alert_latency_quantiles", "keyword_hits_daily",
        "top_alert_senders", "approx_daily_distinct_senders", "orphan_links", "sender_form_collisions",
        "normalize_senders", "decode_message_time", "scan_run_output", "extract_section",
        "extract_section_anywhere", "collect_section", "flag_watched", "runs_with_updates",
        "render_digests", "package_changes", "step_outcomes", "package_upgrade_counts",
        "approx_package_host_counts", "latest_package_versions", "step_failure_rates",
        "missed_schedule_days", "truncated_sections", "hidden_digests"]


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", PURE)
def test_no_python_and_no_cartesian(spark, tables, name):
    text = plan(getattr(jobs, name)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text, (name, node)


def test_time_bound_reaches_the_scan(spark, tables):
    text = plan(jobs.latest_per_sender(spark, tables))
    assert "GreaterThanOrEqual(date_ns," in text
    assert "EqualTo(is_from_me,0)" in text


def test_columns_are_pruned(spark, tables):
    text = plan(jobs.within_lookback_job(spark, tables))
    assert "ReadSchema: struct<message_id:bigint,date_ns:bigint>" in text


def test_ranking_aggregates_partially(spark, tables):
    text = plan(jobs.latest_per_sender(spark, tables))
    assert text.count("partial_max") >= 1


def test_sections_need_no_window(spark, tables):
    text = plan(jobs.extract_section(spark, tables))
    assert "Window" not in text
    assert text.count("aggregate(") == 1
