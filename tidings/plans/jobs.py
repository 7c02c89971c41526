"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes ``(spark, tables)``, where ``tables`` is a folder holding the
message store (``message``, ``handle``, ``chat``, ``chat_message_join``), the
``ledger`` and ``run_steps`` as ``<name>.parquet``, runs one query with the
settings of ``RunConfig`` and returns its result as a DataFrame.  Jobs that
write (ledger batches, outbox snapshots, stream checkpoints, reports) keep
their output in a fresh folder below the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions.render import json_payload
from tidings.functions.text import DEFAULT_KEYWORDS, normalize_sender
from tidings.functions.time import local_text, unix_seconds
from tidings.ml.outage import outage_text_classifier as classify_outages
from tidings.operators import fleet, history, insights, notices, outages, quality, runs, search, sections, upgrades
from tidings.operators.arrivals import late_arrivals as lateness
from tidings.operators.filters import (
    distinct_messages,
    inbound_only,
    match_keywords,
    non_empty_text,
    within_lookback,
)
from tidings.operators.identities import sender_identities as identify_senders
from tidings.operators.joins import join_chat_links, join_chats, join_handles, resolve_sender
from tidings.plans import alerts as alert_plans
from tidings.plans import catch_up
from tidings.plans import digest as digest_plans
from tidings.session import new_work_dir
from tidings.sinks.delivery import SpoolReceiver, deliver_outbox as deliver
from tidings.sinks.ledger import Ledger, batch_for, write_compacted
from tidings.sinks.outbox import Outbox, alert_keys, digest_keys
from tidings.sinks.report import write_report
from tidings.sinks.partitions import read_partitions, replace_partition
from tidings.sinks import store as message_store
from tidings.sources.store import (
    read_ledger,
    scan_ledger as read_ledger_ids,
    scan_messages as read_store,
    scan_run_steps,
    table_path,
)
from tidings.sources.runlog import scan_run_output as split_output
from tidings.streaming import feeds
from tidings.streaming import notices as notice_streams
from tidings.streaming.alerts import StreamAlerts, event_clock
from tidings.streaming.sources import message_stream, run_steps_stream, run_to_end

log = logging.getLogger("tidings")


@dataclass(frozen=True)
class RunConfig:
    """Settings of the ready-to-run jobs.

    ``now`` is the scheduled poll at the end of the message history (the last
    half-hourly tick of the replay); ledger batches count 30-minute periods
    from ``ledger_origin``, the first being 1.  ``state`` is a shared folder in
    which the alert, digest and stream jobs keep ledgers, outboxes and stream
    checkpoints between runs; without it each run starts afresh.
    """

    now: datetime = datetime(2024, 4, 1, tzinfo=timezone.utc)
    keywords: tuple = field(default=DEFAULT_KEYWORDS)
    lookback: str = "1 hour"
    tz: str = "UTC"
    term: str = digest_plans.DEFAULT_TERM
    heading: str = digest_plans.DEFAULT_HEADING
    advisory: str = digest_plans.DEFAULT_ADVISORY
    ledger_origin: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)
    state: str | None = None

    def work(self, spark: SparkSession, name: str) -> str:
        """The job's folder: below ``state``, where the next run finds it again, or a fresh one."""
        return f"{self.state.rstrip('/')}/{name}" if self.state else new_work_dir(spark, name)

    def rule(self) -> alert_plans.AlertRule:
        return alert_plans.AlertRule(now=self.now, keywords=self.keywords,
                                     lookback=self.lookback, tz=self.tz)

    def batch_id(self) -> int:
        return batch_for(self.now, self.ledger_origin)


DEFAULTS = RunConfig()


def _steps(spark, tables):
    return scan_run_steps(spark, tables)


def _ledger_path(tables):
    return table_path(tables, "ledger")


# ---------------------------------------------------------------- message store

def scan_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every message row as stored (after checking all four store tables)."""
    return read_store(spark, tables).message


def scan_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct already-alerted ids."""
    return read_ledger_ids(spark, _ledger_path(tables))


def inbound_only_job(spark: SparkSession, tables: str) -> DataFrame:
    msg = read_store(spark, tables).message
    return distinct_messages(inbound_only(msg).select("message_id", "handle_id", "date_ns"))


def non_empty_text_job(spark: SparkSession, tables: str) -> DataFrame:
    msg = read_store(spark, tables).message
    return distinct_messages(non_empty_text(msg).select("message_id", "text"))


def match_keywords_job(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    msg = read_store(spark, tables).message
    return distinct_messages(match_keywords(msg, cfg.keywords).select("message_id", "text"))


def within_lookback_job(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    msg = read_store(spark, tables).message
    return distinct_messages(within_lookback(msg, cfg.now, cfg.lookback).select("message_id", "date_ns"))


def join_chat_links_job(spark: SparkSession, tables: str) -> DataFrame:
    store = read_store(spark, tables)
    msgs = distinct_messages(store.message.select("message_id"))
    return join_chat_links(msgs, store.chat_message_join).select("message_id", "chat_id")


def join_chats_job(spark: SparkSession, tables: str) -> DataFrame:
    store = read_store(spark, tables)
    msgs = distinct_messages(store.message.select("message_id"))
    rows = join_chats(join_chat_links(msgs, store.chat_message_join), store.chat)
    return rows.select("message_id", "chat_id", "chat_identifier")


def join_handles_job(spark: SparkSession, tables: str) -> DataFrame:
    store = read_store(spark, tables)
    msgs = distinct_messages(store.message.select("message_id", "handle_id"))
    return join_handles(msgs, store.handle).select("message_id", "handle_id", "uncanonicalized_id")


def resolve_sender_job(spark: SparkSession, tables: str) -> DataFrame:
    store = read_store(spark, tables)
    msgs = distinct_messages(store.message.select("message_id", "handle_id"))
    rows = join_handles(join_chats(join_chat_links(msgs, store.chat_message_join), store.chat),
                        store.handle)
    return resolve_sender(rows).select("message_id", "chat_id", "sender")


def decode_message_time(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    msg = distinct_messages(read_store(spark, tables).message.select("message_id", "date_ns"))
    t = unix_seconds("date_ns")
    return msg.select("message_id", F.timestamp_seconds(t).alias("message_ts"),
                      local_text(t, cfg.tz).alias("message_date"))


def normalize_senders(spark: SparkSession, tables: str) -> DataFrame:
    handle = read_store(spark, tables).handle
    return handle.select("handle_id", "uncanonicalized_id",
                         normalize_sender(F.col("uncanonicalized_id")).alias("display"))


def validate_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of suspect messages; quarantine and clean rows are written too."""
    work = new_work_dir(spark, "validate_messages")
    checked = quality.validate_messages(read_store(spark, tables))
    checked.quarantine.write.parquet(f"{work}/quarantine")
    checked.clean.write.parquet(f"{work}/clean")
    return spark.read.parquet(f"{work}/quarantine")


def orphan_links(spark: SparkSession, tables: str) -> DataFrame:
    store = read_store(spark, tables)
    return insights.orphan_links(store.message, store.chat, store.chat_message_join)


def sender_form_collisions(spark: SparkSession, tables: str) -> DataFrame:
    return insights.sender_form_collisions(read_store(spark, tables).handle)


def compact_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """The ledger compacted to one row per id, written as a complete new copy."""
    work = new_work_dir(spark, "compact_ledger")
    return write_compacted(read_ledger(spark, _ledger_path(tables)), f"{work}/ledger")


# ---------------------------------------------------------------- search and alerts

def project_matches(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return alert_plans.project_matches(read_store(spark, tables), cfg.rule())


def keyword_search(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """The ad-hoc search over the store; the number of rows found is logged."""
    store = read_store(spark, tables)
    found = alert_plans.keyword_search(store, cfg.keywords, cfg.lookback, cfg.now, cfg.tz)
    work = new_work_dir(spark, "keyword_search")
    found.write.parquet(f"{work}/hits")
    written = spark.read.parquet(f"{work}/hits")
    log.info("%s", alert_plans.search_count_line(written.count()))
    return written


def search_report(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """Report blocks of the search, also written as one text report in pos order."""
    work = new_work_dir(spark, "search_report")
    blocks = alert_plans.search_report(keyword_search(spark, tables, cfg))
    blocks.write.parquet(f"{work}/blocks")
    written = spark.read.parquet(f"{work}/blocks")
    write_report(written, f"{work}/report")
    return written


def _ranked(spark, tables, cfg):
    return alert_plans.ranked_matches(read_store(spark, tables), cfg.rule())


def latest_per_sender(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return _ranked(spark, tables, cfg).select("sender", "message_id", "date_ns")


def _alert_run(spark, tables, cfg):
    store = read_store(spark, tables)
    return alert_plans.keyword_alerts(store, read_ledger_ids(spark, _ledger_path(tables)), cfg.rule())


def exclude_notified(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return _alert_run(spark, tables, cfg).remaining.select("sender", "message_id")


def distinct_alerts(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return _alert_run(spark, tables, cfg).alerts.select("message_id", "sender")


def match_summary(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return _alert_run(spark, tables, cfg).summary


def newest_first(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return alert_plans.order_alerts(_alert_run(spark, tables, cfg).alerts)


def render_alerts(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return alert_plans.render_alerts(_alert_run(spark, tables, cfg).alerts)


def build_outbox(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return _alert_run(spark, tables, cfg).alerts.select("message_id", "payload")


@dataclass(frozen=True)
class AlertJob:
    alerts: DataFrame
    summary: str
    outbox: Outbox
    ledger: Ledger


def run_alert_job(spark: SparkSession, tables: str, work: str, cfg: RunConfig = DEFAULTS) -> AlertJob:
    """The scheduled alert pass with its side effects.

    Checks the store, ranks, excludes ids of earlier batches, writes this
    batch's alerts, then their outbox rows, then the ledger batch; a rerun with
    the same ``now`` (same batch) replaces that batch and adds nothing.
    """
    store = read_store(spark, tables)
    ledger = Ledger(spark, history=_ledger_path(tables), root=f"{work}/ledger")
    batch = cfg.batch_id()
    # The ranked matches (one row per sender) are written once; the summary and
    # the alerts both read them, so the store is scanned and joined only once.
    ranked = replace_partition(alert_plans.ranked_matches(store, cfg.rule()), f"{work}/ranked", "batch_id", batch)
    run = alert_plans.alerts_from_ranked(ranked, ledger.ids(except_batch=batch), cfg.rule(),
                                         ranked_count=ranked.count())
    summary = replace_partition(run.summary, f"{work}/summary", "batch_id", batch).first().summary
    log.info(summary)
    written = replace_partition(run.alerts, f"{work}/alerts", "batch_id", batch)
    outbox = Outbox(spark, f"{work}/outbox")
    outbox.upsert(alert_keys(written))
    ledger.append(written, batch)
    return AlertJob(written, summary, outbox, ledger)


_ALERT_COLUMNS = ["message_id", "sender", "display", "service", "message_date", "text", "payload"]


def keyword_alerts(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """The scheduled alert job; returns the alerts it queued."""
    job = run_alert_job(spark, tables, cfg.work(spark, "keyword_alerts"), cfg)
    return job.alerts.select(*_ALERT_COLUMNS)


def append_ledger(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """Run the alert job (twice, as a retry would) and return the whole ledger afterwards."""
    work = new_work_dir(spark, "append_ledger")
    run_alert_job(spark, tables, work, cfg)
    job = run_alert_job(spark, tables, work, cfg)
    return job.ledger.rows().select("message_id", "batch_id")


def upsert_outbox(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """Merge alert and digest notifications into an outbox in two identical passes."""
    work = new_work_dir(spark, "upsert_outbox")
    store = read_store(spark, tables)
    run = alert_plans.keyword_alerts(store, read_ledger_ids(spark, _ledger_path(tables)), cfg.rule())
    digests = digest_plans.upgrade_digest(_steps(spark, tables), cfg.term, cfg.heading, cfg.advisory)
    fresh = alert_keys(run.alerts).unionByName(digest_keys(digests))
    fresh.write.parquet(f"{work}/incoming")
    incoming = spark.read.parquet(f"{work}/incoming")
    outbox = Outbox(spark, f"{work}/outbox")
    outbox.upsert(incoming)
    return outbox.upsert(incoming)


def deliver_outbox(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """Deliver the alert and digest outbox to a spool-folder receiver; returns the receipts."""
    work = new_work_dir(spark, "deliver_outbox")
    outbox_rows = upsert_outbox(spark, tables, cfg)
    receiver = SpoolReceiver(f"{work}/spool")
    first = deliver(outbox_rows, f"{work}/receipts", receiver)
    first.count()
    return first


def catch_up_alerts(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """Run every alert poll missed since the ledger's last batch; with ``state`` the next run goes on from there."""
    work = cfg.work(spark, "catch_up_alerts")
    ledger = Ledger(spark, history=_ledger_path(tables), root=f"{work}/ledger")
    return catch_up.catch_up_alerts(read_store(spark, tables), ledger, Outbox(spark, f"{work}/outbox"), f"{work}/alerts",
                                    cfg.now, cfg.ledger_origin, cfg.keywords, cfg.lookback, cfg.tz)


# ---------------------------------------------------------------- history and analytics

def _all_match_rows(spark, tables, cfg):
    return alert_plans.match_rows(read_store(spark, tables), cfg.keywords)


def replay_alerts(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return history.replay_alerts(_all_match_rows(spark, tables, cfg))


def superseded_matches(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    rows = _all_match_rows(spark, tables, cfg)
    return history.superseded_matches(rows, history.replay_alerts(rows))


def alert_latency(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return history.alert_latency(_all_match_rows(spark, tables, cfg))


def approx_alert_latency_quantiles(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return history.approx_latency_quantiles(alert_latency(spark, tables, cfg))


def keyword_hits_daily(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    msg = read_store(spark, tables).message
    return insights.keyword_hits_daily(alert_plans.matching_messages(msg, cfg.keywords), cfg.keywords)


def top_alert_senders(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return insights.top_alert_senders(_all_match_rows(spark, tables, cfg), 20)


def approx_daily_distinct_senders(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return insights.approx_daily_distinct_senders(_all_match_rows(spark, tables, cfg))


def outage_text_classifier(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """Scores of every inbound message from a model trained on the store and ledger."""
    work = new_work_dir(spark, "outage_text_classifier")
    msg = read_store(spark, tables).message
    scored = classify_outages(msg, read_ledger_ids(spark, _ledger_path(tables)), cfg.keywords,
                              staging=f"{work}/rows")
    scored.write.parquet(f"{work}/scores")
    return spark.read.parquet(f"{work}/scores")


def keyword_gaps(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """Phrases of alerted messages that the keywords miss, and how common each is elsewhere."""
    ids = read_ledger_ids(spark, _ledger_path(tables))
    return insights.keyword_gaps(read_store(spark, tables).message, ids, cfg.keywords)


def planned_outages(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """Calendar of the supply outages that notices announce."""
    return outages.planned_outages(alert_plans.matching_messages(read_store(spark, tables).message, cfg.keywords))


def monthly_outage_time(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """Minutes a month that each place is announced to be without supply."""
    return outages.monthly_outage_time(planned_outages(spark, tables, cfg))


def ranked_search(spark: SparkSession, tables: str, query: str = "water supply restored ward 27") -> DataFrame:
    """Received messages with any word of ``query`` and their relevance, from a stored word index."""
    work = new_work_dir(spark, "ranked_search")
    search.extend_index(non_empty_text(inbound_only(read_store(spark, tables).message)), work)
    return search.search_index(spark, work, query)


def misspelt_keywords(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """Messages that miss every keyword by one typing mistake."""
    received = non_empty_text(inbound_only(read_store(spark, tables).message))
    return notices.misspelt_keywords(received, cfg.keywords)


def notice_templates(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """Kinds of notices; each notice's own template is written too."""
    work = new_work_dir(spark, "notice_templates")
    matches = alert_plans.matching_messages(read_store(spark, tables).message, cfg.keywords)
    notices.with_template(matches, cfg.keywords).write.parquet(f"{work}/notices")
    return notices.notice_templates(spark.read.parquet(f"{work}/notices"))


def sender_identities(spark: SparkSession, tables: str) -> DataFrame:
    """One id for all addresses of each real sender."""
    return identify_senders(read_store(spark, tables))


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that arrived after a newer one, with how many seconds late."""
    return lateness(read_store(spark, tables).message)


# ---------------------------------------------------------------- run logs

def scan_run_output(spark: SparkSession, tables: str) -> DataFrame:
    return split_output(_steps(spark, tables))


def extract_section(spark: SparkSession, tables: str) -> DataFrame:
    return sections.extract_section(_steps(spark, tables))


def extract_section_anywhere(spark: SparkSession, tables: str) -> DataFrame:
    return sections.extract_section(_steps(spark, tables), anywhere=True)


def collect_section(spark: SparkSession, tables: str) -> DataFrame:
    return sections.collect_section(_steps(spark, tables))


def flag_watched(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return sections.flag_watched(_steps(spark, tables), cfg.term)


def runs_with_updates(spark: SparkSession, tables: str) -> DataFrame:
    return sections.runs_with_updates(_steps(spark, tables))


def render_digests(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    return digest_plans.render_digests(_steps(spark, tables), cfg.heading, cfg.advisory, cfg.term)


def package_changes(spark: SparkSession, tables: str) -> DataFrame:
    return sections.package_changes(_steps(spark, tables)).select(
        "run_id", "line_no", "package", "old_version", "new_version")


def truncated_sections(spark: SparkSession, tables: str) -> DataFrame:
    return sections.truncated_sections(_steps(spark, tables))


def hidden_digests(spark: SparkSession, tables: str) -> DataFrame:
    return sections.hidden_digests(_steps(spark, tables))


def upgrade_digest(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """The digest job: one outbox row per run with a section; a rerun queues no second one."""
    work = cfg.work(spark, "upgrade_digest")
    digests = digest_plans.upgrade_digest(_steps(spark, tables), cfg.term, cfg.heading, cfg.advisory)
    written = replace_partition(digests, f"{work}/digests", "batch_id", cfg.batch_id())
    Outbox(spark, f"{work}/outbox").upsert(digest_keys(written))
    return written


def fleet_digest(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """The daily fleet digest; each day's notification is queued, replacing that of an earlier run."""
    work = cfg.work(spark, "fleet_digest")
    days = fleet.fleet_digest(_steps(spark, tables), cfg.term)
    written = replace_partition(days, f"{work}/days", "batch_id", cfg.batch_id())
    key = F.concat(F.lit("fleet-"), F.col("day").cast("string")).alias("key")
    Outbox(spark, f"{work}/outbox").upsert(
        written.select(key, json_payload(fleet.fleet_text(cfg.term)).alias("payload")))
    return written


def pending_upgrades(spark: SparkSession, tables: str) -> DataFrame:
    return fleet.pending_upgrades(_steps(spark, tables))


def upgrade_suspects(spark: SparkSession, tables: str) -> DataFrame:
    """Packages whose upgrades are followed by failed steps more often than others."""
    return upgrades.upgrade_suspects(_steps(spark, tables), sections.package_changes(_steps(spark, tables)))


def version_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Machines whose packages are behind the fleet's newest version."""
    return upgrades.version_drift(sections.package_changes(_steps(spark, tables)))


def confirm_upgrades(spark: SparkSession, tables: str) -> DataFrame:
    return fleet.confirm_upgrades(_steps(spark, tables))


def step_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return runs.step_outcomes(_steps(spark, tables))


def package_upgrade_counts(spark: SparkSession, tables: str) -> DataFrame:
    return runs.package_upgrade_counts(sections.package_changes(_steps(spark, tables)))


def approx_package_host_counts(spark: SparkSession, tables: str) -> DataFrame:
    return runs.approx_package_host_counts(sections.package_changes(_steps(spark, tables)))


def latest_package_versions(spark: SparkSession, tables: str) -> DataFrame:
    return runs.latest_package_versions(sections.package_changes(_steps(spark, tables)))


def step_failure_rates(spark: SparkSession, tables: str) -> DataFrame:
    return runs.step_failure_rates(_steps(spark, tables))


def failure_causes(spark: SparkSession, tables: str) -> DataFrame:
    """Errors that failed steps reported, with the machines affected."""
    return runs.failure_causes(_steps(spark, tables))


def failure_streaks(spark: SparkSession, tables: str) -> DataFrame:
    return runs.failure_streaks(_steps(spark, tables))


def missed_schedule_days(spark: SparkSession, tables: str) -> DataFrame:
    return runs.missed_schedule_days(_steps(spark, tables))


def validate_run_steps(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of problem run-step rows; quarantine and clean rows are written too."""
    work = new_work_dir(spark, "validate_run_steps")
    checked = quality.validate_run_steps(_steps(spark, tables))
    checked.quarantine.write.parquet(f"{work}/quarantine")
    checked.clean.write.parquet(f"{work}/clean")
    return spark.read.parquet(f"{work}/quarantine")


# ---------------------------------------------------------------- loading and streams

def ingest_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Load the message table into a deduplicated store as a stream, then once more in batch.

    The batch load of the same rows adds nothing, which shows the store is
    keyed by message id.
    """
    work = new_work_dir(spark, "ingest_messages")
    msg = read_store(spark, tables).message
    stream = message_stream(spark, table_path(tables, "message"))
    run_to_end(message_store.start_ingest_stream(stream, f"{work}/store", f"{work}/checkpoint"))
    message_store.ingest(msg, f"{work}/store", 1_000_000)
    return message_store.store_rows(spark, f"{work}/store")


def stream_alert_once(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    work = cfg.work(spark, "stream_alert_once")
    stream = message_stream(spark, table_path(tables, "message"))
    run_to_end(feeds.start_file_sink(feeds.alert_once(stream, cfg.keywords), f"{work}/out",
                                     f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def stream_search(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    work = cfg.work(spark, "stream_search")
    store = read_store(spark, tables)
    stream = message_stream(spark, table_path(tables, "message"))
    run_to_end(feeds.start_file_sink(feeds.search_feed(stream, store, cfg.keywords, cfg.tz),
                                     f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def _stream_notices(spark: SparkSession, tables: str, cfg: RunConfig, name: str) -> str:
    work = cfg.work(spark, name)
    run_to_end(notice_streams.start_notice_stream(message_stream(spark, table_path(tables, "message")), read_store(spark, tables),
                                                  cfg.keywords, work, f"{work}/checkpoint"))
    return work


def outage_episodes(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """Bursts of notices from one sender, each read as one outage."""
    return notice_streams.outage_episodes(spark, _stream_notices(spark, tables, cfg, "outage_episodes"))


def unanswered_outages(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """Announced outages that their sender has not reported as restored a day after the planned end."""
    return notice_streams.unanswered_outages(spark, _stream_notices(spark, tables, cfg, "unanswered_outages"))


def stream_step_failures(spark: SparkSession, tables: str) -> DataFrame:
    work = new_work_dir(spark, "stream_step_failures")
    stream = run_steps_stream(spark, table_path(tables, "run_steps"))
    run_to_end(feeds.start_file_sink(feeds.step_failures(stream), f"{work}/out",
                                     f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def stream_upgrade_digest(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    work = cfg.work(spark, "stream_upgrade_digest")
    stream = run_steps_stream(spark, table_path(tables, "run_steps"))
    run_to_end(feeds.start_digest_stream(stream, f"{work}/digests", f"{work}/outbox",
                                         f"{work}/checkpoint", term=cfg.term,
                                         heading=cfg.heading, advisory=cfg.advisory))
    schema = T.StructType([
        T.StructField("run_id", T.LongType()), T.StructField("host", T.StringType()),
        T.StructField("section", T.StringType()), T.StructField("flagged", T.BooleanType()),
        T.StructField("text", T.StringType()), T.StructField("payload", T.StringType())])
    return read_partitions(spark, f"{work}/digests", schema, "epoch").drop("epoch")


def stream_alerts(spark: SparkSession, tables: str, cfg: RunConfig = DEFAULTS) -> DataFrame:
    """The alert job on the message table read as a stream, with a data-driven clock."""
    work = cfg.work(spark, "stream_alerts")
    store = read_store(spark, tables)
    job = StreamAlerts(spark, store, work, ledger_history=[_ledger_path(tables)],
                       keywords=cfg.keywords, lookback=cfg.lookback, tz=cfg.tz,
                       clock=event_clock(since=cfg.ledger_origin), ledger_origin=cfg.ledger_origin)
    run_to_end(job.start(message_stream(spark, table_path(tables, "message"))))
    return job.alerts()


def with_config(job, **changes):
    """A job bound to a modified ``RunConfig`` (e.g. another ``now`` or lookback)."""
    cfg = replace(DEFAULTS, **changes)
    return lambda spark, tables: job(spark, tables, cfg)
