"""Expected results as SQL (DuckDB dialect): what each job returns.

Each constant is a query over the tables registered as views under their own
names (``message``, ``handle``, ``chat``, ``chat_message_join``, ``ledger``,
``run_steps``).  They are written independently of the Spark code: the upgrade
section uses running window sums instead of a per-row scan, and the replay
joins every message to every tick it is visible at.  ``{...}`` placeholders
stand for run settings; ``render`` fills them (``load_all`` with the jobs'
defaults).  The texts serve as test oracles only.
"""

from __future__ import annotations

from datetime import datetime, timezone

from tidings.functions.text import DEFAULT_KEYWORDS
from tidings.functions.time import cutoff_seconds
from tidings.plans.digest import DEFAULT_ADVISORY, DEFAULT_HEADING, DEFAULT_TERM

_U = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_L = "abcdefghijklmnopqrstuvwxyz"


def _kw_test(keywords) -> str:
    parts = []
    for k in keywords:
        pat = "%" + k.translate(str.maketrans(_U, _L)).replace("'", "''") + "%"
        parts.append(f"translate(text, '{_U}', '{_L}') LIKE '{pat}'")
    return "(" + " OR ".join(parts) + ")"


# Distinct messages that are inbound, non-empty and mention a keyword.
MATCHED = """
msg AS (SELECT DISTINCT * FROM message),
matched AS (
  SELECT * FROM msg
  WHERE is_from_me = 0 AND text IS NOT NULL AND length(text) > 0 AND {kw_test} {time_test}
),
rows AS (
  SELECT m.message_id, m.handle_id, m.service, m.date_ns, m.text, j.chat_id,
         coalesce(h.uncanonicalized_id, c.chat_identifier) AS sender,
         m.date_ns // 1000000000 + 978307200 AS t
  FROM matched m
  LEFT JOIN chat_message_join j ON j.message_id = m.message_id
  LEFT JOIN chat c ON c.chat_id = j.chat_id
  LEFT JOIN handle h ON h.handle_id = m.handle_id
)"""

_DATE = "strftime(make_timestamp(({col}) * 1000000), '%Y-%m-%d %H:%M:%S')"

_NORMALIZE = ("coalesce(regexp_replace(trim({col}, '+'), "
              "'^1?([\\x00-\\x7F]{{{{3}}}})([\\x00-\\x7F]{{{{3}}}})([\\x00-\\x7F]{{{{4}}}})$', '\\1-\\2-\\3'), '')")

RANKED = MATCHED + """,
ranked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sender ORDER BY date_ns DESC, message_id DESC) AS rn
    FROM rows) WHERE rn = 1
),
remaining AS (SELECT * FROM ranked WHERE message_id NOT IN (SELECT message_id FROM ledger)),
alerts AS (
  SELECT message_id, min(sender) AS sender, max(date_ns) AS date_ns, max(service) AS service,
         max(text) AS text, max(t) AS t
  FROM remaining GROUP BY message_id
),
rendered AS (
  SELECT *, """ + _DATE.format(col="t") + """ AS message_date,
         """ + _NORMALIZE.format(col="sender") + """ AS display
  FROM alerts
),
texts AS (
  SELECT *, '*Date:* `' || message_date || '`' || chr(10) || chr(10) || '*From:* `' || display
            || '`' || chr(10) || chr(10) || '```' || text || '```' AS alert_text
  FROM rendered
)"""

LATEST_PER_SENDER = "WITH " + RANKED + "\nSELECT sender, message_id, date_ns FROM ranked"
EXCLUDE_NOTIFIED = "WITH " + RANKED + "\nSELECT sender, message_id FROM remaining"
DISTINCT_ALERTS = "WITH " + RANKED + "\nSELECT message_id, sender FROM alerts"
NEWEST_FIRST = ("WITH " + RANKED + "\nSELECT CAST(row_number() OVER (ORDER BY date_ns DESC, "
                "message_id DESC) AS INTEGER) AS pos, message_id, date_ns FROM alerts")
RENDER_ALERTS = "WITH " + RANKED + "\nSELECT message_id, alert_text FROM texts"
BUILD_OUTBOX = "WITH " + RANKED + "\nSELECT message_id, json_object('text', alert_text)::VARCHAR AS payload FROM texts"
KEYWORD_ALERTS = ("WITH " + RANKED + "\nSELECT message_id, sender, display, service, message_date, "
                  "text, json_object('text', alert_text)::VARCHAR AS payload FROM texts")
MATCH_SUMMARY = ("WITH " + RANKED + """
SELECT count(*) AS n, count(*) > 0 AS found,
       CASE WHEN count(*) > 0
            THEN 'Found ' || count(*) || ' message(s) matching keywords in the last {label}'
            ELSE 'No new messages containing any of the keywords found in the last {label}' END
       AS summary
FROM ranked""")
PROJECT_MATCHES = ("WITH " + MATCHED + "\nSELECT message_id, sender, service, "
                   + _DATE.format(col="t") + " AS message_date, text FROM rows")
KEYWORD_SEARCH = ("WITH " + MATCHED + "\nSELECT message_id, sender, " + _DATE.format(col="t")
                  + " AS message_date, text, CAST(row_number() OVER (ORDER BY date_ns DESC, "
                  "message_id DESC, sender ASC NULLS LAST) AS INTEGER) AS pos FROM rows")
SEARCH_REPORT = ("WITH " + MATCHED + """,
hits AS (SELECT *, row_number() OVER (ORDER BY date_ns DESC, message_id DESC, sender ASC NULLS LAST) AS pos
         FROM rows)
SELECT CAST(pos AS INTEGER) AS pos, 'Date: ' || """ + _DATE.format(col="t") + """ || chr(10) ||
       'From: ' || coalesce(sender, '') || chr(10) || 'Message: ' || text || chr(10) ||
       repeat('-', 40) || chr(10) AS block
FROM hits""")
APPEND_LEDGER = ("WITH " + RANKED + """
SELECT message_id, batch_id FROM ledger WHERE batch_id <> {batch_id}
UNION ALL SELECT message_id, {batch_id} FROM alerts""")

TOP_ALERT_SENDERS = ("WITH " + MATCHED + """,
per AS (SELECT """ + _NORMALIZE.format(col="sender") + """ AS display, count(DISTINCT message_id) AS matches
        FROM rows GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY matches DESC, display ASC) AS INTEGER) AS rank, display, matches
FROM per ORDER BY matches DESC, display ASC LIMIT 20""")

KEYWORD_HITS_DAILY = ("WITH " + MATCHED + """,
tags AS (SELECT DISTINCT message_id, date_ns, text FROM matched),
per AS ({per_keyword})
SELECT CAST(make_timestamp((date_ns // 1000000000 + 978307200) * 1000000) AS DATE) AS day,
       keyword, count(DISTINCT message_id) AS messages
FROM per GROUP BY 1, 2""")

STREAM_ALERT_ONCE = ("WITH " + MATCHED + "\nSELECT message_id, handle_id, date_ns, text FROM matched")
STREAM_SEARCH = ("WITH " + MATCHED + "\nSELECT message_id, sender, " + _DATE.format(col="t")
                 + " AS message_date, text FROM rows")

REPLAY = MATCHED + """,
ticks AS (SELECT {start_s} + k * {period_s} AS tick, k FROM range(0, {n_ticks}) r(k)),
visible AS (
  SELECT ticks.tick, rows.* FROM ticks JOIN rows
    ON rows.t >= ticks.tick - {lookback_s} AND rows.t < ticks.tick
),
winners AS (
  SELECT * FROM (
    SELECT tick, message_id,
           row_number() OVER (PARTITION BY tick, sender ORDER BY date_ns DESC, message_id DESC) AS rn
    FROM visible) WHERE rn = 1
),
alerted AS (SELECT message_id, min(tick) AS tick FROM winners GROUP BY message_id)"""

REPLAY_ALERTS = "WITH " + REPLAY + "\nSELECT message_id, make_timestamp(tick * 1000000) AS alerted_at FROM alerted"
ALERT_LATENCY = ("WITH " + REPLAY + """
SELECT a.message_id, a.tick - (m.date_ns // 1000000000 + 978307200) AS latency_s
FROM alerted a JOIN (SELECT DISTINCT message_id, date_ns FROM message) m USING (message_id)""")
SUPERSEDED_MATCHES = ("WITH " + REPLAY + """
SELECT DISTINCT message_id, date_ns FROM matched
WHERE date_ns // 1000000000 + 978307200 >= {span_start_s}
  AND date_ns // 1000000000 + 978307200 < {span_end_s}
  AND message_id NOT IN (SELECT message_id FROM alerted)""")

SIMPLE = {
    "scan_messages": "SELECT * FROM message",
    "scan_ledger": "SELECT DISTINCT message_id FROM ledger",
    "inbound_only": "SELECT DISTINCT message_id, handle_id, date_ns FROM message WHERE is_from_me = 0",
    "non_empty_text": "SELECT DISTINCT message_id, text FROM message WHERE text IS NOT NULL AND length(text) > 0",
    "match_keywords": "SELECT DISTINCT message_id, text FROM message WHERE {kw_test}",
    "within_lookback": "SELECT DISTINCT message_id, date_ns FROM message WHERE date_ns // 1000000000 + 978307200 >= {cutoff_s}",
    "join_chat_links": """SELECT m.message_id, j.chat_id FROM (SELECT DISTINCT message_id FROM message) m
                          LEFT JOIN chat_message_join j USING (message_id)""",
    "join_chats": """SELECT m.message_id, j.chat_id, c.chat_identifier FROM (SELECT DISTINCT message_id FROM message) m
                     LEFT JOIN chat_message_join j USING (message_id) LEFT JOIN chat c ON c.chat_id = j.chat_id""",
    "join_handles": """SELECT m.message_id, m.handle_id, h.uncanonicalized_id FROM (SELECT DISTINCT message_id, handle_id FROM message) m
                       LEFT JOIN handle h USING (handle_id)""",
    "resolve_sender": """SELECT m.message_id, j.chat_id, coalesce(h.uncanonicalized_id, c.chat_identifier) AS sender
                         FROM (SELECT DISTINCT message_id, handle_id FROM message) m
                         LEFT JOIN chat_message_join j USING (message_id) LEFT JOIN chat c ON c.chat_id = j.chat_id
                         LEFT JOIN handle h ON h.handle_id = m.handle_id""",
    "decode_message_time": """SELECT DISTINCT message_id, make_timestamp((date_ns // 1000000000 + 978307200) * 1000000) AS message_ts,
                              """ + _DATE.format(col="date_ns // 1000000000 + 978307200") + """ AS message_date FROM message""",
    "normalize_senders": "SELECT handle_id, uncanonicalized_id, " + _NORMALIZE.format(col="uncanonicalized_id") + " AS display FROM handle",
    "sender_form_collisions": """SELECT display, list_sort(list(DISTINCT uncanonicalized_id)) AS forms, count(*) AS handles
                                 FROM (SELECT uncanonicalized_id, """ + _NORMALIZE.format(col="uncanonicalized_id") + """ AS display FROM handle)
                                 WHERE display <> '' GROUP BY display HAVING count(DISTINCT uncanonicalized_id) >= 2""",
    "orphan_links": """SELECT j.message_id, j.chat_id,
                              CASE WHEN m.message_id IS NULL AND c.chat_id IS NULL THEN 'both'
                                   WHEN m.message_id IS NULL THEN 'message' ELSE 'chat' END AS missing
                       FROM chat_message_join j
                       LEFT JOIN (SELECT DISTINCT message_id FROM message) m USING (message_id)
                       LEFT JOIN chat c ON c.chat_id = j.chat_id
                       WHERE m.message_id IS NULL OR c.chat_id IS NULL""",
    "compact_ledger": "SELECT message_id, min(batch_id) AS first_batch, count(*) AS appends FROM ledger GROUP BY message_id",
    "ingest_messages": "SELECT DISTINCT * FROM message",
    "late_arrivals": """WITH v AS (SELECT DISTINCT message_id, date_ns FROM message WHERE date_ns >= 86400000000000),
        w AS (SELECT *, max(date_ns) OVER (ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nb FROM v)
        SELECT message_id, date_ns, nb AS newest_before_ns, (nb - date_ns) // 1000000000 AS lag_s
        FROM w WHERE (nb - date_ns) // 1000000000 > 0""",
    "validate_messages": """WITH counted AS (SELECT message_id, count(*) AS copies, any_value(handle_id) AS handle_id,
                                                    any_value(date_ns) AS date_ns FROM message GROUP BY message_id)
        SELECT message_id, 'repeated' AS reason FROM counted WHERE copies > 1
        UNION ALL SELECT message_id, 'unknown_handle' FROM counted WHERE handle_id <> 0 AND handle_id NOT IN (SELECT handle_id FROM handle)
        UNION ALL SELECT message_id, 'no_time' FROM counted WHERE date_ns <= 0
        UNION ALL SELECT message_id, 'early_time' FROM counted WHERE date_ns > 0 AND date_ns < 86400000000000
        UNION ALL SELECT message_id, 'no_chat' FROM counted WHERE message_id NOT IN (SELECT message_id FROM chat_message_join)""",
}

# Upgrade output as numbered lines, and the section by running window sums.
UPGRADE_LINES = """
upg AS (SELECT DISTINCT run_id, host, started_at, output FROM run_steps WHERE step = 'upgrade' AND output IS NOT NULL),
split AS (SELECT run_id, host, started_at, regexp_replace(output, '\\n+$', '') AS body FROM upg),
arr AS (SELECT run_id, host, started_at, CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(body, chr(10)) END AS lines FROM split),
lines AS (SELECT run_id, host, started_at, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, unnest(lines) AS line FROM arr),
feat AS (
  SELECT *, CASE WHEN regexp_matches(line, '^==> Upgrading [0-9]+ outdated package')
                 THEN CAST(regexp_extract(line, '^==> Upgrading ([0-9]+) outdated package', 1) AS BIGINT) END AS n,
            CASE WHEN NOT regexp_matches(line, '^==> Upgrading [0-9]+ outdated package') AND contains(line, '->') THEN 1 ELSE 0 END AS arrow
  FROM lines
),
run1 AS (
  SELECT *, sum(arrow) OVER w AS arrows FROM feat
  WINDOW w AS (PARTITION BY run_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
run2 AS (
  SELECT *, last_value(n IGNORE NULLS) OVER w AS declared,
            last_value(CASE WHEN n IS NOT NULL THEN n + arrows END IGNORE NULLS) OVER w AS goal,
            count(n) OVER w AS headers
  FROM run1
  WINDOW w AS (PARTITION BY run_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
run3 AS (
  SELECT *, CASE WHEN n IS NOT NULL THEN false
                 WHEN goal IS NULL THEN {stop_before_header}
                 ELSE arrows >= goal END AS stop
  FROM run2
),
run4 AS (
  SELECT *, coalesce(bool_or(stop) OVER (PARTITION BY run_id ORDER BY line_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stopped_before
  FROM run3
),
kept AS (SELECT * FROM run4 WHERE NOT stopped_before AND (n IS NOT NULL OR declared > 0))"""

EXTRACT_SECTION = "WITH " + UPGRADE_LINES + "\nSELECT run_id, line_no, line FROM kept"
COLLECT_SECTION = ("WITH " + UPGRADE_LINES + """
SELECT r.run_id, coalesce(s.section, '') AS section
FROM (SELECT DISTINCT run_id FROM run_steps WHERE step = 'upgrade') r
LEFT JOIN (SELECT run_id, string_agg(line, chr(10) ORDER BY line_no) AS section FROM kept GROUP BY run_id) s USING (run_id)""")
FLAG_WATCHED = ("WITH " + UPGRADE_LINES + """
SELECT r.run_id, coalesce(s.flagged, false) AS flagged
FROM (SELECT DISTINCT run_id FROM run_steps WHERE step = 'upgrade') r
LEFT JOIN (SELECT run_id, bool_or(contains(line, '{term}')) AS flagged FROM kept GROUP BY run_id) s USING (run_id)""")
RUNS_WITH_UPDATES = "WITH " + UPGRADE_LINES + "\nSELECT DISTINCT run_id FROM kept"
UPGRADE_DIGEST = ("WITH " + UPGRADE_LINES + """,
sec AS (SELECT run_id, any_value(host) AS host, string_agg(line, chr(10) ORDER BY line_no) AS section,
               bool_or(contains(line, '{term}')) AS flagged FROM kept GROUP BY run_id),
txt AS (SELECT *, '{heading}' || chr(10) || '```' || chr(10) || section || chr(10) || '```'
                  || CASE WHEN flagged THEN chr(10) || '{advisory}' ELSE '' END AS text FROM sec)
SELECT run_id, host, section, flagged, text, json_object('text', text)::VARCHAR AS payload FROM txt""")
RENDER_DIGESTS = ("WITH " + UPGRADE_LINES + """,
sec AS (SELECT run_id, string_agg(line, chr(10) ORDER BY line_no) AS section,
               bool_or(contains(line, '{term}')) AS flagged FROM kept GROUP BY run_id)
SELECT run_id, '{heading}' || chr(10) || '```' || chr(10) || section || chr(10) || '```'
               || CASE WHEN flagged THEN chr(10) || '{advisory}' ELSE '' END AS digest FROM sec""")
CHANGES = UPGRADE_LINES + """,
chg AS (
  SELECT run_id, host, started_at, line_no, regexp_replace(line, '\\r$', '') AS l FROM kept WHERE n IS NULL
),
changes AS (
  SELECT run_id, host, started_at, line_no,
         regexp_extract(l, '^(\\S+) (.+) -> (\\S+)$', 1) AS package,
         regexp_extract(l, '^(\\S+) (.+) -> (\\S+)$', 2) AS old_version,
         regexp_extract(l, '^(\\S+) (.+) -> (\\S+)$', 3) AS new_version
  FROM chg WHERE regexp_matches(l, '^(\\S+) (.+) -> (\\S+)$')
)"""
PACKAGE_CHANGES = "WITH " + CHANGES + "\nSELECT run_id, line_no, package, old_version, new_version FROM changes"
PACKAGE_UPGRADE_COUNTS = ("WITH " + CHANGES + "\nSELECT package, count(DISTINCT run_id) AS runs, "
                          "count(DISTINCT host) AS hosts, count(*) AS changes FROM changes GROUP BY package")
LATEST_PACKAGE_VERSIONS = ("WITH " + CHANGES + """
SELECT host, package, new_version, run_id, started_at FROM (
  SELECT *, row_number() OVER (PARTITION BY host, package ORDER BY started_at DESC, run_id DESC, line_no DESC) AS rn
  FROM changes) WHERE rn = 1""")
TRUNCATED_SECTIONS = ("WITH " + UPGRADE_LINES + """,
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) AS rk FROM run4) WHERE rk = 1)
SELECT run_id, CAST(declared AS INTEGER) AS declared, CAST(goal - arrows AS INTEGER) AS missing
FROM last WHERE headers > 0 AND NOT stopped_before AND NOT stop AND goal - arrows > 0""")

HIDDEN_DIGESTS = ("WITH " + UPGRADE_LINES + """
SELECT run_id, max(CASE WHEN line_no = 1 THEN line END) AS first_line,
       CAST(min(CASE WHEN n IS NOT NULL THEN line_no END) AS INTEGER) AS header_line_no
FROM feat GROUP BY run_id
HAVING bool_or(n IS NOT NULL) AND NOT bool_or(line_no = 1 AND n IS NOT NULL)""")

UPSERT_OUTBOX = ("WITH " + RANKED + "," + UPGRADE_LINES + """,
sec AS (SELECT run_id, string_agg(line, chr(10) ORDER BY line_no) AS section,
               bool_or(contains(line, '{term}')) AS flagged FROM kept GROUP BY run_id),
txt AS (SELECT *, '{heading}' || chr(10) || '```' || chr(10) || section || chr(10) || '```'
                  || CASE WHEN flagged THEN chr(10) || '{advisory}' ELSE '' END AS text FROM sec)
SELECT 'alert-' || message_id AS key, json_object('text', alert_text)::VARCHAR AS payload FROM texts
UNION ALL
SELECT 'digest-' || run_id, json_object('text', text)::VARCHAR FROM txt""")

VALIDATE_RUN_STEPS = """
WITH counted AS (SELECT run_id, step, count(*) AS copies, any_value(exit_code) AS exit_code,
                        bool_or(output IS NULL) AS no_output FROM run_steps GROUP BY run_id, step),
expected AS (SELECT r.run_id, s.step FROM (SELECT DISTINCT run_id FROM run_steps) r,
                    (VALUES ('update'), ('upgrade'), ('cleanup')) s(step))
SELECT run_id, step, 'repeated' AS reason FROM counted WHERE copies > 1
UNION ALL SELECT run_id, step, 'no_exit_code' FROM counted WHERE exit_code IS NULL
UNION ALL SELECT run_id, step, 'no_output' FROM counted WHERE no_output
UNION ALL SELECT run_id, step, 'unknown_step' FROM counted WHERE step NOT IN ('update', 'upgrade', 'cleanup')
UNION ALL SELECT e.run_id, e.step, 'missing_step' FROM expected e
          WHERE NOT EXISTS (SELECT 1 FROM run_steps x WHERE x.run_id = e.run_id AND x.step = e.step)"""

RUN_STEPS_SQL = {
    "scan_run_output": """WITH d AS (SELECT DISTINCT run_id, step, output FROM run_steps WHERE output IS NOT NULL),
        s AS (SELECT run_id, step, regexp_replace(output, '\\n+$', '') AS body FROM d),
        a AS (SELECT run_id, step, CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(body, chr(10)) END AS lines FROM s)
        SELECT run_id, step, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, unnest(lines) AS line FROM a""",
    "step_outcomes": """SELECT run_id, step, exit_code,
           CASE WHEN exit_code = 0 THEN 'successful' ELSE 'failed' END AS status,
           CASE WHEN exit_code = 0 THEN step || ' successful'
                WHEN exit_code IS NOT NULL THEN 'Error: ' || step || ' failed with exit code ' || exit_code END AS message
        FROM (SELECT DISTINCT run_id, step, exit_code FROM run_steps)""",
    "step_failure_rates": """SELECT host, step, count(*) AS runs,
           sum(CASE WHEN coalesce(exit_code <> 0, true) THEN 1 ELSE 0 END) AS failed,
           sum(CASE WHEN coalesce(exit_code <> 0, true) THEN 1 ELSE 0 END)::DOUBLE / count(*) AS rate
        FROM (SELECT DISTINCT run_id, step, host, exit_code FROM run_steps) GROUP BY host, step""",
    "failure_streaks": """WITH r AS (SELECT run_id, min(host) AS host, min(started_at) AS s,
                                      max(CASE WHEN coalesce(exit_code <> 0, true) THEN 1 ELSE 0 END) AS f
                               FROM (SELECT DISTINCT run_id, step, host, started_at, exit_code FROM run_steps) GROUP BY run_id),
        o AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY s, run_id) AS rn,
                        sum(f) OVER (PARTITION BY host ORDER BY s, run_id ROWS UNBOUNDED PRECEDING) AS nf FROM r),
        st AS (SELECT host, count(*) AS len FROM o WHERE f = 1 GROUP BY host, rn - nf)
        SELECT t.host, t.runs, coalesce(m.longest, 0) AS longest
        FROM (SELECT host, count(*) AS runs FROM r GROUP BY host) t
        LEFT JOIN (SELECT host, max(len) AS longest FROM st GROUP BY host) m USING (host)""",
    "missed_schedule_days": """WITH r AS (SELECT run_id, min(host) AS host, CAST(timezone('UTC', min(started_at)) AS DATE) AS day
                                          FROM run_steps GROUP BY run_id),
        span AS (SELECT host, min(day) AS d0, max(day) AS d1 FROM r GROUP BY host),
        every AS (SELECT host, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
        SELECT host, day FROM every EXCEPT SELECT host, day FROM r""",
    "stream_step_failures": """SELECT DISTINCT run_id, step, host, started_at, exit_code FROM run_steps
                               WHERE coalesce(exit_code <> 0, true)""",
}


def _defaults() -> dict:
    now = datetime(2024, 4, 1, tzinfo=timezone.utc)
    start = int(datetime(2024, 1, 1, 0, 30, tzinfo=timezone.utc).timestamp())
    end = int(now.timestamp())
    return {
        "keywords": DEFAULT_KEYWORDS, "now": now, "lookback": "1 hour", "label": "1 hour",
        "batch_id": 4369, "term": DEFAULT_TERM, "heading": DEFAULT_HEADING,
        "advisory": DEFAULT_ADVISORY, "start_s": start, "period_s": 1800, "lookback_s": 3600,
        "n_ticks": (end - start) // 1800 + 1,
        "span_start_s": int(datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp()), "span_end_s": end,
    }


def render(sql: str, **overrides) -> str:
    """Fill a template's placeholders (defaults of the ready-to-run jobs, then ``overrides``)."""
    p = {**_defaults(), **overrides}
    cutoff = cutoff_seconds(p["now"], p["lookback"])
    per_keyword = " UNION ALL ".join(
        f"SELECT message_id, date_ns, '{k}' AS keyword FROM tags WHERE {_kw_test([k])}"
        for k in dict.fromkeys(p["keywords"]))
    values = {
        "kw_test": _kw_test(p["keywords"]),
        "time_test": p.get("time_test", f"AND date_ns // 1000000000 + 978307200 >= {cutoff}"),
        "cutoff_s": cutoff, "label": p["label"], "batch_id": p["batch_id"], "term": p["term"],
        "heading": p["heading"].replace("'", "''"), "advisory": p["advisory"].replace("'", "''"),
        "start_s": p["start_s"], "period_s": p["period_s"], "lookback_s": p["lookback_s"],
        "n_ticks": p["n_ticks"], "span_start_s": p["span_start_s"], "span_end_s": p["span_end_s"],
        "per_keyword": per_keyword, "stop_before_header": p.get("stop_before_header", "true"),
    }
    return sql.format(**values)


_UNBOUNDED = {"time_test": ""}

TEMPLATES = {
    "latest_per_sender": (LATEST_PER_SENDER, {}),
    "exclude_notified": (EXCLUDE_NOTIFIED, {}),
    "distinct_alerts": (DISTINCT_ALERTS, {}),
    "newest_first": (NEWEST_FIRST, {}),
    "render_alerts": (RENDER_ALERTS, {}),
    "build_outbox": (BUILD_OUTBOX, {}),
    "keyword_alerts": (KEYWORD_ALERTS, {}),
    "match_summary": (MATCH_SUMMARY, {}),
    "project_matches": (PROJECT_MATCHES, {}),
    "keyword_search": (KEYWORD_SEARCH, {}),
    "search_report": (SEARCH_REPORT, {}),
    "append_ledger": (APPEND_LEDGER, {}),
    "top_alert_senders": (TOP_ALERT_SENDERS, _UNBOUNDED),
    "keyword_hits_daily": (KEYWORD_HITS_DAILY, _UNBOUNDED),
    "stream_alert_once": (STREAM_ALERT_ONCE, _UNBOUNDED),
    "stream_search": (STREAM_SEARCH, _UNBOUNDED),
    "replay_alerts": (REPLAY_ALERTS, _UNBOUNDED),
    "alert_latency": (ALERT_LATENCY, _UNBOUNDED),
    "superseded_matches": (SUPERSEDED_MATCHES, _UNBOUNDED),
    "extract_section": (EXTRACT_SECTION, {}),
    "extract_section_anywhere": (EXTRACT_SECTION, {"stop_before_header": "false"}),
    "collect_section": (COLLECT_SECTION, {}),
    "flag_watched": (FLAG_WATCHED, {}),
    "runs_with_updates": (RUNS_WITH_UPDATES, {}),
    "upgrade_digest": (UPGRADE_DIGEST, {}),
    "stream_upgrade_digest": (UPGRADE_DIGEST, {}),
    "render_digests": (RENDER_DIGESTS, {}),
    "package_changes": (PACKAGE_CHANGES, {}),
    "package_upgrade_counts": (PACKAGE_UPGRADE_COUNTS, {}),
    "latest_package_versions": (LATEST_PACKAGE_VERSIONS, {}),
    "truncated_sections": (TRUNCATED_SECTIONS, {}),
    "hidden_digests": (HIDDEN_DIGESTS, {}),
    "upsert_outbox": (UPSERT_OUTBOX, {}),
    "validate_run_steps": (VALIDATE_RUN_STEPS, {}),
    **{k: (v, {}) for k, v in SIMPLE.items()},
    **{k: (v, {}) for k, v in RUN_STEPS_SQL.items()},
}


def sql_for(name: str, **overrides) -> str:
    template, fixed = TEMPLATES[name]
    return render(template, **{**fixed, **overrides})


def load_all() -> dict[str, str]:
    """Every expected-result query with the jobs' default settings."""
    return {name: sql_for(name) for name in TEMPLATES}
