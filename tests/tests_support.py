"""Helpers shared by tests that compare jobs with their expected-result SQL."""

import json
import math
from datetime import date, datetime

import duckdb

from tidings.plans import jobs
from tidings.plans.expected_sql import sql_for

TABLES = ["message", "handle", "chat", "chat_message_join", "ledger", "run_steps"]

JOB_FOR = {
    "inbound_only": jobs.inbound_only_job, "non_empty_text": jobs.non_empty_text_job,
    "match_keywords": jobs.match_keywords_job, "within_lookback": jobs.within_lookback_job,
    "join_chat_links": jobs.join_chat_links_job, "join_chats": jobs.join_chats_job,
    "join_handles": jobs.join_handles_job, "resolve_sender": jobs.resolve_sender_job,
}

PAYLOAD_COLUMNS = {"payload"}


def job(name):
    return JOB_FOR.get(name) or getattr(jobs, name)


def norm(value, column):
    if column in PAYLOAD_COLUMNS and isinstance(value, str):
        return ("json", json.dumps(json.loads(value), sort_keys=True))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(value)
    return value


def rows_of(records, columns):
    out = [tuple(norm(v, c) for v, c in zip(r, columns)) for r in records]
    return sorted(out, key=repr)


def duck(tables, sql, names=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in names or TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare_with_sql(spark, tables, name, cfg=None, tables_list=None, **sql_params):
    fn = job(name)
    df = fn(spark, tables, cfg) if cfg is not None else fn(spark, tables)
    cols, expected = duck(tables, sql_for(name, **sql_params), tables_list or TABLES)
    assert df.columns == cols, (name, df.columns, cols)
    got = rows_of(df.collect(), df.columns)
    want = rows_of(expected, cols)
    assert len(got) == len(want), (name, len(got), len(want))
    assert got == want, name


