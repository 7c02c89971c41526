"""Command line: run one ready-to-run job over a folder of tables.

    python -m tidings <job> <tables> [--out PATH] [--show N] [--master URL]
        [--state DIR] [--now TIME] [--keyword WORD]... [--lookback TEXT] [--tz ZONE]

With ``--out`` the result is written as Parquet; otherwise the first rows are
shown.  Job names are those of ``tidings.plans.jobs`` (``keyword_alerts``,
``upgrade_digest``, ``replay_alerts``, ...); ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from tidings.plans import jobs
from tidings.session import build_session


def available() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters.values())
        names = [p.name for p in params]
        extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
        if (fn.__module__ == jobs.__name__ and names[:2] == ["spark", "tables"]
                and not extra_required and not name.startswith("_")):
            out[name.removesuffix("_job")] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tidings", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--state", help="shared folder for what jobs remember between runs")
    parser.add_argument("--now", type=datetime.fromisoformat, help="time of the run, as 2024-03-31T12:00:00+00:00")
    parser.add_argument("--keyword", action="append", dest="keywords", help="may be given several times")
    parser.add_argument("--lookback", help="as '1 hour' or '30 days'")
    parser.add_argument("--tz", help="display zone")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    spark = build_session(args.master)
    job = registry[args.job]
    given = {k: getattr(args, k) for k in ("state", "now", "keywords", "lookback", "tz") if getattr(args, k)}
    if given:
        if "cfg" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no settings")
        job = jobs.with_config(job, **given)
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
