"""Audits of maintenance runs: step outcomes, failure rates, streaks, missed days,
and package statistics.

Rows that agree on ``(run_id, step)`` are copies; each audit collapses them
with a map-side-combining aggregate before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.time import day_of_timestamp
from tidings.operators.streaks import longest_failure_streaks
from tidings.sources.runlog import output_lines

STEPS = ("update", "upgrade", "cleanup")


def distinct_steps(run_steps: DataFrame, *cols: str) -> DataFrame:
    """One row per (run_id, step) with the requested columns (output excluded by default)."""
    wanted = cols or ("run_id", "host", "step", "started_at", "exit_code")
    return run_steps.select(*wanted).distinct()


def failed(col: str = "exit_code"):
    """A step failed when its exit code is non-zero or missing."""
    return F.coalesce(F.col(col) != 0, F.lit(True))


def step_outcomes(run_steps: DataFrame) -> DataFrame:
    """run_id, step, exit_code, status and the log message of every distinct step."""
    steps = distinct_steps(run_steps, "run_id", "step", "exit_code")
    ok = F.col("exit_code") == 0
    return steps.select(
        "run_id", "step", "exit_code",
        F.when(ok, "successful").otherwise("failed").alias("status"),
        F.when(ok, F.concat("step", F.lit(" successful")))
         .when(F.col("exit_code").isNotNull(),
               F.concat(F.lit("Error: "), "step", F.lit(" failed with exit code "),
                        F.col("exit_code").cast("string")))
         .alias("message"),
    )


def failure_causes(run_steps: DataFrame) -> DataFrame:
    """Failed steps by the last line of their output that begins with "Error: ", null if none does.

    Returns step, cause, failures, hosts, first_at and last_at.
    """
    errors = F.filter(output_lines(F.col("output")), lambda line: line.startswith("Error: "))
    cause = F.regexp_replace(F.get(F.reverse(errors), F.lit(0)), r"\r\z", "").alias("cause")
    steps = run_steps.where(failed()).select("run_id", "step", "host", "started_at", cause).distinct()
    return steps.groupBy("step", "cause").agg(
        F.count("*").alias("failures"), F.countDistinct("host").alias("hosts"),
        F.min("started_at").alias("first_at"), F.max("started_at").alias("last_at"))


def step_failure_rates(run_steps: DataFrame) -> DataFrame:
    """Per (host, step): runs, failed runs and their ratio."""
    steps = distinct_steps(run_steps)
    return steps.groupBy("host", "step").agg(
        F.count("*").alias("runs"),
        F.sum(failed().cast("long")).alias("failed"),
    ).withColumn("rate", (F.col("failed") / F.col("runs")).cast("double"))


def run_summary(run_steps: DataFrame) -> DataFrame:
    """One row per run: host, start (earliest step start) and whether any step failed."""
    steps = distinct_steps(run_steps)
    return steps.groupBy("run_id").agg(
        F.min("host").alias("host"),
        F.min("started_at").alias("run_start"),
        F.max(failed().cast("int")).alias("failed"),
    )


def failure_streaks(run_steps: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per host: number of runs and the longest streak of consecutive failed runs.

    Runs are ordered by their earliest step start, then run id.  See
    ``tidings.operators.streaks`` for how a busy host is split across tasks.
    """
    return longest_failure_streaks(run_summary(run_steps), partitions)


def missed_schedule_days(run_steps: DataFrame) -> DataFrame:
    """Per host, every UTC day between its first and last run on which it started no run."""
    runs = run_summary(run_steps).withColumn("day", day_of_timestamp(F.col("run_start")))
    days = runs.select("host", "day").distinct()
    span = days.groupBy("host").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    every = span.select("host", F.explode(F.sequence("d0", "d1")).alias("day"))
    return every.join(days, ["host", "day"], "left_anti")


def package_upgrade_counts(changes: DataFrame) -> DataFrame:
    """Per package: distinct runs, distinct hosts and change lines."""
    return changes.groupBy("package").agg(
        F.countDistinct("run_id").alias("runs"),
        F.countDistinct("host").alias("hosts"),
        F.count("*").alias("changes"),
    )


def approx_package_host_counts(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per package: estimated distinct hosts (HyperLogLog++, relative error ``rsd``)."""
    return changes.groupBy("package").agg(
        F.approx_count_distinct("host", rsd).cast("double").alias("hosts"))


def latest_package_versions(changes: DataFrame) -> DataFrame:
    """Per (host, package): the newest announced version (latest start, then run, then line)."""
    best = F.max(F.struct("started_at", "run_id", "line_no", "new_version")).alias("b")
    return changes.groupBy("host", "package").agg(best).select(
        "host", "package", "b.new_version", "b.run_id", "b.started_at")
