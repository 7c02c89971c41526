"""Captured command output as numbered lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def output_lines(output: Column) -> Column:
    """Split a captured output into its lines, as shell capture sees them.

    Trailing newline characters are removed first (command substitution drops
    them), then the text is split on ``\\n``.  A carriage return stays part of
    its line, inner empty lines are kept, and an output that is empty after the
    strip has no lines.  A null output gives a null array.
    """
    stripped = F.regexp_replace(output, r"\n+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, "\n", -1))


def scan_run_output(run_steps: DataFrame) -> DataFrame:
    """One row per line of every distinct step's output: run_id, step, line_no, line.

    Rows that agree on ``(run_id, step)`` are copies, so they are collapsed
    before exploding; the aggregate combines map-side, which keeps a heavily
    repeated row from landing whole in one task.
    """
    distinct = run_steps.select("run_id", "step", "output").distinct()
    return distinct.select(
        "run_id", "step",
        F.posexplode(output_lines(F.col("output"))).alias("pos", "line"),
    ).select("run_id", "step", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
