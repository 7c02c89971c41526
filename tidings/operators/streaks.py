"""Longest streak of consecutive failed runs per machine, without one task per machine.

A window partitioned by host would put every run of a busy host into one task.
Instead the runs are range-partitioned on (host, start, run_id), so a host with
a third of all runs is spread over many partitions in order.  Each Arrow batch
is summarised per host segment (runs, leading and trailing failed runs, the
longest inner streak, whether all failed); the segments of one host, at most
one per batch, are then merged in order.  The merge is associative, so the
result does not depend on how the runs were split.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_SEGMENT = "host string, pid int, batch int, n long, lead long, trail long, best long"


def _ones_runs(flags: np.ndarray) -> np.ndarray:
    padded = np.concatenate(([0], flags, [0]))
    zeros = np.flatnonzero(padded == 0)
    return np.diff(zeros) - 1


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext
    pid = TaskContext.get().partitionId()
    for b, pdf in enumerate(batches):
        if pdf.empty:
            continue
        rows = []
        for host, grp in pdf.groupby("host", sort=False):
            runs = _ones_runs(grp["failed"].to_numpy(dtype=np.int64))
            rows.append((host, pid, b, len(grp), int(runs[0]), int(runs[-1]), int(runs.max())))
        yield pd.DataFrame(rows, columns=["host", "pid", "batch", "n", "lead", "trail", "best"])


def _merge(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["pid", "batch"])
    carry = longest = total = 0
    for n, lead, trail, best in pdf[["n", "lead", "trail", "best"]].itertuples(index=False):
        total += n
        if lead == n:
            carry += n
            longest = max(longest, carry)
        else:
            longest = max(longest, carry + lead, best)
            carry = trail
    return pd.DataFrame({"host": [pdf["host"].iloc[0]], "runs": [total], "longest": [max(longest, carry)]})


def longest_failure_streaks(runs: DataFrame, partitions: int | None = None) -> DataFrame:
    """``runs``: one row per run with host, run_start, run_id, failed (0/1) -> host, runs, longest."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = runs.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["host", "run_start", "run_id"]
    ranged = runs.select(*order, "failed").repartitionByRange(n, *order).sortWithinPartitions(*order)
    segments = ranged.mapInPandas(_segments, _SEGMENT)
    return segments.groupBy("host").applyInPandas(_merge, "host string, runs long, longest long")
