"""Arrival lateness: how far behind the newest stored message each message arrived.

The store keeps messages in arrival order (the row id grows with arrival), and
some rows arrive long after newer ones.  A late keyword match can never alert
once its sender has a newer match, and a stream's watermark delay must cover
the lateness, so this measures it for every message.

Lateness needs a running maximum in storage order.  Rows are range-partitioned
by ``message_id`` and sorted within each partition; each task computes its
running maximum with NumPy over Arrow batches, and the maxima of all earlier
partitions (one number per partition, a size bounded by the partition count)
are broadcast back.  The scan's output is checkpointed so that the maxima and
the rows come from the same partitions.  One shuffle, no single task sees more
than its range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidings.operators.quality import EARLY_TIME_NS
from tidings.session import materialize

_SCHEMA = "message_id long, date_ns long, pid int, prefix_max long"


def _running_max(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext
    pid = TaskContext.get().partitionId()
    best = None
    for pdf in batches:
        vals = pdf["date_ns"].to_numpy(dtype=np.int64)
        if len(vals) == 0:
            continue
        run = np.maximum.accumulate(vals)
        if best is not None:
            run = np.maximum(run, best)
        # The running maximum of the rows before each row (exact int64; the
        # partition's first row has none).
        prev = np.empty(len(vals), dtype=np.int64)
        prev[1:] = run[:-1]
        prev[0] = best if best is not None else 0
        missing = np.zeros(len(vals), dtype=bool)
        missing[0] = best is None
        best = int(run[-1])
        yield pd.DataFrame({
            "message_id": pdf["message_id"].to_numpy(dtype=np.int64),
            "date_ns": vals,
            "pid": np.full(len(vals), pid, dtype=np.int32),
            "prefix_max": pd.arrays.IntegerArray(prev, missing),
        })


def _ship_by_value() -> None:
    # Executors then need only NumPy and pandas, not this package, for the scan.
    import sys
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def late_arrivals(message: DataFrame, partitions: int | None = None) -> DataFrame:
    """Messages stored after a newer one: message_id, date_ns, newest_before_ns, lag_s (> 0).

    Only messages with a valid time take part (legacy second-based and zero
    times are left to the input checks).
    """
    spark = message.sparkSession
    _ship_by_value()
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    valid = message.select("message_id", "date_ns").filter(F.col("date_ns") >= EARLY_TIME_NS).distinct()
    ranged = valid.repartitionByRange(n, "message_id").sortWithinPartitions("message_id")
    # Checkpointed: the range bounds come from sampling, and the partition
    # maxima below must describe exactly the partitions the scan saw.
    local = materialize(ranged.mapInPandas(_running_max, _SCHEMA))
    part_max = local.groupBy("pid").agg(F.max("date_ns").alias("m"))
    before = part_max.select("pid", F.max("m").over(
        Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)).alias("before_max"))
    joined = local.join(F.broadcast(before), "pid", "left")
    newest = F.greatest("prefix_max", "before_max")
    lag = F.floor((newest - F.col("date_ns")).cast("decimal(20,0)") / F.lit(10**9)).cast("long")
    return joined.select("message_id", "date_ns", newest.alias("newest_before_ns"), lag.alias("lag_s")) \
        .filter(F.col("lag_s") > 0)
