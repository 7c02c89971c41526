"""Plain-text search report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report(blocks: DataFrame, path: str) -> None:
    """Write ``(pos, block)`` rows as one text report in ``pos`` order.

    The sort range-partitions by ``pos`` and part files are numbered in range
    order, so reading the part files in name order gives the report; no single
    task has to hold it.
    """
    (blocks.orderBy("pos")
           .select(F.regexp_replace("block", r"\n\z", "").alias("value"))
           .write.mode("errorifexists").text(path))
