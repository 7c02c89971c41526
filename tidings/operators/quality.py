"""Input checks that quarantine suspect rows with a reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.runs import STEPS

# Times below one day after the store's epoch are legacy values stored in seconds.
EARLY_TIME_NS = 86400 * 10**9


@dataclass(frozen=True)
class Checked:
    """Quarantined ``(key..., reason)`` rows and the distinct clean rows."""

    quarantine: DataFrame
    clean: DataFrame


def _reasons(*pairs) -> F.Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def validate_messages(store) -> Checked:
    """Reasons per distinct message: repeated, unknown_handle, no_time, early_time, no_chat."""
    # Copies are identical, so grouping by every column is grouping by id; it
    # plans as a hash aggregate with a map-side partial count.
    counted = store.message.groupBy(*store.message.columns).agg(F.count("*").alias("copies"))
    handles = store.handle.select("handle_id").distinct().withColumn("known", F.lit(True))
    linked = store.chat_message_join.select("message_id").distinct().withColumn("linked", F.lit(True))
    rows = counted.join(handles, "handle_id", "left").join(linked, "message_id", "left")
    reasons = _reasons(
        ("repeated", F.col("copies") > 1),
        ("unknown_handle", (F.col("handle_id") != 0) & F.col("known").isNull()),
        ("no_time", F.col("date_ns") <= 0),
        ("early_time", (F.col("date_ns") > 0) & (F.col("date_ns") < EARLY_TIME_NS)),
        ("no_chat", F.col("linked").isNull()),
    )
    tagged = rows.withColumn("reasons", reasons)
    quarantine = tagged.select("message_id", F.explode("reasons").alias("reason"))
    clean = tagged.filter(F.size("reasons") == 0).select(
        "message_id", "handle_id", "service", "date_ns", "is_from_me", "text")
    return Checked(quarantine, clean)


def validate_run_steps(run_steps: DataFrame) -> Checked:
    """Reasons per (run_id, step): repeated, no_exit_code, no_output, missing_step, unknown_step."""
    counted = run_steps.groupBy(*run_steps.columns).agg(F.count("*").alias("copies"))
    reasons = _reasons(
        ("repeated", F.col("copies") > 1),
        ("no_exit_code", F.col("exit_code").isNull()),
        ("no_output", F.col("output").isNull()),
        ("unknown_step", ~F.col("step").isin(*STEPS)),
    )
    tagged = counted.withColumn("reasons", reasons)
    row_issues = tagged.select("run_id", "step", F.explode("reasons").alias("reason"))
    present = run_steps.select("run_id", "step").distinct()
    expected = present.select("run_id").distinct().select(
        "run_id", F.explode(F.array(*[F.lit(s) for s in STEPS])).alias("step"))
    missing = expected.join(present, ["run_id", "step"], "left_anti") \
        .withColumn("reason", F.lit("missing_step"))
    quarantine = row_issues.unionByName(missing)
    clean = tagged.filter(F.size("reasons") == 0).select(
        "run_id", "host", "step", "started_at", "exit_code", "output")
    return Checked(quarantine, clean)
