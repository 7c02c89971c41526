"""Questions about a whole fleet of machines, answered from their maintenance run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.time import day_of_timestamp
from tidings.operators.runs import distinct_steps, failed
from tidings.operators.sections import package_changes, section_scan
from tidings.sources.runlog import output_lines

# The line after this header, unless it is a header too, names outdated packages.
_OUTDATED = r"(?<=\n)==> Outdated packages\r?\n(?!==>)([^\n]*)"


def pending_upgrades(run_steps: DataFrame) -> DataFrame:
    """Packages reported as outdated that no upgrade on the machine has listed since.

    Columns: host, package, since (start of the earliest report still open) and
    runs (how many runs have an open report).
    """
    updates = run_steps.filter((F.col("step") == "update") & F.col("output").isNotNull())
    listed = F.regexp_extract_all(F.concat(F.lit("\n"), "output"), F.lit(_OUTDATED), F.lit(1))
    names = F.flatten(F.transform(listed, lambda l: F.split(F.regexp_replace(l, r"\r\z", ""), "[ \t]+")))
    reports = updates.select("host", "run_id", "started_at", F.explode(names).alias("package")) \
        .filter("package != ''").distinct()
    upgrades = package_changes(run_steps).groupBy("host", "package").agg(F.max("started_at").alias("upgraded_at"))
    still_open = F.col("upgraded_at").isNull() | (F.col("upgraded_at") < F.col("started_at"))
    return reports.join(upgrades, ["host", "package"], "left").filter(still_open) \
        .groupBy("host", "package") \
        .agg(F.min("started_at").alias("since"), F.count_distinct("run_id").alias("runs"))


def confirm_upgrades(run_steps: DataFrame) -> DataFrame:
    """Each announced upgrade, and whether a later line of the output reports its installed files.

    Such a line has ``/name/version: ``, the name without its ``@`` suffix.  Only lines of that
    form leave the scan, not whole outputs.
    """
    numbered = F.transform(output_lines(F.col("output")), lambda l, i: F.struct((i + 1).alias("no"), l.alias("line")))
    receipts = F.filter(numbered, lambda l: l["line"].like("%/%/%: %"))
    upgrades = run_steps.filter(F.col("step") == "upgrade").groupBy("run_id") \
        .agg(F.first(F.struct("exit_code", receipts.alias("receipts"))).alias("r")).select("run_id", "r.*")
    wanted = F.concat(F.lit("/"), F.substring_index("package", "@", 1), F.lit("/"), "new_version", F.lit(": "))
    installed = F.exists("receipts", lambda l: (l["no"] > F.col("line_no")) & F.contains(l["line"], wanted))
    return package_changes(run_steps).join(upgrades, "run_id").select(
        "run_id", "line_no", "host", "package", "new_version", "exit_code",
        F.coalesce(installed, F.lit(False)).alias("installed"))


def fleet_digest(run_steps: DataFrame, term: str = "php") -> DataFrame:
    """One row per day with a run: machines, failed and watched ones, and packages upgraded.

    All steps of a run count for the UTC day on which its first step started.
    """
    steps = distinct_steps(run_steps)
    days = steps.groupBy("run_id").agg(day_of_timestamp(F.min("started_at")).alias("day"))
    machines = steps.join(days, "run_id").groupBy("day").agg(
        F.count_distinct("host").alias("hosts"),
        F.array_sort(F.collect_set(F.when(failed(), F.col("host")))).alias("failed"))
    flagged = section_scan(run_steps).filter(F.exists("kept", lambda l: l.contains(term)))
    watched = flagged.join(days, "run_id").groupBy("day").agg(F.array_sort(F.collect_set("host")).alias("watched"))
    counts = package_changes(run_steps).join(days, "run_id").groupBy("day", "package") \
        .agg(F.count_distinct("host").alias("hosts"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("hosts")).alias("less"), "package", "hosts")))
    packages = counts.groupBy("day").agg(
        F.transform(ranked, lambda p: F.struct(p["package"].alias("package"), p["hosts"].alias("hosts"))).alias("packages"))
    no_packages = F.array().cast("array<struct<package:string,hosts:bigint>>")
    return machines.join(watched, "day", "left").join(packages, "day", "left").select(
        "day", "hosts", "failed", F.coalesce("watched", F.array().cast("array<string>")).alias("watched"),
        F.coalesce("packages", no_packages).alias("packages"))


def fleet_text(term: str = "php"):
    """The notification text of a ``fleet_digest`` row."""
    listed = lambda names: F.when(F.size(names) > 0, F.array_join(names, ", ")).otherwise("none")
    packages = F.transform("packages", lambda p: F.concat(p["package"], F.lit(" ("), p["hosts"].cast("string"), F.lit(")")))
    return F.concat(
        F.lit("Maintenance on "), F.col("day").cast("string"), F.lit(": "), F.col("hosts").cast("string"), F.lit(" machines"),
        F.lit("\nFailed steps on: "), listed(F.col("failed")),
        F.lit(f"\n{term} upgraded on: "), listed(F.col("watched")),
        F.lit("\nPackages (machines): "), listed(packages))
