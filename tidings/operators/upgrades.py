"""What package upgrades lead to: failures that follow them, and machines that lag behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidings.operators.runs import distinct_steps, failed, latest_package_versions
from tidings.session import materialize


def last_before(rows: DataFrame, events: DataFrame) -> DataFrame:
    """An as-of join: each row of ``rows`` with the host's last event strictly before it.

    Both have ``host`` and ``started_at``; ``events`` also has ``run_id``, which breaks ties (the
    higher wins) and is returned as ``last_run``, null where nothing came before.

    Rows and events are dealt to ranges of (host, time), so a busy host spans many tasks.  Each
    range looks among its own events first; a small table of the ranges' last events serves the
    rows that come before any.
    """
    columns = rows.columns
    both = rows.withColumn("event", F.lit(None).cast("struct<started_at:timestamp,run_id:bigint>")).unionByName(
        events.select("host", "started_at", F.struct("started_at", F.col("run_id").cast("long").alias("run_id")).alias("event")), allowMissingColumns=True)
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The bounds of the ranges come from sampling, so both readers below need the same ones.
    ranged = materialize(both.repartitionByRange(spread, "host", "started_at").withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("host", "range").orderBy(F.unix_micros("started_at")).rangeBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("own", F.max("event").over(earlier)).where("event is null")
    carried = ranged.groupBy("host", "range").agg(F.max("event").alias("event")).withColumn(
        "before", F.max("event").over(Window.partitionBy("host").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)))
    return within.join(carried.select("host", "range", "before"), ["host", "range"]).select(
        *columns, F.coalesce("own.run_id", "before.run_id").alias("last_run"))


def upgrade_suspects(run_steps: DataFrame, changes: DataFrame) -> DataFrame:
    """Packages by how much more often steps fail when their host's last upgrade included them.

    ``changes`` are the package changes of the same logs.  Returns package, steps (whose last
    upgrade lists it), failed, hosts (with such a failure) and lift: the package's failure rate
    over that of all steps that follow an upgrade.  Packages without a failure are left out.
    """
    steps = distinct_steps(run_steps).select("host", "started_at", failed().cast("long").alias("failed"))
    listed = changes.select("run_id", "package", "host", "started_at").distinct()
    after = last_before(steps, listed.select("host", "started_at", "run_id").distinct()).where("last_run is not null")
    # A run has few packages but a step count of its own: count by run before packages multiply rows.
    runs = materialize(after.groupBy("host", F.col("last_run").alias("run_id")).agg(F.count("*").alias("steps"), F.sum("failed").alias("failed")))
    total = runs.agg(F.sum("steps").alias("steps"), F.sum("failed").alias("failed")).first()
    if not total["failed"]:
        return runs.join(listed.select("run_id", "package"), "run_id").where("false").select(
            "package", "steps", "failed", F.lit(0).cast("long").alias("hosts"), F.lit(0.0).alias("lift"))
    rate = F.col("failed") / F.col("steps") / F.lit(total["failed"] / total["steps"])
    return runs.join(listed.select("run_id", "package"), "run_id").groupBy("package").agg(
        F.sum("steps").alias("steps"), F.sum("failed").alias("failed"),
        F.countDistinct(F.when(F.col("failed") > 0, F.col("host"))).alias("hosts")) \
        .where("failed > 0").withColumn("lift", rate)


def version_key(version: Column) -> Column:
    """A value that orders versions by their numbers: 2.9 < 2.9.1 < 2.9.1_1 < 2.10.

    Each run of digits becomes its length and its digits without leading zeros, so numbers of any
    length compare as such, and a version that ends earlier comes first.
    """
    def number(run: Column) -> Column:
        digits = F.ltrim(run, F.lit("0"))
        return F.struct(F.length(digits).alias("length"), digits.alias("digits"))
    return F.transform(F.regexp_extract_all(version, F.lit("[0-9]+"), F.lit(0)), number)


def version_drift(changes: DataFrame) -> DataFrame:
    """Machines whose version of a package is behind the newest announced on any machine.

    Returns host, package, version (last announced there) and newest.  Versions with the same
    numbers are equally new; of these the greatest text is shown.
    """
    newest = changes.groupBy("package").agg(F.max(F.struct(version_key(F.col("new_version")).alias("key"), "new_version")).alias("top"))
    latest = latest_package_versions(changes).select("host", "package", F.col("new_version").alias("version"))
    return latest.join(newest, "package").where(version_key(F.col("version")) < F.col("top.key")) \
                 .select("host", "package", "version", F.col("top.new_version").alias("newest"))
