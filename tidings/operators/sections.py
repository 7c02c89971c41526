"""The upgraded-package section of an upgrade step's output.

The section is the header ``==> Upgrading N outdated package(s)`` and the
lines after it, through the Nth line that contains ``->``.  The scan is a
small state machine (count ``c``, section open, scan stopped).  It runs inside
each row with ``aggregate`` over the row's own array of lines, so no shuffle
or window is needed: a run's output is one row, and the work is as parallel as
the scan.  The kept lines always form one contiguous range, so the result of
the scan is just the first and last kept line number.

Scan rules, line by line with ``c = 0``:

* a header is kept and sets ``c`` to its number (the stop test is skipped);
* any other line, if a header came before and ``c > 0``, is kept and, if it
  contains ``->``, lowers ``c`` by one;
* then, if ``c = 0``, the scan stops.

So by default a line before any header stops the scan (the header must be
line 1); ``anywhere=True`` skips such lines instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.sources.runlog import output_lines

# A section header: the package manager's "==> Upgrading N outdated package(s)" line.
HEADER = r"^==> Upgrading [0-9]+ outdated package"
_HEADER_COUNT = r"^==> Upgrading ([0-9]+) outdated package"
# Stands for a number too large to count to: the section then ends with the output.
_ENDLESS = 2**62


def _features(lines: Column) -> Column:
    def feat(x):
        # The prefix test is cheap and short-circuits the regex for most lines.
        h = x.startswith("==> Upgrading ") & x.rlike(HEADER)
        n = F.when(h, F.coalesce(F.regexp_extract(x, _HEADER_COUNT, 1).try_cast("bigint"),
                                 F.lit(_ENDLESS)))
        return F.struct(h.alias("h"), n.alias("n"), x.contains("->").alias("a"))
    return F.transform(lines, feat)


def scan_section(lines: Column, anywhere: bool = False) -> Column:
    """Run the scan over an array of lines.

    Returns a struct: ``first`` and ``last`` kept line numbers (null when
    nothing is kept), ``c`` at the end, ``declared`` (the last kept header's
    number), ``stopped``, and ``first_header`` (line number of the first
    header anywhere, null if none).
    """
    init = F.struct(
        F.lit(0).alias("i"), F.lit(False).alias("started"), F.lit(False).alias("stopped"),
        F.lit(0).cast("bigint").alias("c"), F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"), F.lit(None).cast("bigint").alias("declared"),
        F.lit(None).cast("int").alias("first_header"),
    )

    def step(s, x):
        i = s.i + 1
        first_header = F.when(s.first_header.isNull() & x.h, i).otherwise(s.first_header)
        after_line = s.c - F.when(x.a, 1).otherwise(0)
        is_open = s.started & (s.c > 0)
        started = F.when(~s.stopped & x.h, True).otherwise(s.started)
        stopped = (F.when(s.stopped, True)
                   .when(x.h, False)
                   .when(~s.started, F.lit(not anywhere))
                   .when(is_open, after_line == 0)
                   .otherwise(True))
        c = (F.when(s.stopped, s.c)
             .when(x.h, x.n)
             .when(is_open, after_line)
             .otherwise(s.c))
        first = F.when(~s.stopped & x.h & s.first.isNull(), i).otherwise(s.first)
        last = F.when(~s.stopped & (x.h | is_open), i).otherwise(s.last)
        declared = F.when(~s.stopped & x.h, x.n).otherwise(s.declared)
        return F.struct(i.alias("i"), started.alias("started"), stopped.alias("stopped"),
                        c.alias("c"), first.alias("first"), last.alias("last"),
                        declared.alias("declared"), first_header.alias("first_header"))

    return F.aggregate(_features(lines), init, step)


def section_scan(run_steps: DataFrame, anywhere: bool = False) -> DataFrame:
    """Per distinct upgrade row: run_id, host, started_at, lines, scan, kept lines.

    The scan runs on every stored row and the much smaller result is then
    collapsed per run (rows of one run are copies), so the shuffle carries the
    kept section instead of the whole captured output.
    """
    upg = run_steps.filter(F.col("step") == "upgrade").filter(F.col("output").isNotNull())
    lines = output_lines(F.col("output"))
    scanned = upg.select("run_id", "host", "started_at", lines.alias("lines")) \
                 .withColumn("scan", scan_section(F.col("lines"), anywhere))
    kept = F.when(F.col("scan.first").isNull(), F.array().cast("array<string>")).otherwise(
        F.slice("lines", F.col("scan.first"), F.col("scan.last") - F.col("scan.first") + 1))
    out = scanned.select(
        "run_id", "host", "started_at", "scan",
        kept.alias("kept"),
        F.try_element_at("lines", F.lit(1)).alias("first_line"),
    )
    if out.isStreaming:
        return out.dropDuplicates(["run_id"])
    # Copies of a run's row give identical results, so any one is kept.  The
    # scan results are aggregate outputs rather than grouping keys, which keeps
    # later filters (a non-empty section, the rows an explode needs) above the
    # aggregate instead of being pushed down and re-evaluating the scan.
    packed = F.first(F.struct("host", "started_at", "scan", "kept", "first_line")).alias("r")
    return out.groupBy("run_id").agg(packed).select("run_id", "r.*")


def upgrade_runs(run_steps: DataFrame) -> DataFrame:
    """Runs that have an upgrade row (null output included): run_id, host, started_at."""
    return run_steps.filter(F.col("step") == "upgrade") \
        .select("run_id", "host", "started_at").distinct()


def extract_section(run_steps: DataFrame, anywhere: bool = False) -> DataFrame:
    """One row per kept line: run_id, line_no, line."""
    scans = section_scan(run_steps, anywhere)
    return scans.select("run_id", "scan.first", F.posexplode("kept").alias("pos", "line")) \
        .select("run_id", (F.col("first") + F.col("pos")).cast("int").alias("line_no"), "line")


def collect_section(run_steps: DataFrame) -> DataFrame:
    """One row per run with an upgrade row: the kept lines joined by newline ('' if none)."""
    scans = section_scan(run_steps).select("run_id", F.array_join("kept", "\n").alias("section"))
    return upgrade_runs(run_steps).select("run_id").join(scans, "run_id", "left") \
        .select("run_id", F.coalesce("section", F.lit("")).alias("section"))


def flag_watched(run_steps: DataFrame, term: str = "php") -> DataFrame:
    """One row per run with an upgrade row: does a kept line contain ``term`` (case-sensitive)?"""
    scans = section_scan(run_steps).select(
        "run_id", F.exists("kept", lambda l: l.contains(term)).alias("flagged"))
    return upgrade_runs(run_steps).select("run_id").join(scans, "run_id", "left") \
        .select("run_id", F.coalesce("flagged", F.lit(False)).alias("flagged"))


def runs_with_updates(run_steps: DataFrame) -> DataFrame:
    """Runs whose section has at least one line (a lone header with count 0 counts)."""
    return section_scan(run_steps).filter(F.size("kept") > 0).select("run_id")


def truncated_sections(run_steps: DataFrame) -> DataFrame:
    """Runs whose output ended while the section still expected arrow lines.

    A header that announces more packages than an int holds gives null counts.
    """
    scans = section_scan(run_steps)
    cut = F.col("scan.started") & ~F.col("scan.stopped") & (F.col("scan.c") > 0)
    return scans.filter(cut).select(
        "run_id", F.col("scan.declared").try_cast("int").alias("declared"),
        F.col("scan.c").try_cast("int").alias("missing"))


def hidden_digests(run_steps: DataFrame) -> DataFrame:
    """Runs whose section is lost because another line precedes the header."""
    scans = section_scan(run_steps)
    hidden = F.col("scan.first").isNull() & F.col("scan.first_header").isNotNull()
    return scans.filter(hidden).select(
        "run_id", "first_line", F.col("scan.first_header").cast("int").alias("header_line_no"))


_CHANGE = r"(?s)^(\S+) (.+) -> (\S+)\z"


def package_changes(run_steps: DataFrame) -> DataFrame:
    """The ``name old -> new`` lines of each run's section.

    Columns: run_id, line_no, package, old_version, new_version, plus the
    run's host and upgrade start (``host``, ``started_at``) for the analytics
    built on top.
    """
    scans = section_scan(run_steps)
    lines = scans.select("run_id", "host", "started_at", "scan.first",
                         F.posexplode("kept").alias("pos", "line"))
    lines = lines.filter(~F.col("line").rlike(HEADER)) \
        .withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    changes = lines.filter(F.col("line").rlike(_CHANGE))
    return changes.select(
        "run_id", (F.col("first") + F.col("pos")).cast("int").alias("line_no"),
        F.regexp_extract("line", _CHANGE, 1).alias("package"),
        F.regexp_extract("line", _CHANGE, 2).alias("old_version"),
        F.regexp_extract("line", _CHANGE, 3).alias("new_version"),
        "host", "started_at",
    )
