"""The daily upgrade digest over the run logs of many machines.

Per run: cut the upgraded-package section out of the upgrade step's output,
flag the watched package, and queue one notification.  Exit codes are ignored:
the digest lists announced upgrades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.render import digest_text, json_payload
from tidings.operators.sections import section_scan

# Default digest heading and the advisory added when the watched package was
# upgraded; both are plain texts and can be replaced per call.
DEFAULT_HEADING = "Upgraded packages:"
DEFAULT_ADVISORY = "\nThe watched package was upgraded. Check that jobs which depend on it still run.\n"
DEFAULT_TERM = "php"


def sections(run_steps: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Runs with a non-empty section: run_id, host, section, flagged."""
    scans = section_scan(run_steps).filter(F.size("kept") > 0)
    return scans.select(
        "run_id", "host",
        F.array_join("kept", "\n").alias("section"),
        F.exists("kept", lambda l: l.contains(term)).alias("flagged"),
    )


def upgrade_digest(run_steps: DataFrame, term: str = DEFAULT_TERM,
                   heading: str = DEFAULT_HEADING, advisory: str = DEFAULT_ADVISORY) -> DataFrame:
    """One digest per run with a section: run_id, host, section, flagged, text, payload."""
    secs = sections(run_steps, term)
    text = digest_text(heading, F.col("section"), F.col("flagged"), advisory)
    return secs.withColumn("text", text).withColumn("payload", json_payload(F.col("text")))


def render_digests(run_steps: DataFrame, heading: str = DEFAULT_HEADING,
                   advisory: str = DEFAULT_ADVISORY, term: str = DEFAULT_TERM) -> DataFrame:
    """run_id and digest text for every run that produces a digest."""
    return upgrade_digest(run_steps, term, heading, advisory).select(
        "run_id", F.col("text").alias("digest"))
