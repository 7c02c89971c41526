"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Times are compared as instants and rendered
# in an explicit zone, so the session zone is pinned to UTC; AQE re-plans joins
# and aggregates from runtime sizes (broadcast when a side is proven small,
# split skewed partitions, coalesce tiny ones).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "tidings", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Without ``master`` the launcher's setting is used (``spark-submit --master``),
    so the same code runs locally and on a cluster.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    ``spark.checkpoint.dir`` is read first, then the directory set with
    ``SparkContext.setCheckpointDir``.  Jobs that write tables, ledgers or
    stream checkpoints keep them below this folder, which must be visible to
    every executor (HDFS, S3, a shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tidings/{name}/{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path objects for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


def materialize(df):
    """Checkpoint ``df`` (eagerly) into the shared checkpoint folder.

    Used where one computed result is read by two branches that must see
    exactly the same rows in the same partitions (for example per-partition
    offsets of a range-partitioned sort, whose bounds come from sampling).
    The checkpoint survives the loss of executors, unlike a cache.
    """
    sc = df.sparkSession.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/rdd")
    return df.checkpoint(eager=True)
