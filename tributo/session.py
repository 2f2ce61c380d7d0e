"""Session settings the jobs rely on, and shared scratch space for sinks and checkpoints.

Every job works in UTC: business dates are UTC dates of stored instants, so the session zone is
pinned before any plan is built. Adaptive execution stays on so that shuffle partitions are
coalesced, small join sides become broadcasts only when their measured size allows it, and
skewed join partitions (the marketplace's dominant seller and best-selling item) are split.

Stacked frames keep tasks of their own. Spark would otherwise run the matching partitions of all
stacked frames in one task, which then holds the sorts and hash tables of every one of them at once.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.unionOutputPartitioning": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Applies the runtime settings every job assumes and returns the session."""
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory). A local session
    that names none gets a private folder. On a cluster that would split results over machines
    that cannot see each other's files, so there the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tributo-checkpoints-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """The name of a new folder under the shared root, one per call; writers create it."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
