"""Session construction and the shared working folder.

Jobs that must cut lineage or stage output before publishing it write under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that is a
shared, durable filesystem, so lost executors can be replaced and the data is
still there. Only a session with no checkpoint folder configured (a laptop, a
test) gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts from measured sizes, and skewed partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove a job's checkpoint files once nothing refers to them any more, so a
    # long-running session (a stream checkpointing per micro-batch) does not
    # accumulate them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tradeflux", conf: dict | None = None) -> SparkSession:
    """Return a session configured with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Whether the session runs in one process (``local`` master), as in tests."""
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the context or from ``spark.checkpoint.dir``. Only a local
    session with neither gets a fresh private folder; on a cluster a missing
    setting is an error, because a folder on one machine's disk is not
    visible to the other executors and does not survive losing them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on a shared filesystem "
                "(HDFS, an object store) that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tradeflux-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tradeflux-{purpose}-{uuid.uuid4().hex[:12]}"
