"""Session settings and shared storage locations.

Jobs that cut lineage or write tables need a folder every executor can reach.
That folder is the cluster's ``spark.checkpoint.dir``; when the session has none
(a laptop or a test), a ``_tessera`` folder under the SQL warehouse is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "tessera", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch root: ``spark.checkpoint.dir`` or a warehouse subfolder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return warehouse.rstrip("/") + "/_tessera"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping any directory already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = shared_dir(spark) + "/checkpoints"
    sc.setCheckpointDir(target)
    return target


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A stable (or, with ``fresh``, a new unique) output folder for one job."""
    base = f"{shared_dir(spark)}/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base
