"""Session helpers and the shared work folder.

Jobs that cut lineage or keep state (written tables, streaming checkpoints,
carried indicator state) put it under the folder named by the session's
``spark.checkpoint.dir``, which on a cluster must be shared storage.  Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Messages and posts need much work per byte: small splits keep all cores busy.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "tickwise",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    Read from the session; a local-mode session with none configured gets a
    fresh temporary folder (a cluster session must configure one).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="tickwise-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickwise/{job}/{uuid.uuid4().hex}"


def ensure_utc(spark: SparkSession) -> None:
    """Timestamps are read and written as UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
