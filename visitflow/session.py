"""Session settings and the shared working folder.

Streaming checkpoints, per-batch outputs and lineage cuts live below the
folder the cluster names in ``spark.checkpoint.dir``: a path every executor
can reach (HDFS, S3, a shared mount). The library reads that setting; only a
local-mode session without it gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a session that runs these jobs. AQE re-plans joins and shuffle
# partition counts at run time, and splits skewed join partitions (one visitor
# may hold a tenth of all rows).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "visitflow", conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: all dates and hours in the data are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must name a folder every executor reaches; the
    library raises rather than pick a machine-local one. Only a local-mode
    session (all executors are threads of one process) without the setting
    gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="visitflow-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that checkpoint need a shared folder")
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name below :func:`shared_dir` for one run of ``job``."""
    return f"{shared_dir(spark)}/visitflow/{job}-{uuid.uuid4().hex[:12]}"
