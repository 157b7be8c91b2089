"""Session helpers: a tuned local session for tests and tools, and the shared
folder that jobs write intermediate tables and reports into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SCRATCH: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "tallyspark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and partition counts from real shuffle sizes,
    splits skewed shuffle partitions, and the session time zone is pinned to UTC so
    that timestamp columns read the same on every machine.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables, checkpoints and written reports.

    It is the cluster's ``spark.checkpoint.dir`` (or the folder given to
    ``setCheckpointDir``). Only a local-mode session without either gets a fresh
    private folder instead; a cluster session without it
    is an error, since a machine-local folder is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[app] = tempfile.mkdtemp(prefix="tallyspark-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_SCRATCH[app], "checkpoints"))
    return _LOCAL_SCRATCH[app]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused output folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/tallyspark-runs/{job}/{uuid.uuid4().hex}"
