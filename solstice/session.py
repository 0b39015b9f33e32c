"""Session helpers: a tuned local session and the shared folder for job outputs.

Jobs that write (stores, quarantine tables, text exports, streaming checkpoints)
put their files under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private temporary folder, so tests and laptops work without configuration while
cluster runs never write to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "solstice"):
    """A local session configured like the cluster jobs: AQE on, UI off, UTC."""
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for job outputs and checkpoints.

    Taken from ``spark.checkpoint.dir``; a local session without it gets a fresh
    temporary folder, which is then set as its checkpoint folder too.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a unique child folder; its parent is ours.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach before running jobs that write"
        )
    folder = tempfile.mkdtemp(prefix="solstice-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
