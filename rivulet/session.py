"""Session helpers: UTC event time, a shared work folder, and a local session for tests and scripts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "rivulet") -> SparkSession:
    """A session with the defaults the jobs assume: UTC, AQE on, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    Only a local session without one (local runs, tests) gets a fresh temporary folder; on a
    cluster a machine-local folder would not survive a lost executor, so a missing
    ``spark.checkpoint.dir`` is an error there.
    """
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder: jobs write checkpoints and sinks there")
        root = tempfile.mkdtemp(prefix="rivulet-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (sinks, stream checkpoints, snapshots) under the shared folder."""
    return f"{ensure_checkpoint_dir(spark)}/rivulet/{job}-{uuid.uuid4().hex[:12]}"
