"""Session settings and shared storage locations.

Jobs that write files (model snapshots, quarantine tables, streaming checkpoints) need a folder that
every executor can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``, which
is only read here.  A local-mode session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Floor the project adds to every weighted density in its E-step: 2^-23.
PROJECT_FLOOR = 2.0 ** -23

# Eigenvalues at or below max(eigenvalue) * 1e6 * 2^-52 count as zero when a covariance is factorised.
EIGEN_CUTOFF_FACTOR = 1e6 * 2.0 ** -52

# Spherical variance the project gives every component of a model started from means.
PROJECT_START_VARIANCE = 10.0

# Absolute change of the total log-likelihood below which a fit stops.
PROJECT_TOLERANCE = 0.5


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, as configured on the session.

    A session without one gets a fresh folder of its own only when it runs in local mode, where the
    driver and the executors share one machine; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="topicmix-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of the job ``name``."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def local_session(app: str = "topicmix", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, Arrow on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
