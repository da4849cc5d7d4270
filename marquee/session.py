"""Session helpers: local sessions for tests and tools, and checkpoint folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "marquee", cores: int = 8, checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with UTC time, adaptive execution and no web UI.

    ``checkpoint_dir`` is only applied when the session has none yet; on a
    cluster the shared folder comes from ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpoint files of DataFrames that are no longer referenced are removed by the cleaner.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set on the context) and makes
    sure ``DataFrame.checkpoint`` writes there.  Jobs that must cut lineage
    call this instead of picking a folder of their own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "this job cuts lineage with checkpoints: set spark.checkpoint.dir to a folder "
                "that every executor can reach"
            )
        # A single-machine session has no shared storage to name; its own disk is the cluster.
        configured = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the checkpoint root for one run of a job.

    The folder around it is made here and removed when the application ends.
    """
    root = checkpoint_root(spark)
    own = os.path.join(root.replace("file:", "", 1) if root.startswith("file:") else root,
                       f"{purpose}-{uuid.uuid4().hex[:12]}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return os.path.join(own, "data")
