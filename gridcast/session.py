"""Session helpers: a configured SparkSession and shared work folders.

Jobs that write intermediate or result tables put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``). When the setting is
unset and Spark runs in local mode (tests, a laptop), a private folder is
created and registered as the checkpoint folder; on a cluster an unset
setting is an error, because a machine-local folder is not visible to other
executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(
    app_name: str = "gridcast",
    master: str | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """Build or fetch a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a "
                "folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="gridcast-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/gridcast-{name}-{uuid.uuid4().hex[:12]}"
