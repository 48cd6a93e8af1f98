"""Session helpers: building a local session and finding shared scratch space."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


log = logging.getLogger(__name__)


def build_session(master: str = "local[*]", app_name: str = "ratingflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings every job here expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs put intermediate tables, stream checkpoints and exported files below it,
    so every executor of a cluster can reach them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session: a private local folder is shared by construction.
        local = tempfile.mkdtemp(prefix="ratingflow-")
        log.warning("spark.checkpoint.dir is not set; using %s for this local session", local)
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/ratingflow/{name}-{uuid.uuid4().hex}"


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
