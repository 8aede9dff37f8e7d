"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "shelfscope") -> SparkSession:
    """Return a session configured for the reports: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is read from ``spark.checkpoint.dir``. Only a local session may run
    without it; it then gets a folder of its own under the system temp folder.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        master = conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its tables"
            )
        folder = tempfile.mkdtemp(prefix="shelfscope-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/shelfscope/{job}/{uuid.uuid4().hex}"
