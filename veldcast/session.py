"""Session helpers: the shared scratch folder and a default session."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid

from pyspark.cloudpickle.cloudpickle import register_pickle_by_value
from pyspark.sql import SparkSession


def send_with_tasks(module: str) -> None:
    """Send a module's functions to the executors whole, so that only the driver needs this library."""
    register_pickle_by_value(sys.modules[module])


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or a folder set with
    ``setCheckpointDir``).  Only a local session may have neither: it gets a
    private temporary folder, which executors on other machines could not see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="veldcast-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def default_session(app_name: str = "veldcast") -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UI off)."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
