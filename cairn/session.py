"""Spark session defaults and the shared work folder that jobs write into.

Jobs that persist tables (staging, current state, history, snapshots) write under the
folder the cluster names in ``spark.checkpoint.dir``, which on a cluster is a shared file
system every executor can reach. The same folder backs ``DataFrame.checkpoint()``, which
jobs use to cut long lineages so that a lost executor never forces a recompute from the
first scan.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "cairn",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the operators are planned for.

    Adaptive execution coalesces small shuffle partitions, converts joins to broadcast
    joins only when the measured size of one side is below the threshold, and splits
    skewed join partitions. Time is pinned to UTC so that dates derived from timestamps do
    not depend on the machine. Streaming state lives in RocksDB, so state keyed on log
    ids can outgrow executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # streaming state (seen log ids, running aggregates) spills to local disk
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local session (a laptop or a test), a private folder
    is created and registered as the checkpoint folder. On a cluster the setting must be
    given, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster")
            folder = tempfile.mkdtemp(prefix="cairn-work-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the work folder for one run of one job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_folder(spark)}/cairn-runs/{label}-{stamp}-{uuid.uuid4().hex[:10]}"


def checkpointed(df):
    """``df.checkpoint()`` into the shared work folder, set up first if needed."""
    work_folder(df.sparkSession)
    return df.checkpoint()
