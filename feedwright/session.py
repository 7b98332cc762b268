"""Session set-up shared by every job.

Jobs receive a session from the caller, so they only adjust what their results
depend on: the session time zone (all feed days and hours are UTC), the share of a
table that one task reads, and the checkpoint folder used to cut long lineages.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings the jobs are tuned for; callers that build their own session may reuse them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}

# Feed rows compress some tenfold and most keys differ, so a task that counts or sorts them by key
# takes many times the bytes that it reads. It gets less than Spark's 128 and 64 MB, unless the caller has chosen.
TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def build_session(master: str | None = None, app_name: str = "feedwright", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, in which feed days and hours are defined, and bound what a task reads."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    for key, value in TASK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


# Private checkpoint folders of local sessions that name none, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job-owned tables, shared by all executors.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session may run
    without it; it then gets a fresh private folder for the application. A cluster
    session without the setting is refused, since a machine-local folder would not
    survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="feedwright-ckpt-")
            _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint root, owned by the calling job run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}") if "://" not in root else f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    return path
