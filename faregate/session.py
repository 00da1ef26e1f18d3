"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE re-plans joins and coalesces or
# splits shuffle partitions at run time; timestamps are zone-free
# (timestamp_ntz) but any cast to an instant is pinned to UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "faregate",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_prepared: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and make sure that a checkpoint folder is set, once per application.

    The checkpoint folder is the one that ``spark.checkpoint.dir`` names.
    Only where that is unset, a new folder under ``/tmp`` of the cluster's
    default file system is used, which all executors can read.
    """
    context = spark.sparkContext
    if context.applicationId in _prepared:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if os.path.isdir(root):
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="faregate-"), "faregate"), "zip",
                                      root, "faregate")
        context.addPyFile(archive)
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            store = context._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:"
            if store.startswith("file:") and not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = f"{store.rstrip('/')}/tmp/faregate-{uuid.uuid4().hex}"
        context.setCheckpointDir(folder)
    _prepared.add(context.applicationId)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and stage their outputs there, so every executor can
    read what another wrote.
    """
    prepare_session(spark)
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, never-used folder under the shared folder for one run's output."""
    return f"{shared_folder(spark)}/faregate/{purpose}/{uuid.uuid4().hex}"
