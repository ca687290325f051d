"""Spark session defaults and the shared working folder.

Jobs that write intermediate tables, checkpoints or models put them under the folder named
by ``spark.checkpoint.dir``, or else in the warehouse. On a cluster both are shared storage
(HDFS, S3, ...); on a laptop the same code uses local folders.
"""

from __future__ import annotations

import hashlib
import shutil
import tempfile
import uuid
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for. The window-group-limit threshold is
# raised above the default per-class cap (2000) so that ranking windows with a
# small limit keep their map-side top-k.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None,
    app_name: str = "scamsieve",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.session.timeZone":
            continue
        try:
            spark.conf.set(key, value)
        except Exception:  # static or locked settings keep the session's value
            pass


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder: ``spark.checkpoint.dir``, or where that is unset a
    folder in the warehouse, which all executors share as well."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None) or f"{warehouse}/scamsieve-checkpoints")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint folder for tables and models of the jobs."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "scamsieve-work", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, never reused folder for the outputs of one run."""
    return work_dir(spark, *parts, "run-" + uuid.uuid4().hex[:12])


def folder_key(*values: str) -> str:
    """Short stable digest used to key work folders by their inputs."""
    return hashlib.sha1("\x1f".join(values).encode("utf-8")).hexdigest()[:16]


@lru_cache(maxsize=None)
def _send_package(application: str) -> None:
    package = Path(__file__).resolve().parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def send_package(spark: SparkSession) -> None:
    """Let Spark hand this package to the executors, whose Python workers import it."""
    _send_package(spark.sparkContext.applicationId)
