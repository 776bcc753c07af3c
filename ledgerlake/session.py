"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every ledgerlake job relies on: UTC dates from timestamps, adaptive
# execution for runtime broadcast / skew-join / partition coalescing, and no UI.
# Call-site capture for DataFrame errors inspects the Python stack on every
# column function call; the jobs build large plans, so it is switched off.
SESSION_DEFAULTS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerlake",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


# Settings a job applies to whatever session it is given: dates taken from
# load timestamps are UTC days; tables with a folder for each day are listed by a
# few tasks, not by one for each folder, and written by all cores even when small;
# Python gets long values, such as whole files, in batches of a bounded size.
# Only settings that a running session may change belong here.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def apply_job_settings(spark: SparkSession) -> None:
    for key, value in JOB_SETTINGS.items():
        if conf_value(spark, key) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh private folder, so tests and single-machine runs
    work; a cluster session without the setting is an error because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    local = tempfile.mkdtemp(prefix="ledgerlake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's state."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")


def at_once(spark: SparkSession, calls: Sequence[Callable]) -> list:
    """The results of independent calls, made at the same time, in their order.

    A small Spark job is mostly planning and waiting, and leaves the cluster idle when it runs
    alone. An error of a call reaches the caller after all others have ended.
    """
    with ThreadPoolExecutor(max(1, len(calls))) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(call)) for call in calls]
    return [call.result() for call in started]


def conf_value(spark: SparkSession, key: str, default: str | None = None) -> str | None:
    """Read a session setting without failing when it is absent."""
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return default if value is None else value
