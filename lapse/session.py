"""Session settings and the shared working folder used by jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Optional root of the feature store; by default it lives under the shared folder.
STORE_CONF = "spark.lapse.storeDir"


def build_session(master: str = "local[*]", app_name: str = "lapse", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    ANSI mode stays on (division and date parsing use the ``try_`` forms), the session zone is
    UTC so ``yyyyMMdd`` dates never shift, and adaptive execution may coalesce small shuffle
    partitions and split skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables that jobs write (snapshots, exports, stream state).

    It is the folder named by ``spark.checkpoint.dir``, or the checkpoint folder set on the
    context. A single-machine session (``local`` master) without one gets a fresh folder under
    the system's temporary folder; on a cluster every executor must see the same path, so a
    missing setting there is an error.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when the session names none.

    Meant for tests and single-machine runs; cluster sessions set ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if value:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(value)
        return shared_dir(spark)
    os.makedirs(fallback, exist_ok=True)
    sc.setCheckpointDir(fallback)
    return shared_dir(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/lapse/{job}/{uuid.uuid4().hex}"


def store_folder(spark: SparkSession, name: str) -> str:
    """A stable folder reused across runs (the feature store): under ``spark.lapse.storeDir``
    when the session sets it, else under the shared folder."""
    root = spark.conf.get(STORE_CONF, None)
    return f"{root.rstrip('/')}/{name}" if root else f"{shared_dir(spark)}/lapse/{name}"


def side_by_side(spark: SparkSession, *steps: Callable) -> list:
    """The results of steps that don't depend on each other. Model fits are long rows of small jobs, and
    one alone leaves most of a cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]
