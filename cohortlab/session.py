"""Spark session helpers and the shared work folder.

Jobs that write stage tables, checkpoints or exports need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``; a user may
point stage output elsewhere with ``cohortlab.work.dir``.  Only a local-mode session
with neither setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

WORK_DIR_CONF = "cohortlab.work.dir"
Result = TypeVar("Result")


def build_session(app_name: str = "cohortlab", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes (so no input that grows is
    broadcast blindly), coalesces small shuffle partitions and splits skewed join
    partitions, which matters because one item or admission can hold a large share
    of the event rows.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlab-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write their stage tables and exports."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder for one run of ``job``."""
    return f"{work_root(spark)}/cohortlab-runs/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and continue from the files.

    Cuts the lineage, so later steps (and recomputed tasks after a lost executor) start
    from what was written, and each of them reads only the columns it needs.
    """
    path = new_run_dir(df.sparkSession, "checkpoint")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def at_once(spark: SparkSession, steps: Iterable[Callable[[], Result]]) -> list[Result]:
    """The results of steps that don't need each other, whose jobs run at the same time.

    Growing a forest or searching neighbours takes many short jobs, which leave cores idle one by one.
    """
    tasks = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPool(len(tasks)) as pool:
        return pool.map(lambda task: task(), tasks, chunksize=1)
