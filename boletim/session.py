"""Spark session setup and the scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from posixpath import normpath
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from boletim.errors import SettingError
from boletim.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
INITIAL_SHUFFLE_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_CONCURRENT_JOBS = 8

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCRATCH_NAME = f"boletim-{uuid.uuid4().hex}"
_scratch_lock = threading.Lock()
_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. spark-submit options and `settings` override library defaults."""
    builder = SparkSession.builder.appName("boletim")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    cores = get_parallelism(spark)
    conf = spark.sparkContext.getConf()
    defaults = (
        {SHUFFLE_SETTING: str(cores)} if is_local(spark) else cluster_defaults(cores)
    )
    for name, value in defaults.items():
        spark.conf.set(name, conf.get(name, (settings or {}).get(name, value)))
    return spark


def cluster_defaults(cores: int) -> dict[str, str]:
    """Return the default Spark configuration for a cluster.

    Shuffles start with many partitions for AQE to coalesce, skew join optimization is forced, and
    streaming state is stored on disk in RocksDB.
    """
    state_store = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    return {
        INITIAL_SHUFFLE_SETTING: str(max(8 * cores, 2000)),
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.streaming.stateStore.providerClass": state_store,
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the whole application runs on this machine."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM. False for `local-cluster` mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for a workload of unknown size.

    A cluster may still be starting or scaling up, so use at least its initial shuffle partition
    count.
    """
    if is_local(spark):
        return get_parallelism(spark)
    partitions = spark.conf.get(INITIAL_SHUFFLE_SETTING, None) or spark.conf.get(
        SHUFFLE_SETTING
    )
    return max(get_parallelism(spark), int(partitions))


def scratch_root(spark: SparkSession) -> str:
    """Return this process's scratch directory under `spark.checkpoint.dir`.

    On a cluster, that setting must point to shared storage. Only a local session falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _scratch_lock:
        current = sc.getCheckpointDir()
        if current is None or (
            shared_dir and normpath(urlparse(shared_dir).path) not in current
        ):
            if not shared_dir and not is_local(spark):
                raise SettingError(
                    f"Set {CHECKPOINT_SETTING} to a folder that executors share."
                )
            sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="boletim-"))
    return storage.join(sc.getCheckpointDir(), _SCRATCH_NAME)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return storage.join(scratch_root(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def remove_scratch_root(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    if spark.sparkContext.getCheckpointDir() is not None:
        storage.remove_folder(scratch_root(spark))


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, using `spark` if given.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it gives the optimizer
    accurate size statistics, so later broadcast decisions do not rely on estimates.
    """
    spark = spark or df.sparkSession
    path = storage.join(
        _steps_folder.get() or scratch_root(spark), f"step-{uuid.uuid4().hex}"
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialized in this context to limit scratch storage usage."""
    steps_dir = new_scratch_path(spark, "steps")
    token = _steps_folder.set(steps_dir)
    try:
        yield
    finally:
        _steps_folder.reset(token)
        storage.remove_folder(steps_dir)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to independent items concurrently, so small Spark jobs can use idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
