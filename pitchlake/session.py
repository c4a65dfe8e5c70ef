"""SparkSession setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pitchlake.sources.filesystem import ManagedDirectory

K = TypeVar("K")
T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates more classes than the default codegen cache holds, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The library adds no JARs or files to a session, so sessions can share generated classes and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. These settings do not affect results."""
    builder = SparkSession.builder.appName("pitchlake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless a limit is already configured.

    Rows containing whole files always fill Spark's much larger default, and idle workers retain that memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Set file listing parallelism to one task per core, unless it is already configured.

    By default Spark launches one task per directory, and that overhead far exceeds the cost of the listing.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory (`spark.checkpoint.dir`), which survives executor loss."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pitchlake-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, folder: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to shared storage and read them back, by default in the DataFrame's own session.

    This truncates the lineage, freezes non-deterministic columns and gives the planner accurate size statistics.
    If `folder` is omitted, a temporary directory is used and deleted when the application exits.
    """
    spark = spark or rows.sparkSession
    folder = (
        folder
        or f"{ManagedDirectory(spark, get_checkpoint_dir(spark)).until_exit()}/rows"
    )
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def run_in_dependency_order(
    spark: SparkSession,
    actions: Mapping[K, Callable[[], T]],
    after: Mapping[K, Iterable[K]],
) -> dict[K, T]:
    """Run each Spark action as soon as its dependencies, the earlier actions listed in `after`, have succeeded.

    Running actions concurrently keeps small jobs from leaving the cluster idle. By the time this returns
    or raises, every action has either finished or been skipped because of an upstream failure.
    """

    def run_when_ready(action: Callable[[], T], dependencies: list[Future]) -> T:
        for dependency in dependencies:
            dependency.result()
        return action()

    futures: dict[K, Future] = {}
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        for name, action in actions.items():
            dependencies = [
                futures[upstream]
                for upstream in after.get(name, ())
                if upstream in actions
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_when_ready), action, dependencies
            )
    return {name: future.result() for name, future in futures.items()}


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    return list(run_in_dependency_order(spark, dict(enumerate(actions)), {}).values())
