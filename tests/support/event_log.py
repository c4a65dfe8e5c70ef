"""Collect execution metrics from Spark's event log for the jobs run in a `with` block."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    bytes_shuffled: int = 0
    n_tasks: int = 0
    n_python_tasks: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Collect input and shuffle metrics for the block's tasks, excluding jobs from concurrent tests."""
    sc = spark.sparkContext
    jvm = spark._jvm
    run_id = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    spark_conf = sc._jsc.sc().getConf().set("spark.eventLog.compress", "false")
    spark_conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    hadoop_conf = sc._jsc.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        run_id, jvm.scala.Option.empty(), log_dir_uri, spark_conf, hadoop_conf
    )
    listener.start()
    sc._jsc.sc().addSparkListener(listener)
    sc.setLocalProperty("measured", run_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("measured", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        sc._jsc.sc().removeSparkListener(listener)
        listener.stop()

    stage_ids = set()
    with (folder / run_id).open() as log_file:
        for event in map(json.loads, log_file):
            if (
                event["Event"] == "SparkListenerJobStart"
                and event["Properties"].get("measured") == run_id
            ):
                stage_ids.update(event["Stage IDs"])
            elif (
                event["Event"] == "SparkListenerTaskEnd"
                and event["Stage ID"] in stage_ids
            ):
                metrics.n_tasks += 1
                accumulator_names = {
                    accumulator.get("Name")
                    for accumulator in event["Task Info"]["Accumulables"]
                }
                metrics.n_python_tasks += (
                    "data sent to Python workers" in accumulator_names
                )
                metrics.rows_read += event["Task Metrics"]["Input Metrics"][
                    "Records Read"
                ]
                metrics.bytes_shuffled += event["Task Metrics"][
                    "Shuffle Write Metrics"
                ]["Shuffle Bytes Written"]
