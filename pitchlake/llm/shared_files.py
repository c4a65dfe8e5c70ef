"""Manifest-based commits for custom-format files that tasks write to and read from shared storage.

Each task attempt writes to unique paths and returns them as rows, which Spark commits as the folder's
manifest. Readers use only the manifest, so orphaned files from failed or duplicate attempts are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def unique_path_stem(folder: str, name: str) -> str:
    return f"{folder}/{name}-{uuid.uuid4().hex}"


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the job that writes and lists `files`, and return the manifest. Fails if `folder` already has one."""
    files.write.parquet(f"{folder}/manifest")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition to about one file per task, since the listing is tiny but each file is expensive to process."""
    return files.repartitionByRange(max(files.count(), 1), files.columns[0])
