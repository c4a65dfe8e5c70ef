"""Merge-on-read helpers for tables whose changes are appended with an increasing `write_no`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.joins import filter_by_keys

# Tombstone flag: a row written with this column set to true deletes its key.
DELETED = "is_deleted"


def newest(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the highest `write_no` for each key. Null is treated as a regular key value."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("write_no")))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def apply_changes(base: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `changes` into `base` by `key`. Keys must be unique within each input."""
    return filter_by_keys(base, changes.select(*key), "left_anti").union(changes)
