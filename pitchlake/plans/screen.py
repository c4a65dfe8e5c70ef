"""Validate incoming files without loading them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.feeds import FEEDS, Feed
from pitchlake.functions.times import utc_now
from pitchlake.model.audit import close_runs, get_finalized_runs
from pitchlake.operators.rows import union_all, filter_not_null
from pitchlake.plans.staging import (
    StagedFiles,
    fetched_uploads,
    quarantine_files,
    route_files,
)
from pitchlake.schemas.model import AUDIT, QUARANTINED_FILES
from pitchlake.sources.drop_folder import list_uploads
from pitchlake.sources.warehouse import Snapshot, Warehouse

UNROUTED = "unrouted"


def screen_files(
    warehouse: Warehouse, files: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> int:
    """Quarantine new files that fail validation, and return their count.

    A rejected file that belongs to a feed also gets a failed audit run, so later loads skip it. A file
    whose name matches no feed is quarantined as 'unrouted'. Valid files are left for a later load.
    """
    start_time = utc_now()
    with warehouse.transaction() as txn:
        candidates = route_files(files, feeds, keep_others=True).drop("digest")
        new_files = candidates.join(
            _get_processed_files(txn, candidates.select("delivery_id")),
            "delivery_id",
            "left_anti",
        )
        staged = StagedFiles.of(txn, files, feeds, new_files)
        if staged.by_feed:
            rejected = new_files.join(
                filter_not_null(staged.verdicts(), "fault"), ["feed", "delivery_id"]
            )
            close_runs(
                txn,
                txn.with_new_keys(
                    AUDIT, rejected.withColumn("start_tms", F.lit(start_time))
                ),
            )
        unrouted = new_files.where("feed IS NULL").withColumns(
            {
                "fault": F.lit(UNROUTED),
                "message": F.lit("the file name belongs to no feed"),
            }
        )
        quarantine_files(txn, files, union_all([txn.written(AUDIT), unrouted]))
        return txn.n_written(QUARANTINED_FILES)


def screen_folder(spark: SparkSession, folder: str, location: str) -> int:
    """Run `screen_files` on all files under `folder`, against the warehouse at `location`."""
    warehouse = Warehouse(spark, location)
    with fetched_uploads(
        warehouse,
        list_uploads(spark, folder),
        partial(_get_processed_files, warehouse.snapshot()),
    ) as files:
        return screen_files(warehouse, files)


def _get_processed_files(tables: Snapshot, near: DataFrame) -> DataFrame:
    processed_dfs = get_finalized_runs(tables, near), tables.read(
        QUARANTINED_FILES, near
    )
    return union_all(df.select(*near.columns) for df in processed_dfs)
