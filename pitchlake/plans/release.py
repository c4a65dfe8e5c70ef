"""Reprocess deliveries quarantined for exceeding text length limits, after the limits are raised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.feeds import FEEDS, Feed
from pitchlake.feeds.faults import FaultType
from pitchlake.model.audit import DeliveryRuns, get_finalized_runs
from pitchlake.model.limits import widen_limits
from pitchlake.model.load import RejectionRule
from pitchlake.model.merge import merge_all
from pitchlake.operators.changes import DELETED
from pitchlake.operators.rows import union_all
from pitchlake.plans.ingest import load_files
from pitchlake.plans.process import load_rows
from pitchlake.plans.reconcile import then_repair
from pitchlake.plans.staging import route_files
from pitchlake.schemas.landing import Limits
from pitchlake.schemas.model import (
    QUARANTINED_FILES,
    QUARANTINE_TABLES,
    TEXT_LIMIT,
    VALIDATION_ERROR_FIELDS,
)
from pitchlake.schemas.table import names
from pitchlake.sources.warehouse import Snapshot, Warehouse


def release_quarantined(
    warehouse: Warehouse,
    limits: Limits,
    feeds: Sequence[Feed] = FEEDS,
    rejection_rule: RejectionRule | None = None,
) -> int:
    """Widen the model's `limits`, retry the deliveries quarantined as too long, and return their count.

    Each delivery is read from quarantine and revalidated in a new audit run; the failed run is retained. It keeps its
    delivery ID, so it cannot overwrite a later delivery. The commit that loads it also removes it from quarantine and
    links the orphan events that reference it. A delivery that is still invalid stays quarantined and is not retried
    until the limits change again.
    """
    widen_limits(warehouse, limits)
    return _release_files(warehouse, feeds, rejection_rule) + _release_rows(warehouse)


def _release_files(
    warehouse: Warehouse, feeds: Sequence[Feed], rejection_rule: RejectionRule | None
) -> int:
    snapshot = warehouse.snapshot()
    files = snapshot.read(QUARANTINED_FILES).drop(*names(VALIDATION_ERROR_FIELDS))
    runs = DeliveryRuns.retry(
        warehouse, _find_stale_rejections(snapshot, route_files(files, feeds))
    )
    if runs.count:
        with runs.transaction() as txn:
            txn.write(QUARANTINED_FILES, runs.rows.withColumn(DELETED, F.lit(True)))
            load_files(txn, runs, files, feeds, then_repair(merge_all), rejection_rule)
    return runs.count


def _release_rows(warehouse: Warehouse) -> int:
    snapshot = warehouse.snapshot()
    quarantined = {
        table: snapshot.read(quarantine_table)
        for table, quarantine_table in QUARANTINE_TABLES.items()
        if snapshot.parts(quarantine_table)
    }
    if not quarantined:
        return 0
    delivery_keys = union_all(
        df.select("feed", "delivery_id") for df in quarantined.values()
    )
    runs = DeliveryRuns.retry(
        warehouse, _find_stale_rejections(snapshot, delivery_keys)
    )
    if runs.count:
        with runs.transaction() as txn:
            for table, df in quarantined.items():
                txn.replace(
                    QUARANTINE_TABLES[table],
                    df.join(runs.rows, ["feed", "delivery_id"], "left_anti"),
                )
            landed = {table: table.conform(df) for table, df in quarantined.items()}
            load_rows(
                txn, runs, landed, then_repair(merge_all), numbered_by="delivery_id"
            )
    return runs.count


def _find_stale_rejections(snapshot: Snapshot, quarantined: DataFrame) -> DataFrame:
    """Return the runs that rejected a quarantined delivery as too long before the latest limit change."""
    last_change_audit_id = (
        snapshot.read(TEXT_LIMIT).agg(F.max("audit_id")).first()[0] or 0
    )
    rejections = get_finalized_runs(snapshot).where(
        (F.col("fault") == FaultType.TOO_LONG.label)
        & (F.col("audit_id") < last_change_audit_id)
    )
    return rejections.join(quarantined, ["feed", "delivery_id"], "left_semi")
