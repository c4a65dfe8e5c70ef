"""Roll back event deliveries, leaving the model as if they had never been loaded."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.model import facts, imported
from pitchlake.model.audit import named_run
from pitchlake.model.history import check_archive, read_active_archived_rows
from pitchlake.model.load import LoadContext
from pitchlake.model.orphans import record_orphans
from pitchlake.operators.bloom import filter_with_bloom
from pitchlake.operators.changes import DELETED
from pitchlake.operators.joins import build_pushdown_filter, lookup
from pitchlake.operators.rows import union_all, filter_not_null
from pitchlake.schemas.landing import LANDED_EVENTS
from pitchlake.schemas.model import (
    EVENT,
    EVENT_EDITION,
    IMPORTED_TABLES,
    QUALIFIER,
    WITHDRAWAL,
)
from pitchlake.session import run_in_parallel, materialize
from pitchlake.sources.warehouse import Warehouse

# Run name recorded in the audit table for withdrawals.
RUN_NAME = "withdrawal of deliveries"


def withdraw(warehouse: Warehouse, deliveries: DataFrame) -> int:
    """Roll back the `deliveries` that loaded events and are not yet withdrawn, in one commit, and return their count.

    Rows they overwrote or deleted are restored from the archived rows of other deliveries, falling back to the import
    snapshot with its original keys. Unaffected rows keep their keys and audit columns. If a required row is in neither
    source, `IncompleteHistoryError` is raised and no delivery is marked as withdrawn.
    """
    snapshot = warehouse.snapshot()
    check_archive(snapshot, [LANDED_EVENTS])
    active_rows = read_active_archived_rows(snapshot, [LANDED_EVENTS])[LANDED_EVENTS]
    withdrawn = _filter_archived_rows(active_rows, deliveries, "delivery_id")
    if withdrawn.isEmpty():
        return 0
    with named_run(warehouse, RUN_NAME) as (txn, run):
        withdrawn = materialize(
            withdrawn.select("delivery_id", "e_uid", "q_uid"), txn.scratch_folder()
        )
        txn.write(
            WITHDRAWAL,
            withdrawn.select(
                "delivery_id", F.lit(run.audit_id).alias("audit_id")
            ).distinct(),
        )
        remaining = read_active_archived_rows(txn, [LANDED_EVENTS])[
            LANDED_EVENTS
        ].withColumn("audit_id", F.lit(run.audit_id))

        context = LoadContext(
            txn, {LANDED_EVENTS: withdrawn}, txn.n_written(WITHDRAWAL), run.now
        )
        affected_event_uids, deleted_event_uids = _restore_events(
            context, withdrawn, remaining
        )
        withdrawn_versions = (
            filter_not_null(withdrawn, "e_uid")
            .selectExpr("e_uid AS src_event_uid", "delivery_id")
            .distinct()
        )
        rollback_tasks = [
            lambda: _restore_qualifiers(
                context, withdrawn, remaining, affected_event_uids
            ),
            lambda: record_orphans(context, outdated_uids=affected_event_uids),
            lambda: txn.write(
                EVENT_EDITION, withdrawn_versions.withColumn(DELETED, F.lit(True))
            ),
        ]
        unmatched_qualifier_uids, *_ = run_in_parallel(txn.spark, rollback_tasks)
        if not txn.is_blank(IMPORTED_TABLES[EVENT]):
            imported.restore_imported_events(
                txn, deleted_event_uids, run.audit_id, run.now
            )
        if not txn.is_blank(IMPORTED_TABLES[QUALIFIER]):
            imported.restore_imported_qualifiers(txn, unmatched_qualifier_uids)
        return context.n_deliveries


def _restore_events(
    context: LoadContext, withdrawn: DataFrame, remaining: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Revert events last written by a withdrawn delivery to their latest remaining version, or delete them if none exists.

    Returns the UIDs of all affected events and the UIDs of the deleted ones.
    """
    txn = context.tables
    withdrawn_keys = withdrawn.selectExpr(
        "e_uid AS src_event_uid", "delivery_id AS last_delivery"
    )
    current_events = txn.read(EVENT, near=withdrawn_keys.select("src_event_uid")).join(
        withdrawn_keys, withdrawn_keys.columns, "left_semi"
    )
    affected = current_events.selectExpr(
        "src_event_uid", "event_id AS replaced_event_id", "was_imported"
    )
    affected = materialize(affected, txn.scratch_folder())
    uids = affected.selectExpr("src_event_uid AS e_uid")
    remaining_versions = materialize(
        _filter_archived_rows(remaining, uids, "e_uid").drop(
            *LANDED_EVENTS.landed_only
        ),
        txn.scratch_folder(),
    )
    events = affected.join(
        facts.get_incoming_events(remaining_versions), "src_event_uid", "left"
    )
    imported.check_import_snapshot(txn, EVENT, events)
    restore_context = replace(context, landed={LANDED_EVENTS: remaining_versions})
    facts.insert_events(
        restore_context, events.withColumn(DELETED, F.isnull("last_delivery"))
    )
    return uids, events.where("last_delivery IS NULL").select("src_event_uid")


def _restore_qualifiers(
    context: LoadContext,
    withdrawn: DataFrame,
    remaining: DataFrame,
    event_uids: DataFrame,
) -> DataFrame:
    """Recompute each qualifier that appears in a withdrawn delivery or ever belonged to an event in `event_uids`.

    Returns the UIDs of those that appear in no remaining delivery.
    """
    txn = context.tables
    imported_uids = imported.read_imported_rows(
        txn, QUALIFIER, event_uids.toDF("src_event_uid")
    ).select("src_qualifier_uid")
    uids = union_all(
        df.select("q_uid")
        for df in (withdrawn, _filter_archived_rows(remaining, event_uids, "e_uid"))
    ).union(imported_uids)
    uids = materialize(filter_not_null(uids, "q_uid").distinct(), txn.scratch_folder())
    incoming = materialize(
        facts.get_incoming_qualifiers(_filter_archived_rows(remaining, uids, "q_uid")),
        txn.scratch_folder(),
    )
    uids = uids.toDF("src_qualifier_uid")

    parent_events = txn.read(EVENT, near=incoming.select("src_event_uid"))
    parent_events = parent_events.select("src_event_uid", "last_delivery", "event_id")
    with_event_ids = lookup(
        incoming,
        parent_events,
        src_event_uid="src_event_uid",
        last_delivery="last_delivery",
    )
    existing = txn.read(QUALIFIER, near=uids, with_deleted=True)
    existing = existing.selectExpr(
        "src_qualifier_uid", "was_imported", "(last_delivery, event_id) AS was"
    )
    resolved = uids.join(with_event_ids, "src_qualifier_uid", "left").join(
        existing, "src_qualifier_uid", "left"
    )
    changed = materialize(
        resolved.where("NOT was <=> (last_delivery, event_id)"), txn.scratch_folder()
    )
    imported.check_import_snapshot(txn, QUALIFIER, changed)
    facts.insert_qualifiers(context, changed)
    return uids.join(incoming, "src_qualifier_uid", "left_anti")


def _filter_archived_rows(
    archived: DataFrame, keys: DataFrame, key_column: str
) -> DataFrame:
    """Return the archived rows matching `keys`. Non-matching rows, the vast majority, are pruned before any shuffle."""
    keys = filter_not_null(keys, key_column).select(
        F.col(key_column).cast(archived.schema[key_column].dataType)
    )
    return filter_with_bloom(
        archived.where(build_pushdown_filter(keys, key_column)),
        [F.col(key_column)],
        keys,
        keys.count(),
        "left_semi",
    )
