"""Point-in-time restore of the model from the archived rows of its deliveries."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import functions as F

from pitchlake.functions.times import utc_literal
from pitchlake.model.audit import named_run
from pitchlake.model.history import (
    IncompleteHistoryError,
    check_archive,
    read_active_archived_rows,
)
from pitchlake.model.merge import MERGED_TABLES, build_merge
from pitchlake.model.orphans import write_inverted_ledger, repair_orphans
from pitchlake.operators.rows import union_all
from pitchlake.plans.process import merge_prevalidated
from pitchlake.schemas.model import (
    ARCHIVE_TABLES,
    AUDIT,
    CODE,
    EVENT,
    IMPORTED_TABLES,
    EVENT_DIMENSIONS,
    MODEL_TABLES,
    ORPHAN_LEDGER,
    ORPHANS_BY_UID,
    QUALIFIER,
    HISTORY_TABLES,
)
from pitchlake.session import run_in_parallel
from pitchlake.sources.warehouse import Snapshot, Warehouse

# Run name recorded in the audit table for restores. A restored model has no other kind of run.
RUN_NAME = "restoration from the archive"

_RESTORED_TABLES = [
    table for table in MERGED_TABLES if table not in ARCHIVE_TABLES.values()
]


def restore(warehouse: Warehouse, as_of: datetime, target: Warehouse) -> None:
    """Rebuild the model in `target` from deliveries that arrived strictly before `as_of`. Naive datetimes are UTC.

    Later corrections are reverted, and events whose team, player or match arrived later become orphans again. Withdrawn
    deliveries are excluded, and surrogate keys and audit columns are regenerated. `warehouse` is never modified.
    Nothing is written if its archive is incomplete, or if `target` contains anything other than a previous restore,
    which is replaced in a single commit.

    Rows imported during a migration are included regardless of `as_of` and keep their keys.
    """
    source = warehouse.snapshot()
    run_in_parallel(
        warehouse.spark,
        [partial(check_archive, source), partial(_check_import_retained, source)],
    )
    _check_replaceable(target.snapshot())
    cutoff = utc_literal(
        as_of.astimezone(UTC) if as_of.tzinfo else as_of.replace(tzinfo=UTC)
    )
    landed = {
        table: df.where(F.col("arrived_at") < cutoff)
        for table, df in read_active_archived_rows(source).items()
    }

    with named_run(target, RUN_NAME) as (txn, run):
        stale_tables = [
            table
            for table in (*_RESTORED_TABLES, *HISTORY_TABLES.values(), ORPHANS_BY_UID)
            if txn.parts(table)
        ]
        initial_data = {table: table.empty(txn.spark) for table in stale_tables} | {
            CODE: source.read(CODE)
        }
        initial_data |= {
            table: source.read(import_table)
            for table, import_table in IMPORTED_TABLES.items()
            if not source.is_blank(import_table)
        }
        run_in_parallel(
            txn.spark,
            [partial(txn.replace, table, df) for table, df in initial_data.items()],
        )
        if txn.exists(ORPHANS_BY_UID) and not txn.is_blank(ORPHAN_LEDGER):
            write_inverted_ledger(txn)

        # A single merge writes events after all dimensions, so only imported events can still need orphan repair.
        merge_prevalidated(txn, run, landed, build_merge(*_RESTORED_TABLES))
        if not source.is_blank(IMPORTED_TABLES[ORPHAN_LEDGER]):
            repair_orphans(txn, run.audit_id, run.now)
        missing_tables = [
            table for table in (*MODEL_TABLES, ORPHAN_LEDGER) if not txn.exists(table)
        ]
        run_in_parallel(
            txn.spark,
            [
                partial(txn.replace, table, table.empty(txn.spark))
                for table in missing_tables
            ],
        )


def _check_import_retained(source: Snapshot) -> None:
    import_predicates = dict.fromkeys(EVENT_DIMENSIONS, "first_delivery IS NULL")
    import_predicates |= dict.fromkeys((EVENT, QUALIFIER), "was_imported")
    missing_rows = union_all(
        source.read(table)
        .where(predicate)
        .join(source.read(IMPORTED_TABLES[table]), [*table.key], "left_anti")
        .select()
        for table, predicate in import_predicates.items()
    )
    if not missing_rows.isEmpty():
        raise IncompleteHistoryError(
            "the model began with imported rows that were not kept"
        )


def _check_replaceable(target: Snapshot) -> None:
    if (
        target.version
        and not target.read(AUDIT)
        .agg(F.bool_and(F.col("file_name").eqNullSafe(RUN_NAME)))
        .first()[0]
    ):
        raise ValueError(f"{target.location} holds tables that are no restoration")
