"""The initial snapshot of a migrated model. Its rows belong to no delivery, so they precede all other versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from pitchlake.model.history import IncompleteHistoryError
from pitchlake.model.orphans import restore_ledger_entries, repair_orphans
from pitchlake.operators.joins import lookup
from pitchlake.operators.key_ranges import partition_by_key_range
from pitchlake.schemas.model import EVENT, IMPORTED_TABLES, ORPHAN_LEDGER, QUALIFIER
from pitchlake.schemas.table import Table
from pitchlake.session import materialize
from pitchlake.sources.warehouse import Snapshot, Transaction


def register_import_snapshot(tables: Transaction, table: Table) -> None:
    """Register the folder just written by the import of `table` as a separate table. No data is copied."""
    if table in IMPORTED_TABLES and not tables.is_blank(table):
        (part,) = tables.parts(table)
        tables.adopt(IMPORTED_TABLES[table], f"{tables.location}/{part['path']}")


def read_imported_rows(tables: Snapshot, table: Table, keys: DataFrame) -> DataFrame:
    """Return the rows in the import snapshot of `table` that match `keys`."""
    return tables.read(IMPORTED_TABLES[table], near=keys).join(
        keys, keys.columns, "left_semi"
    )


def check_import_snapshot(tables: Snapshot, table: Table, rows: DataFrame) -> None:
    """Raise `IncompleteHistoryError` if any of `rows` has only its imported version left and the snapshot lacks it."""
    required_keys = rows.where("was_imported AND last_delivery IS NULL").select(
        *table.key
    )
    if missing := required_keys.join(
        tables.read(IMPORTED_TABLES[table], near=required_keys),
        required_keys.columns,
        "left_anti",
    ).first():
        raise IncompleteHistoryError(
            f"the {table.name} {missing[0]} was imported, and {IMPORTED_TABLES[table].name} lacks it"
        )


def restore_imported_events(
    tables: Transaction, uids: DataFrame, audit_id: int, now: datetime
) -> None:
    """Restore the imported events among `uids` with their original keys, audit columns and ledger entries.

    Teams, players and matches that have arrived since the import are linked immediately.
    """
    events = materialize(
        read_imported_rows(tables, EVENT, uids), tables.scratch_folder()
    )
    if events.isEmpty():
        return
    uids = events.select("src_event_uid")
    tables.write(EVENT, partition_by_key_range(events, uids))
    restore_ledger_entries(
        tables, read_imported_rows(tables, ORPHAN_LEDGER, uids.toDF("pk_value"))
    )
    repair_orphans(tables, audit_id, now, of_events=uids)


def restore_imported_qualifiers(tables: Transaction, uids: DataFrame) -> None:
    """Restore the imported qualifiers among `uids`, unless a delivery has replaced their event."""
    qualifiers = materialize(
        read_imported_rows(tables, QUALIFIER, uids), tables.scratch_folder()
    )
    parent_events = tables.read(
        EVENT, near=qualifiers.select("src_event_uid")
    ).selectExpr("src_event_uid", "event_id AS owner")
    restorable = lookup(qualifiers, parent_events, src_event_uid="src_event_uid").where(
        "src_event_uid IS NULL OR owner = event_id"
    )
    tables.write(
        QUALIFIER,
        partition_by_key_range(restorable, qualifiers.select(*QUALIFIER.ranged_by)),
    )
