"""Late-arriving dimensions: events load without waiting for teams, players or matches, and are linked later."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.times import utc_literal
from pitchlake.model.load import LoadContext
from pitchlake.operators.changes import DELETED
from pitchlake.operators.joins import lookup
from pitchlake.operators.key_ranges import partition_by_key_range
from pitchlake.operators.rows import union_all, filter_not_null
from pitchlake.schemas.model import (
    EVENT,
    EVENT_FOREIGN_KEYS,
    ORPHAN_LEDGER,
    ORPHANS_BY_UID,
)
from pitchlake.schemas.table import Table
from pitchlake.session import run_in_parallel, materialize
from pitchlake.sources.warehouse import Snapshot, Transaction

_LEDGER_KEY = list(ORPHAN_LEDGER.key)


def read_event_entries(tables: Snapshot, near: DataFrame | None = None) -> DataFrame:
    """Return the orphan ledger entries for events. Entries for other tables are never modified."""
    return tables.read(ORPHAN_LEDGER, near).where(F.col("ref_table") == EVENT.name)


def read_unresolved_links(tables: Snapshot) -> DataFrame:
    """Return the event entries that can be repaired: those for a team, player or match foreign key."""
    return read_event_entries(tables).where(
        F.col("ref_column").isin([fk.ledger_column for fk in EVENT_FOREIGN_KEYS])
    )


def record_orphans(load: LoadContext, outdated_uids: DataFrame | None = None) -> None:
    """Replace each written event's ledger entries with its unmatched source ids. Must run after `merge_events`.

    If events were also deleted, `outdated_uids` lists both the deleted and the written ones.
    """
    events = load.tables.written(EVENT).withColumnRenamed("src_event_uid", "pk_value")
    unmatched_exprs = ", ".join(
        f"'{fk.ledger_column}', IF({fk.key_column} IS NULL, '{fk.prefix}' || {fk.sent_column}, NULL)"
        for fk in EVENT_FOREIGN_KEYS
    )
    entries = events.selectExpr(
        f"'{EVENT.name}' AS ref_table",
        "pk_value",
        "last_delivery AS delivery_id",
        f"stack({len(EVENT_FOREIGN_KEYS)}, {unmatched_exprs}) AS (ref_column, raw_value)",
    )
    event_keys = (
        events.select("pk_value")
        if outdated_uids is None
        else outdated_uids.toDF("pk_value")
    )
    outdated_entries = read_event_entries(load.tables, near=event_keys).join(
        event_keys, "pk_value", "left_semi"
    )
    old_values = outdated_entries.selectExpr(*_LEDGER_KEY, "raw_value AS old_value")
    _update_ledger(
        load.tables,
        filter_not_null(entries, "raw_value").join(old_values, _LEDGER_KEY, "full"),
        event_keys,
    )


def restore_ledger_entries(tables: Transaction, entries: DataFrame) -> None:
    """Restore earlier ledger `entries` for events that now have none. Entries for other tables were never removed."""
    event_entries = entries.where(F.col("ref_table") == EVENT.name).selectExpr(
        "*", "string(NULL) AS old_value"
    )
    _update_ledger(
        tables,
        event_entries.withColumn(DELETED, F.lit(False)),
        event_entries.select("pk_value"),
    )


def repair_orphans(
    tables: Transaction,
    audit_id: int,
    now: datetime,
    candidate_targets: DataFrame | None = None,
    of_events: DataFrame | None = None,
) -> None:
    """Backfill null foreign keys whose dimension row now exists, and delete the resolved ledger entries.

    A non-null key never changes. Only repaired events are rewritten and get new audit columns, and the
    event table is not read at all if no entry can be resolved. `candidate_targets` restricts the repair to
    a subset of `get_link_targets`; reads of a large ledger are then pruned by those uids.
    `of_events` restricts the repair to the given event uids.
    """
    if tables.is_blank(ORPHAN_LEDGER):
        return
    targets = (
        get_link_targets(tables.read)
        if candidate_targets is None
        else candidate_targets
    )
    pending = read_unresolved_links(tables)
    if of_events is not None:
        pending = read_event_entries(
            tables, event_keys := of_events.toDF("pk_value")
        ).join(event_keys, "pk_value", "left_semi")
    elif candidate_targets is not None and tables.exists(ORPHANS_BY_UID):
        pending = tables.read(
            ORPHANS_BY_UID, near=candidate_targets.selectExpr("uid AS raw_value")
        )
    resolved = materialize(_resolve_entries(pending, targets), tables.scratch_folder())
    if resolved.isEmpty():
        return
    events = tables.read(EVENT, near=resolved.select("src_event_uid")).join(
        resolved, "src_event_uid"
    )
    key_exprs = {
        fk: f"coalesce({fk.key_column}, target_{fk.key_column})"
        for fk in EVENT_FOREIGN_KEYS
    }

    needs_repair = " OR ".join(
        f"{fk.key_column} IS DISTINCT FROM {key_expr}"
        for fk, key_expr in key_exprs.items()
    )
    repaired = events.where(needs_repair).withColumns(
        {fk.key_column: F.expr(key_expr) for fk, key_expr in key_exprs.items()}
        | {"update_tms": utc_literal(now), "update_audit_id": F.lit(audit_id)}
    )

    resolved_uid_exprs = ", ".join(
        f"'{fk.ledger_column}', IF({key_expr} = target_{fk.key_column}, awaited_{fk.key_column}, NULL)"
        for fk, key_expr in key_exprs.items()
    )
    ledger_deletes = events.selectExpr(
        f"'{EVENT.name}' AS ref_table",
        "src_event_uid AS pk_value",
        f"stack({len(key_exprs)}, {resolved_uid_exprs}) AS (ref_column, old_value)",
        "string(NULL) AS raw_value",
    )
    uids = resolved.select("src_event_uid")
    writes = [
        lambda: tables.write(EVENT, partition_by_key_range(repaired, uids)),
        lambda: _update_ledger(
            tables, filter_not_null(ledger_deletes, "old_value"), uids.toDF("pk_value")
        ),
    ]
    run_in_parallel(tables.spark, writes)


def write_inverted_ledger(tables: Transaction) -> None:
    """Rebuild the ledger's inverted index: a copy of the unresolved entries, range-partitioned by the missing uid."""
    entries = filter_not_null(read_unresolved_links(tables), "raw_value")
    tables.replace(
        ORPHANS_BY_UID, partition_by_key_range(entries, entries.select("raw_value"))
    )


def get_link_targets(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Return teams, players and matches with their ledger column (`link`), `uid` and surrogate key (`target`)."""
    return union_all(
        read_table(fk.dimension).selectExpr(
            f"'{fk.ledger_column}' AS link",
            f"{fk.dimension.key[0]} AS uid",
            f"{fk.dimension.surrogate} AS target",
        )
        for fk in EVENT_FOREIGN_KEYS
    )


def _resolve_entries(entries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per event with a resolvable entry, holding the uid and surrogate key of each resolved entry."""
    resolved = filter_not_null(
        lookup(entries, targets, link="ref_column", uid="raw_value"), "target"
    )
    return resolved.groupBy(F.col("pk_value").alias("src_event_uid")).agg(
        *(
            F.expr(
                f"min(IF(ref_column = '{fk.ledger_column}', {column}, NULL)) AS {prefix}_{fk.key_column}"
            )
            for fk in EVENT_FOREIGN_KEYS
            for prefix, column in (("target", "target"), ("awaited", "raw_value"))
        )
    )


def _update_ledger(
    tables: Transaction, changes: DataFrame, event_keys: DataFrame
) -> None:
    """Update the entries of `event_keys` from `old_value` to `raw_value`. By default, a null `raw_value` is a delete.

    The ledger is ordered by event, which is how resends look it up. Once it is large, it is also indexed by uid.
    """
    if has_inverted_index := tables.exists(ORPHANS_BY_UID):
        changes = materialize(changes, tables.scratch_folder())
    flagged_changes = (
        changes
        if DELETED in changes.columns
        else changes.withColumn(DELETED, F.isnull("raw_value"))
    )
    tables.write(ORPHAN_LEDGER, partition_by_key_range(flagged_changes, event_keys))
    if has_inverted_index:
        unpivot_expr = (
            f"stack(2, raw_value, false, old_value, true) AS (raw_value, {DELETED})"
        )
        index_changes = changes.where("NOT raw_value <=> old_value").selectExpr(
            "pk_value", "ref_column", unpivot_expr
        )
        tables.write(
            ORPHANS_BY_UID,
            partition_by_key_range(
                filter_not_null(index_changes, "raw_value"),
                index_changes.select("raw_value"),
            ),
        )
    elif tables.is_large(ORPHAN_LEDGER):
        write_inverted_ledger(tables)
