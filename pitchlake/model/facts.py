"""Merge the event and qualifier fact tables. A resent event is fully replaced, along with all its qualifiers.

The latest delivery takes precedence regardless of load order, so an interrupted or delayed load can be backfilled
at any time. Only the rows of the batch are written; the stored tables are only looked up by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.names import add_uid_prefix
from pitchlake.functions.times import utc_literal
from pitchlake.model.codes import EVENT_TYPE, QUALIFIER_TYPE, with_code
from pitchlake.model.load import LoadContext, to_model
from pitchlake.operators.changes import DELETED
from pitchlake.operators.joins import lookup
from pitchlake.operators.key_ranges import partition_by_key_range, pruned_semi_join
from pitchlake.operators.rows import get_last_rows, filter_not_null
from pitchlake.schemas.landing import LANDED_EVENTS
from pitchlake.schemas.model import (
    CODE,
    EVENT,
    EVENT_EDITION,
    EVENT_FOREIGN_KEYS,
    QUALIFIER,
)
from pitchlake.schemas.table import Table
from pitchlake.session import materialize

# Mappings from landing columns to model columns.
EVENT_COLUMNS = {
    "e_uid": "src_event_uid",
    "delivery_id": "last_delivery",
    "event_id": "src_event_id",
    "type_id": "src_type_id",
    "event_version": "version",
    "x": "x",
    "y": "y",
    "outcome": "outcome",
    "event_min": "min",
    "event_sec": "sec",
    "period_id": "period_id",
    **{fk.landed_column: fk.sent_column for fk in EVENT_FOREIGN_KEYS},
}
QUALIFIER_COLUMNS = {
    "q_uid": "src_qualifier_uid",
    "delivery_id": "last_delivery",
    "qualifier_id": "src_qualifier_id",
    "q_value": "value",
}

# A migrated row has no delivery id, so any delivery supersedes it.
_IS_NEWER = (
    "last_delivery IS NOT NULL AND coalesce(last_delivery > stored_delivery, true)"
)


def merge_events(load: LoadContext) -> None:
    """Write the latest version of each event under a new surrogate key."""
    landed = load.landed[LANDED_EVENTS]
    stored = load.tables.read(
        EVENT, near=landed.selectExpr("e_uid AS src_event_uid")
    ).selectExpr(
        "src_event_uid",
        "event_id AS replaced_event_id",
        "last_delivery AS stored_delivery",
        "was_imported",
    )
    insert_events(
        load,
        get_incoming_events(landed)
        .join(stored, "src_event_uid", "left")
        .where(_IS_NEWER),
    )


def get_incoming_events(landed: DataFrame) -> DataFrame:
    return get_last_rows(landed, ["e_uid"]).selectExpr(
        *to_model(EVENT_COLUMNS), "audit_id AS insert_audit_id"
    )


def insert_events(load: LoadContext, events: DataFrame) -> None:
    """Write events derived from the load's landed rows. Foreign keys that cannot be resolved stay null."""
    tables = load.tables
    landed = load.landed[LANDED_EVENTS]
    events = with_code(
        events, tables.read(CODE), EVENT_TYPE, "src_type_id", "code_id AS type_id"
    )
    for fk in EVENT_FOREIGN_KEYS:
        (natural_key,), surrogate_key = fk.dimension.key, fk.dimension.surrogate
        dimension = tables.read(
            fk.dimension, near=landed.select(add_uid_prefix(fk).alias(natural_key))
        )
        keys = dimension.selectExpr(
            f"{natural_key} AS uid", f"{surrogate_key} AS {fk.key_column}"
        )
        events = lookup(events, keys, uid=add_uid_prefix(fk, fk.sent_column))
    _insert_sorted(load, EVENT, events)


def merge_qualifiers(load: LoadContext) -> None:
    """Delete the qualifiers of replaced events and attach the incoming ones. Must run after `merge_events`.

    A qualifier is active only while its last delivery is also its event's last. Otherwise it is stored as a
    tombstone with that delivery id, so that loading an older file later cannot restore it.
    """
    incoming = get_incoming_qualifiers(load.landed[LANDED_EVENTS])
    changed = incoming.join(
        _read_affected_qualifiers(load), "src_qualifier_uid", "full"
    ).where(f"{_IS_NEWER} OR lost_event")
    with_event_ids = lookup(
        changed,
        load.tables.written(EVENT).select("src_event_uid", "last_delivery", "event_id"),
        src_event_uid=F.expr(f"IF({_IS_NEWER}, src_event_uid, NULL)"),
        last_delivery="last_delivery",
    )
    insert_qualifiers(
        load,
        with_event_ids.withColumn(
            "last_delivery", F.greatest("last_delivery", "stored_delivery")
        ),
    )


def get_incoming_qualifiers(landed: DataFrame) -> DataFrame:
    return get_last_rows(landed, ["q_uid"]).selectExpr(
        *to_model(QUALIFIER_COLUMNS),
        "e_uid AS src_event_uid",
        "audit_id AS insert_audit_id",
    )


def insert_qualifiers(load: LoadContext, qualifiers: DataFrame) -> None:
    """Write qualifiers with their code ids. Those without an `event_id` are marked as deleted."""
    codes = load.tables.read(CODE)
    with_code_ids = with_code(
        qualifiers,
        codes,
        QUALIFIER_TYPE,
        "src_qualifier_id",
        "code_id AS qualifier_code_id",
    )
    _insert_sorted(
        load, QUALIFIER, with_code_ids.withColumn(DELETED, F.isnull("event_id"))
    )


def _read_affected_qualifiers(load: LoadContext) -> DataFrame:
    """Read at least the stored qualifiers that are in the load or whose event was replaced (flagged `lost_event`)."""
    tables = load.tables
    replacement_events = filter_not_null(tables.written(EVENT), "replaced_event_id")
    replaced_events = replacement_events.selectExpr(
        "replaced_event_id AS event_id", "true AS lost_event"
    )

    affected_keys = None
    if tables.is_large(QUALIFIER):
        candidates = pruned_semi_join(
            tables.scan(QUALIFIER, tables.parts(QUALIFIER)),
            replacement_events.select("src_event_uid"),
        )
        incoming_keys = load.landed[LANDED_EVENTS].selectExpr(
            "q_uid AS src_qualifier_uid"
        )
        orphaned_keys = candidates.join(
            replaced_events, "event_id", "left_semi"
        ).select("src_qualifier_uid")
        affected_keys = incoming_keys.union(
            materialize(orphaned_keys, tables.scratch_folder())
        )
    stored = lookup(
        tables.read(QUALIFIER, near=affected_keys, with_deleted=True),
        replaced_events,
        event_id="event_id",
    )
    return stored.selectExpr(
        "src_qualifier_uid",
        "last_delivery AS stored_delivery",
        "was_imported",
        "lost_event",
    )


def record_editions(load: LoadContext) -> None:
    """Record which deliveries contained each event, since the event row keeps only the latest."""
    event_deliveries = filter_not_null(load.landed[LANDED_EVENTS], "e_uid").selectExpr(
        "e_uid AS src_event_uid", "delivery_id"
    )
    load.tables.write(EVENT_EDITION, event_deliveries.distinct())


def _insert_sorted(load: LoadContext, table: Table, rows: DataFrame) -> None:
    """Write rows in uid order. This co-locates each match's rows, so reloading a match reads little unrelated data."""
    landing_columns = {"src_event_uid": "e_uid", "src_qualifier_uid": "q_uid"}
    uids = load.landed[LANDED_EVENTS].select(
        *(F.col(landing_columns[name]).alias(name) for name in table.ranged_by)
    )
    partitioned = partition_by_key_range(
        rows.withColumn("insert_tms", utc_literal(load.now)),
        uids,
        once_per_key=table is EVENT,
    )
    load.tables.write(table, load.tables.with_new_keys(table, partitioned))
