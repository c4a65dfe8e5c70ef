"""Tests for rollback and restore from the archive, and release from quarantine. All test data is synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pitchlake.model.history import IncompleteHistoryError
from pitchlake.model.merge import build_merge
from pitchlake.plans import migrate, process
from pitchlake.plans.release import release_quarantined
from pitchlake.plans.restore import restore
from pitchlake.plans.withdraw import withdraw
from pitchlake.schemas import model
from pitchlake.schemas.inputs import FEED_FILES
from pitchlake.schemas.landing import (
    DECLARED_LIMITS,
    LANDED_EVENTS,
    LANDED_TEAMS,
    LANDING_TABLES,
)
from pitchlake.sources.warehouse import Warehouse
from tests.support.query_runs import LARGE_INPUT_SETTINGS
from tests.support.rows import make_df, settings, collect_tuples
from tests.support.samples import make_delivery_rows, landed

ARCHIVED_EVENTS = model.ARCHIVE_TABLES[LANDED_EVENTS]


def make_delivery_ids_df(spark, *delivery_ids: int):
    return spark.createDataFrame(list(zip(delivery_ids)), "delivery_id long")


def rollback_keeps_imported_event_without_previous_values(spark, home):
    warehouse = Warehouse(spark, f"{home}/model")
    migrate.import_tables(
        warehouse,
        {
            model.EVENT: make_df(
                spark, model.EVENT, [{"event_id": 1, "src_event_uid": "a"}]
            )
        },
    )
    events_df = make_df(
        spark, LANDED_EVENTS, landed(1, {"e_uid": "a"}) + landed(2, {"e_uid": "a"})
    )
    process.bulk_merge(
        warehouse, {LANDED_EVENTS: events_df}, build_merge(model.EVENT, ARCHIVED_EVENTS)
    )
    with warehouse.transaction() as transaction:
        transaction.replace(
            model.IMPORTED_TABLES[model.EVENT], model.EVENT.empty(spark)
        )
    assert withdraw(warehouse, make_delivery_ids_df(spark, 2)) == 1
    with pytest.raises(IncompleteHistoryError, match="imported"):
        withdraw(warehouse, make_delivery_ids_df(spark, 1))
    with pytest.raises(IncompleteHistoryError, match="imported"):
        restore(warehouse, datetime(2030, 1, 1), Warehouse(spark, f"{home}/target"))
    assert collect_tuples(
        warehouse.snapshot().read(model.WITHDRAWAL), "delivery_id"
    ) == [(2,)]


def build_overwritten_warehouse(spark, base_dir) -> Warehouse:
    """Build a warehouse whose imported rows are partly overwritten by two deliveries.

    Delivery 1 replaces events a and c, and reassigns to event a one qualifier from b, one from c and one
    orphaned qualifier. Delivery 2 replaces event c.
    """
    warehouse = Warehouse(spark, f"{base_dir}/model")
    event_keys = {"a": 1, "b": 2, "c": 3, None: 9}
    event_by_qualifier = {
        "dropped": "a",
        "moved on": "a",
        "taken": "b",
        "untouched": "b",
        "outlived": "c",
        "dangling": None,
    }
    rows_by_table = {
        model.EVENT: [
            {"event_id": event_keys[uid], "src_event_uid": uid, "version": "0"}
            for uid in "abc"
        ],
        model.QUALIFIER: [
            {
                "qualifier_id": key,
                "src_qualifier_uid": uid,
                "event_id": event_keys[event_uid],
                "src_event_uid": event_uid,
            }
            for key, (uid, event_uid) in enumerate(event_by_qualifier.items())
        ],
        model.ORPHAN_LEDGER: [
            {
                "ref_table": "event",
                "pk_value": uid,
                "ref_column": column,
                "raw_value": unresolved_uid,
            }
            for uid in "ab"
            for column, unresolved_uid in (
                ("team_id", "t1"),
                ("player_id", "p1"),
                ("match_id", None),
            )
        ],
        model.TEAM: [{"team_id": 5, "src_team_uid": "t1"}],
    }
    migrate.import_tables(
        warehouse,
        {table: make_df(spark, table, rows) for table, rows in rows_by_table.items()},
    )
    qualifier_rows = (
        {"e_uid": "a", "q_uid": uid} for uid in ("taken", "outlived", "dangling", "new")
    )
    rows = landed(1, *qualifier_rows, {"e_uid": "c"}, {"e_uid": "new"}) + landed(
        2, {"e_uid": "c", "q_uid": "moved on"}
    )
    rows = [row | {"landed_at": datetime(2024, 8, row["delivery_id"])} for row in rows]
    process.bulk_merge(warehouse, {LANDED_EVENTS: make_df(spark, LANDED_EVENTS, rows)})
    return warehouse


def rollback_restores_imported_rows_with_original_keys(spark, home):
    warehouse = build_overwritten_warehouse(spark, home)
    assert withdraw(warehouse, make_delivery_ids_df(spark, 1)) == 1
    snapshot = warehouse.snapshot()
    events = collect_tuples(
        snapshot.read(model.EVENT),
        "src_event_uid",
        "last_delivery",
        "event_team_id",
        "event_id",
    )
    redelivered_event_id = events[2][-1]
    assert events == [
        ("a", None, 5, 1),
        ("b", None, None, 2),
        ("c", 2, None, redelivered_event_id),
    ]
    imported_key_expr = "IF(last_delivery IS NULL, qualifier_id, NULL)"
    assert collect_tuples(
        snapshot.read(model.QUALIFIER),
        "src_qualifier_uid",
        imported_key_expr,
        "event_id",
    ) == [
        ("dangling", 5, 9),
        ("dropped", 0, 1),
        ("moved on", None, redelivered_event_id),
        ("taken", 2, 2),
        ("untouched", 3, 2),
    ]
    ledger = collect_tuples(
        snapshot.read(model.ORPHAN_LEDGER), "pk_value", "nvl(raw_value, '')"
    )
    assert ledger == [("a", ""), ("a", "p1"), ("b", ""), ("b", "p1"), ("b", "t1")]


def full_rollback_of_large_model_keeps_imported_rows(spark, home):
    with settings(spark, LARGE_INPUT_SETTINGS):
        warehouse = build_overwritten_warehouse(spark, home)
        assert withdraw(warehouse, make_delivery_ids_df(spark, 1, 2)) == 2
    snapshot = warehouse.snapshot()
    assert collect_tuples(snapshot.read(model.EVENT), "event_id", "version") == [
        (1, "0"),
        (2, "0"),
        (3, "0"),
    ]
    imported_qualifiers = collect_tuples(
        snapshot.read(model.IMPORTED_TABLES[model.QUALIFIER]),
        "qualifier_id",
        "src_qualifier_uid",
        "event_id",
    )
    assert (
        collect_tuples(
            snapshot.read(model.QUALIFIER),
            "qualifier_id",
            "src_qualifier_uid",
            "event_id",
        )
        == imported_qualifiers
    )
    assert len(imported_qualifiers) == 6
    unresolved_refs = collect_tuples(
        snapshot.read(model.ORPHANS_BY_UID), "pk_value", "raw_value"
    )
    assert unresolved_refs == [("a", "p1"), ("b", "p1"), ("b", "t1")]


def raising_limits_releases_quarantined_landed_rows(spark, home):
    warehouse = Warehouse(spark, f"{home}/model")
    landed_dfs = {
        LANDED_TEAMS: make_df(
            spark,
            LANDED_TEAMS,
            landed(7, {"t_id": "t" * 30}) + landed(8, {"t_id": "t" * 31}),
        )
    }
    process.process_deliveries(
        warehouse, landed_dfs, merge=build_merge(model.TEAM), route="north"
    )
    assert release_quarantined(warehouse, {"t_id": 30}) == 2
    snapshot = warehouse.snapshot()
    assert collect_tuples(
        snapshot.read(model.TEAM), "length(src_team_uid)", "last_delivery"
    ) == [(30, 1)]
    assert collect_tuples(
        snapshot.read(model.QUARANTINE_TABLES[LANDED_TEAMS]), "length(t_id)"
    ) == [(31,)]
    assert process.process_deliveries(warehouse, landed_dfs, route="north") == 0


def test_column_length_limits_are_consistent_across_tables():
    assert {
        (f.name, f.limit) for table in LANDING_TABLES for f in table.fields if f.limit
    } == DECLARED_LIMITS.items()
