"""Tests that a batch scans only the key ranges it touches in large tables."""

from __future__ import annotations

from pitchlake.model import views
from pitchlake.model.merge import build_merge
from pitchlake.operators import key_ranges
from pitchlake.operators.key_ranges import LARGE_TABLE_SETTING, partition_by_key_range
from pitchlake.plans.process import bulk_merge
from pitchlake.schemas import model
from pitchlake.schemas.landing import LANDED_EVENTS, LANDED_PLAYERS, LANDED_TEAMS
from pitchlake.session import materialize
from pitchlake.sources.warehouse import Warehouse
from tests.support.event_log import measured
from tests.support.rows import get_final_plan, count_scanned_rows, collect_tuples
from tests.support.samples import landed
from tests.support.stories import parametrize_scenarios

N_EVENTS = 400_000


def events(ids_df, delivery_id: int):
    """Generate one event and qualifier per ID, with 100 consecutive events for each of up to 4,000 players."""
    key_exprs = (
        "string(1000000 + 8 * id) AS e_uid",
        "string(50000000 + 80 * id) AS q_uid",
        "1000 + id DIV 100 AS player_id",
    )
    events_df = ids_df.selectExpr(
        f"{delivery_id} AS delivery_id", "id AS row_no", *key_exprs
    )
    return materialize(LANDED_EVENTS.conform(events_df))


def a_resend_too_large_to_list_reads_only_its_own_ranges(spark, home):
    spark.conf.set(LARGE_TABLE_SETTING, 1 << 20)
    warehouse = Warehouse(spark, f"{home}/model")
    merge = build_merge(model.QUALIFIER)
    bulk_merge(warehouse, {LANDED_EVENTS: events(spark.range(N_EVENTS), 1)}, merge)
    resent_df = events(
        spark.range(6_000).union(spark.range(N_EVENTS - 6_000, N_EVENTS)), 2
    )
    pruned_df = warehouse.snapshot().read(
        model.EVENT, near=resent_df.selectExpr("e_uid AS src_event_uid")
    )
    assert "SubqueryBroadcast dynamicpruning" in get_final_plan(
        pruned_df.select("event_id")
    )

    even_qualifiers_df = resent_df.selectExpr(
        "* EXCEPT (q_uid)", "IF(row_no % 2 = 0, q_uid, NULL) AS q_uid"
    )
    with measured(spark, home) as metrics:
        bulk_merge(warehouse, {LANDED_EVENTS: even_qualifiers_df}, merge)
    assert 0 < metrics.rows_read < N_EVENTS
    qualifier_counts_df = (
        views.qualifiers(warehouse.snapshot()).groupBy("delivery_id").count()
    )
    assert collect_tuples(qualifier_counts_df, "*") == [
        (1, N_EVENTS - 12_000),
        (2, 6_000),
    ]


@parametrize_scenarios(
    [
        a_resend_too_large_to_list_reads_only_its_own_ranges,
    ]
)
def test_scenario(spark, tmp_path, story):
    story(spark, tmp_path)


def test_pruning_falls_back_to_shorter_prefixes_above_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(LARGE_TABLE_SETTING, 0)
    uids_df = session.range(100_000, 400_000).selectExpr("string(id) AS src_event_uid")
    with Warehouse(session, str(tmp_path)).transaction() as txn:
        txn.write(model.EVENT, partition_by_key_range(uids_df, uids_df))
    monkeypatch.setattr(key_ranges, "BROADCAST_ROWS", 3)
    pruned_df = txn.read(
        model.EVENT, near=uids_df.where("src_event_uid RLIKE '^(10|39)'")
    )
    assert (
        pruned_df.count(),
        count_scanned_rows(pruned_df.select("src_event_uid")),
    ) == (20_000, 200_000)
