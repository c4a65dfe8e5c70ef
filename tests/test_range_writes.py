"""Tests for key-range partitioning of large writes."""

from __future__ import annotations
from pitchlake.operators.key_ranges import LARGE_TABLE_SETTING, partition_by_key_range
from pitchlake.plans.process import bulk_merge
from pitchlake.schemas.landing import LANDED_EVENTS
from pitchlake.session import materialize
from tests.support.event_log import measured


def test_keys_with_long_common_prefix_are_globally_sorted(spark):
    spark.conf.set(LARGE_TABLE_SETTING, 0)
    uids_df = spark.range(200_000).selectExpr(
        "'urn:event:' || reverse(string(id)) AS uid"
    )
    output_uids = partition_by_key_range(uids_df, uids_df).toArrow()["uid"].to_pylist()
    assert len(output_uids) == 200_000
    assert output_uids == sorted(output_uids)


def test_range_boundaries_are_computed_in_a_single_scan(spark, tmp_path):
    spark.conf.set(LARGE_TABLE_SETTING, 0)
    uids_df = materialize(spark.range(10_000, 50_000).selectExpr("string(id) AS uid"))
    with measured(spark, tmp_path) as metrics:
        partition_by_key_range(uids_df, uids_df)
    assert metrics.rows_read == 40_000
