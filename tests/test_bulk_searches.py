"""Tests for key lookups with too many keys for a pushdown filter."""

from __future__ import annotations

from pitchlake.operators.key_ranges import LARGE_TABLE_SETTING, pruned_semi_join
from pitchlake.session import materialize
from tests.support.event_log import measured


def test_keys_far_above_pushdown_limit_are_scanned_once_and_not_shuffled(
    spark, tmp_path
):
    spark.conf.set(LARGE_TABLE_SETTING, 0)
    uids_df = materialize(spark.range(100_000, 200_000).selectExpr("string(id) AS uid"))
    with measured(spark, tmp_path) as metrics:
        pruned_df = pruned_semi_join(uids_df, uids_df)
    assert metrics.rows_read == pruned_df.count() == 100_000
    assert metrics.bytes_shuffled < 10_000
