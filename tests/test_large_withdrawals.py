"""Tests for filtering archived rows by a key set that is too large to broadcast."""

from __future__ import annotations

from pitchlake.operators.bloom import BROADCAST_SETTING
from pitchlake.plans.withdraw import _filter_archived_rows
from pitchlake.session import materialize
from tests.support.event_log import measured
from tests.support.rows import collect_tuples


def test_archive_filter_ignores_null_keys_and_avoids_shuffling_unmatched_rows(
    spark, tmp_path
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set(BROADCAST_SETTING, 1_000)
    df = spark.range(240_000).selectExpr(
        "id", "string(nullif(id, 0)) AS e_uid", "md5(string(id)) AS q_value"
    )
    archive_df = materialize(df)
    with measured(spark, tmp_path) as metrics:
        matched_rows = collect_tuples(
            _filter_archived_rows(archive_df, archive_df.where("id % 20 = 0"), "e_uid"),
            "id",
            "q_value",
        )
    assert sorted(row_id for row_id, _ in matched_rows) == list(range(20, 240_000, 20))
    assert 0 < metrics.bytes_shuffled < 2_000_000
