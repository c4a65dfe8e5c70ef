"""Tests for file listing parallelism when reading a table with many key ranges."""

from __future__ import annotations
from pitchlake.session import LISTING_TASKS_SETTING, configure_listing_parallelism


def test_preserves_explicit_listing_parallelism(spark):
    spark.conf.set(LISTING_TASKS_SETTING, "123")
    configure_listing_parallelism(spark)
    assert spark.conf.get(LISTING_TASKS_SETTING) == "123"
