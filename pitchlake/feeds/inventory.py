"""Record counts and field profiles for received files, whether or not they can be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.feeds import events, results, squads
from pitchlake.feeds.feed import ROOT_TAG
from pitchlake.functions.names import infer_feed
from pitchlake.operators.rows import union_all, filter_not_null
from pitchlake.sources.xml import read_path_counts, spread


def record_counts(files_df: DataFrame) -> DataFrame:
    """Return control totals for each well-formed file. Counts that belong to other feeds are 0."""
    return union_all(
        feed.record_counts(files_df) for feed in (events, results, squads)
    ).fillna(0)


def profile_fields(files_df: DataFrame) -> DataFrame:
    """Profile every element and attribute path seen in each feed, including paths that no layout reads."""
    feed_files_df = filter_not_null(
        files_df.withColumn("feed", infer_feed(F.col("file_name"))), "feed"
    )
    return (
        read_path_counts(spread(feed_files_df), ROOT_TAG)
        .groupBy("feed", "field_path")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_occurrences").alias("n_occurrences"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
