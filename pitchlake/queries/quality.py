"""Data quality and load health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.analytics import consistency, constraints, operations, resends, sketches
from pitchlake.functions.times import instant_to_utc, seconds_between
from pitchlake.model.codes import from_code_list
from pitchlake.queries.workspace import create_seeded_warehouse
from pitchlake.schemas.inputs import (
    FEED_CODES,
    RUN_LOG,
    STORED_EVENTS,
    STORED_KEYS,
    STORED_QUALIFIERS,
)
from pitchlake.schemas.landing import (
    LANDED_EVENTS,
    LANDED_MATCHES,
    LANDED_PLAYERS,
    LANDED_TEAMS,
)
from pitchlake.schemas.model import AUDIT, EVENT_DIMENSIONS
from pitchlake.sources.dataset import read_landing_tables, read_table, read_tables


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would violate a unique constraint of the model because they have conflicting values."""
    return constraints.find_key_conflicts(
        read_landing_tables(spark, data_dir), read_table(spark, data_dir, FEED_CODES)
    )


def find_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event and qualifier types missing from the code table, which a load silently stores as null codes."""
    events, codes = read_tables(spark, data_dir, LANDED_EVENTS, FEED_CODES)
    return constraints.unknown_codes(events, from_code_list(codes))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key violations in the stored events and qualifiers."""
    events, qualifiers = read_tables(spark, data_dir, STORED_EVENTS, STORED_QUALIFIERS)
    keys, codes = read_tables(spark, data_dir, STORED_KEYS, FEED_CODES)
    event_refs = {"type_key": codes.select("code_id")}
    for table in EVENT_DIMENSIONS:
        event_refs[f"{table.name}_key"] = keys.where(
            F.col("dim_name") == table.name
        ).select("dim_key")
    qualifier_refs = {
        "code_key": codes.select("code_id"),
        "event_key": events.select("event_key"),
    }
    return constraints.find_foreign_key_violations(
        STORED_EVENTS.name, events, "event_key", event_refs
    ).union(
        constraints.find_foreign_key_violations(
            STORED_QUALIFIERS.name, qualifiers, "qualifier_key", qualifier_refs
        )
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed values that exceed the length limits of the model's string columns."""
    return constraints.find_length_violations(read_landing_tables(spark, data_dir))


def audit_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit table from the log of status changes, and return one row per run."""
    runs = create_seeded_warehouse(spark, data_dir, AUDIT).snapshot().read(AUDIT)
    timestamp_cols = [
        instant_to_utc(name).alias(name) for name in ("start_tms", "end_tms")
    ]
    return (
        runs.select(
            "audit_id",
            "status",
            "delivery_id",
            "file_name",
            "file_tms",
            "message",
            *timestamp_cols,
        )
        .withColumnsRenamed({"status": "run_status", "message": "error_text"})
        .withColumn("run_seconds", seconds_between("start_tms", "end_tms"))
    )


def daily_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successes, failures, hung runs, retries and durations per day and feed."""
    return operations.compute_daily_health(read_table(spark, data_dir, RUN_LOG))


def count_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged matches, teams and players in each delivery."""
    return resends.dimension_changes(
        read_landing_tables(
            spark, data_dir, LANDED_MATCHES, LANDED_TEAMS, LANDED_PLAYERS
        )
    )


def diff_event_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes that each resend made to an event's fields and qualifiers."""
    return resends.find_event_corrections(read_table(spark, data_dir, LANDED_EVENTS))


def find_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events, matches and players overwritten by an older file that arrived after a newer one."""
    return resends.stale_overwrites(
        read_landing_tables(
            spark, data_dir, LANDED_EVENTS, LANDED_MATCHES, LANDED_PLAYERS
        )
    )


def orphan_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving or missing teams, players and matches, and how long their events were orphaned."""
    return resends.find_late_arriving_dimensions(read_landing_tables(spark, data_dir))


def replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group event deliveries that share records, so that each group can be replayed independently."""
    return resends.build_replay_groups(read_table(spark, data_dir, LANDED_EVENTS))


def cross_check_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each match's goal events against its reported score and the winner in the result feed."""
    return consistency.reconcile_scores(
        *read_tables(spark, data_dir, LANDED_EVENTS, LANDED_MATCHES)
    )


def match_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches without events, events without a match, and gaps in the event numbers."""
    return consistency.check_match_coverage(
        *read_tables(spark, data_dir, LANDED_EVENTS, LANDED_MATCHES)
    )


def find_unregistered_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who appear in events for a team whose squad never listed them that season."""
    return consistency.unregistered_players(
        *read_tables(spark, data_dir, LANDED_EVENTS, LANDED_PLAYERS)
    )


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct events, qualifiers and players in the landed rows, with subtotals."""
    return sketches.estimate_distinct_entities(
        read_table(spark, data_dir, LANDED_EVENTS)
    )


def approx_event_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles from event time to first landing, per competition."""
    return sketches.estimate_landing_latency(read_table(spark, data_dir, LANDED_EVENTS))


def approx_frequent_qualifier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent values of each qualifier type, to profile its untyped string contents."""
    return sketches.estimate_frequent_values(read_table(spark, data_dir, LANDED_EVENTS))
