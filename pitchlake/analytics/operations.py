"""Ingestion monitoring reports, built from the run log and the notification queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.names import base_name, infer_feed, infer_feed_or_other
from pitchlake.functions.times import seconds_between
from pitchlake.model.audit import FAIL, RUNNING, SUCCESS
from pitchlake.operators.joins import lookup
from pitchlake.operators.rows import get_last_rows, filter_not_null

_REPORTED_COLUMNS = ("run_status", "delivery_id", "file_name", "file_tms", "error_text")


def _summarize_runs(run_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per run, with `columns` taken from its latest log entry."""
    runs = run_log.groupBy("audit_id").agg(
        F.max_by(F.struct(*columns), F.struct("logged_at", "entry_id")).alias("latest"),
        F.min(F.when(F.col("run_status") == RUNNING, F.col("logged_at"))).alias(
            "start_tms"
        ),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
    )
    return runs.selectExpr("* EXCEPT (latest)", "latest.*")


def run_status(run_log: DataFrame) -> DataFrame:
    """Return each run's status from its latest log entry, so a later failure overrides an earlier success."""
    has_ended = F.col("run_status").isin(SUCCESS, FAIL)
    return (
        _summarize_runs(run_log, *_REPORTED_COLUMNS)
        .select(
            "audit_id",
            *_REPORTED_COLUMNS,
            "start_tms",
            F.when(has_ended, F.col("last_logged")).alias("end_tms"),
        )
        .withColumn("run_seconds", seconds_between("start_tms", "end_tms"))
    )


def get_delivery_states(run_log: DataFrame) -> DataFrame:
    """Return the `delivery_state` of each delivery that has a run, which is the latest status of its last attempt."""
    latest_entries = get_last_rows(
        run_log, ["delivery_id"], ["audit_id", "logged_at", "entry_id"]
    )
    return latest_entries.selectExpr("delivery_id", "run_status AS delivery_state")


def compute_daily_health(run_log: DataFrame) -> DataFrame:
    """Aggregate run outcomes, retries and durations by start date and feed."""
    runs = _summarize_runs(run_log, "run_status", "delivery_id", "file_name")
    first_attempts = runs.groupBy("delivery_id").agg(
        F.min("audit_id").alias("first_attempt")
    )
    succeeded = F.col("run_status") == SUCCESS
    failed = F.col("run_status") == FAIL
    duration = F.when(succeeded, seconds_between("first_logged", "last_logged"))
    return (
        lookup(runs, first_attempts, delivery_id="delivery_id")
        .groupBy(
            F.col("first_logged").cast("date").alias("run_day"),
            infer_feed_or_other(F.col("file_name")).alias("feed"),
        )
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(succeeded).alias("n_success"),
            F.count_if(failed).alias("n_fail"),
            F.count_if(~succeeded & ~failed).alias("n_open"),
            F.count_if(F.col("audit_id") > F.col("first_attempt")).alias("n_retries"),
            F.avg(duration).alias("mean_seconds"),
            F.max(duration).alias("max_seconds"),
        )
    )


def build_routing_decisions(notifications: DataFrame, files: DataFrame) -> DataFrame:
    """Return one routing decision per delivery, deduplicating notifications: either load or the reason to skip it."""
    notified_deliveries = (
        filter_not_null(notifications, "delivery_id")
        .groupBy("delivery_id")
        .agg(
            F.count_distinct("notice_id").alias("n_notices"),
            F.min("sent_at").alias("first_sent_at"),
            F.min_by("file_path", F.struct("sent_at", "notice_id")).alias("file_path"),
        )
    )
    decision = (
        F.when(F.isnull("received_as"), "gone")
        .when(F.isnull("feed"), "unrouted")
        .when(F.col("n_notices") == 0, "unannounced")
        .otherwise("load")
    )
    return (
        notified_deliveries.join(
            files.selectExpr("delivery_id", "file_name AS received_as"),
            "delivery_id",
            "full",
        )
        .fillna(0, "n_notices")
        .withColumn(
            "file_name", F.coalesce("received_as", base_name(F.col("file_path")))
        )
        .withColumn("feed", infer_feed(F.col("file_name")))
        .select(
            "delivery_id",
            "file_name",
            "feed",
            "n_notices",
            "first_sent_at",
            decision.alias("decision"),
        )
    )
