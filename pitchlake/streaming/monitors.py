"""Monitors for the notice queue: notice volume, and deliveries that were announced but not loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlake.functions.names import base_name, infer_feed_or_other
from pitchlake.functions.times import utc_literal
from pitchlake.model.audit import FAIL, SUCCESS
from pitchlake.operators.changes import DELETED
from pitchlake.operators.joins import attach
from pitchlake.operators.rows import union_all, filter_not_null
from pitchlake.schemas.table import (
    LONG,
    TIMESTAMP_NTZ,
    Field,
    Table,
    make_fields,
    names,
)
from pitchlake.sources.warehouse import Snapshot, Transaction, Warehouse
from pitchlake.streaming.runner import KEEP_RUNNING, Trigger, exactly_once, start

NOTICE_WINDOW = Table(
    "notice_window",
    (
        Field("window_start", TIMESTAMP_NTZ),
        Field("feed"),
        *make_fields(LONG, "n_notices", "n_deliveries"),
        Field("last_sent_at", TIMESTAMP_NTZ),
    ),
    key=("window_start", "feed"),
)

# The earliest timestamp of each stage: one row per run of a delivery, plus one with a null `audit_id` for its notices.
_FIRST_SEEN_FIELDS = make_fields(
    TIMESTAMP_NTZ, "first_sent_at", "first_logged_at", "succeeded_at", "failed_at"
)
DELIVERY_PROGRESS = Table(
    "delivery_progress",
    (*make_fields(LONG, "delivery_id", "audit_id"), *_FIRST_SEEN_FIELDS),
    key=("delivery_id", "audit_id"),
)

UNANSWERED_DELIVERY = Table(
    "unanswered_delivery",
    (
        Field("delivery_id", LONG),
        *make_fields(TIMESTAMP_NTZ, "first_sent_at", "deadline"),
        Field("n_runs", LONG),
        Field("problem"),
    ),
    key=("delivery_id",),
)


def stream_notice_windows(
    notices_df: DataFrame, warehouse: Warehouse, trigger: Trigger = KEEP_RUNNING
) -> StreamingQuery:
    """Maintain `notice_window`: distinct notice and delivery counts per feed and calendar day.

    IDs are deduplicated in Spark's state store. This uses an aggregation instead of
    `dropDuplicates`, so that bursts of duplicates are combined before the shuffle. An ID is new if
    its earliest and latest batch timestamps are equal.
    """
    ids_df = notices_df.select(
        F.col("sent_at").cast("date").cast(TIMESTAMP_NTZ).alias("window_start"),
        infer_feed_or_other(base_name(F.col("file_path"))).alias("feed"),
        "sent_at",
        F.current_timestamp().alias("batch_time"),
        F.expr("stack(2, true, notice_id, false, delivery_id) AS (is_notice, id)"),
    )
    distinct_ids_df = (
        filter_not_null(ids_df, "id")
        .groupBy(*NOTICE_WINDOW.key, "is_notice", "id")
        .agg(
            F.max("sent_at").alias("sent_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    batch_handler = exactly_once(warehouse, _update_notice_windows, stateful=True)
    return start(
        distinct_ids_df.where("is_new"),
        warehouse,
        NOTICE_WINDOW.name,
        batch_handler,
        trigger,
    )


def _update_notice_windows(tables: Transaction, new_ids: DataFrame) -> None:
    deltas_df = new_ids.groupBy(*NOTICE_WINDOW.key).agg(
        F.count_if("is_notice").alias("more_notices"),
        F.count_if(~F.col("is_notice")).alias("more_deliveries"),
        F.max("sent_at").alias("sent_at"),
    )
    windows_df = attach(
        deltas_df, tables.read(NOTICE_WINDOW), NOTICE_WINDOW.key
    ).selectExpr(
        *NOTICE_WINDOW.key,
        "coalesce(n_notices, 0) + more_notices AS n_notices",
        "coalesce(n_deliveries, 0) + more_deliveries AS n_deliveries",
        "greatest(last_sent_at, sent_at) AS last_sent_at",
    )
    tables.write(NOTICE_WINDOW, windows_df)


def stream_unanswered_deliveries(
    notices_df: DataFrame,
    run_log_df: DataFrame,
    warehouse: Warehouse,
    grace_minutes: int = 15,
    trigger: Trigger = KEEP_RUNNING,
) -> StreamingQuery:
    """Maintain `unanswered_delivery`: announced files with no successful run by their deadline.

    This avoids a stream-stream join, which would need a watermark. A late log entry can retract an alert, and a
    late notice with an earlier timestamp moves the deadline earlier and can raise one. Read with `get_overdue_deliveries`.
    """
    log_entries_df = run_log_df.selectExpr(
        "delivery_id",
        "audit_id",
        "logged_at AS first_logged_at",
        f"IF(run_status = '{SUCCESS}', logged_at, NULL) AS succeeded_at",
        f"IF(run_status = '{FAIL}', logged_at, NULL) AS failed_at",
    )
    progress_events_df = union_all(
        [
            notices_df.selectExpr("delivery_id", "sent_at AS first_sent_at"),
            log_entries_df,
        ]
    )

    def process_batch(tables: Transaction, batch: DataFrame) -> None:
        _upsert_delivery_progress(tables, batch)
        _flag_unanswered_deliveries(tables, grace_minutes)

    batch_handler = exactly_once(warehouse, process_batch)
    return start(
        filter_not_null(progress_events_df, "delivery_id"),
        warehouse,
        UNANSWERED_DELIVERY.name,
        batch_handler,
        trigger,
    )


def get_overdue_deliveries(tables: Snapshot, now: datetime | None = None) -> DataFrame:
    """Return the unanswered deliveries whose deadline is before `now`, or all of them if `now` is omitted."""
    unanswered_df = tables.read(UNANSWERED_DELIVERY)
    return (
        unanswered_df
        if now is None
        else unanswered_df.where(F.col("deadline") < utc_literal(now))
    ).drop("deadline")


def _upsert_delivery_progress(
    tables: Transaction, progress_events_df: DataFrame
) -> None:
    key = DELIVERY_PROGRESS.key
    timestamp_columns = names(_FIRST_SEEN_FIELDS)
    incoming_df = progress_events_df.groupBy(*key).agg(
        *(F.min(name).alias(f"new_{name}") for name in timestamp_columns)
    )
    joined_df = attach(
        incoming_df,
        tables.read(DELIVERY_PROGRESS, near=progress_events_df.select(*key)),
        key,
    )
    earliest_exprs = [
        f"least({name}, new_{name}) AS {name}" for name in timestamp_columns
    ]
    tables.write(DELIVERY_PROGRESS, joined_df.selectExpr(*key, *earliest_exprs))


def _flag_unanswered_deliveries(tables: Transaction, grace_minutes: int) -> None:
    affected_ids_df = tables.written(DELIVERY_PROGRESS).select("delivery_id")
    progress_df = tables.read(DELIVERY_PROGRESS, near=affected_ids_df)
    deadlines_df = (
        filter_not_null(progress_df, "first_sent_at")
        .join(affected_ids_df.distinct(), "delivery_id", "left_semi")
        .selectExpr(
            "delivery_id",
            f"first_sent_at + INTERVAL {grace_minutes} MINUTES AS deadline",
        )
    )
    status_df = (
        filter_not_null(attach(progress_df, deadlines_df, ["delivery_id"]), "deadline")
        .groupBy("delivery_id", "deadline")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.expr("count_if(first_logged_at <= deadline) AS n_runs"),
            F.expr("bool_or(failed_at <= deadline) AS has_failed"),
            F.expr(f"bool_or(succeeded_at <= deadline) AS {DELETED}"),
        )
    )
    problem = (
        F.when(F.col("n_runs") == 0, "not_started")
        .when(F.col("has_failed"), "failed")
        .otherwise("still_running")
    )
    tables.write(UNANSWERED_DELIVERY, status_df.withColumn("problem", problem))
