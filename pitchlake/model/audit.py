"""Audit runs, which record load history for operators and let a rerun identify the remaining work."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.times import utc_now
from pitchlake.model.identity import DigestProvider, check_duplicate_deliveries
from pitchlake.operators.joins import BROADCAST_ROWS, lookup
from pitchlake.operators.rows import get_last_rows, filter_not_null
from pitchlake.schemas.landing import LandedFrames
from pitchlake.schemas.model import AUDIT, OFFER, TEXT_LIMIT
from pitchlake.session import run_in_parallel, materialize
from pitchlake.sources.warehouse import Snapshot, Transaction, Warehouse

RUNNING = "running"
SUCCESS = "success"
FAIL = "fail"


def is_finalized() -> Column:
    """Return whether a run loaded or permanently rejected its delivery. Transient failures are retried."""
    return (F.col("status") == SUCCESS) | F.isnotnull("fault")


def get_finalized_runs(tables: Snapshot, near: DataFrame | None = None) -> DataFrame:
    """Return the latest finalized run per delivery. A delivery has several only if the text limits were raised."""
    finalized_runs = filter_not_null(
        tables.read(AUDIT, near), "feed", "delivery_id"
    ).where(is_finalized())
    return (
        finalized_runs
        if tables.is_blank(TEXT_LIMIT)
        else get_last_rows(finalized_runs, ["feed", "delivery_id"], ["audit_id"])
    )


@dataclass(frozen=True)
class AuditRun:
    """An audit run that is not tied to a single file."""

    audit_id: int
    now: datetime


@contextmanager
def audited(tables: Transaction, name: str) -> Iterator[AuditRun]:
    """Record the block as a successful run called `name`, in the same transaction as its work."""
    run = AuditRun(tables.reserve_key(AUDIT), utc_now())
    yield run
    tables.write(
        AUDIT, _mark_ended(_build_started_run(tables, run, name), F.lit(SUCCESS))
    )


@contextmanager
def named_run(
    warehouse: Warehouse, name: str
) -> Iterator[tuple[Transaction, AuditRun]]:
    """Open a transaction that is audited as a single run, whether it succeeds or fails."""
    start_time = utc_now()

    def build_failed_run(tables: Transaction) -> DataFrame:
        return _build_started_run(
            tables, AuditRun(tables.reserve_key(AUDIT), start_time), name
        )

    with _record_failure_on_error(
        warehouse, build_failed_run
    ), warehouse.transaction() as tables, audited(tables, name) as run:
        yield tables, run


@dataclass(frozen=True)
class DeliveryRuns:
    """One open run per pending delivery. `has_repeats` is true if a delivery appeared twice in the same batch."""

    warehouse: Warehouse
    rows: DataFrame
    count: int
    now: datetime
    has_repeats: bool = False

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        deliveries: DataFrame,
        key: list[str],
        digests: DigestProvider,
    ) -> DeliveryRuns:
        """Commit a 'running' row for each of the `deliveries` whose `key` has no finalized run.

        A delivery whose key is already finalized must have the same content. Otherwise `DeliveryConflictError`
        is raised and no run is opened.
        """
        now = utc_now()
        with warehouse.transaction() as tables:
            runs = filter_not_null(
                tables.read(AUDIT, near=deliveries.select("delivery_id")), "feed"
            )
            finalized_runs = runs.where(is_finalized())
            pending = deliveries.join(finalized_runs, key, "left_anti").dropDuplicates(
                key
            )
            steps = [
                lambda: check_duplicate_deliveries(
                    deliveries, finalized_runs, key, digests
                ),
                lambda: _start_runs(tables, pending, runs, now),
            ]
            has_repeats, rows = run_in_parallel(tables.spark, steps)
        return cls(warehouse, rows, tables.n_written(AUDIT), now, has_repeats)

    @classmethod
    def retry(cls, warehouse: Warehouse, rejected_runs: DataFrame) -> DeliveryRuns:
        """Commit a new 'running' row for the delivery of each rejected run."""
        now = utc_now()
        with warehouse.transaction() as tables:
            runs = tables.read(AUDIT, near=rejected_runs.select("delivery_id"))
            rows = _start_runs(tables, OFFER.conform(rejected_runs), runs, now)
        return cls(warehouse, rows, tables.n_written(AUDIT), now)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open the transaction for these runs. If it raises, mark them as failed with the error message."""

        def get_open_runs(tables: Transaction) -> DataFrame:
            return (
                tables.read(AUDIT)
                .where(F.col("status") == RUNNING)
                .join(self.rows, "audit_id", "left_semi")
            )

        with _record_failure_on_error(
            self.warehouse, get_open_runs
        ), self.warehouse.transaction() as tables:
            yield tables

    def are_few(self, feed: str) -> bool:
        """Return whether a feed has few enough runs to broadcast their ids."""
        return (
            self.count <= BROADCAST_ROWS
            or self.rows.where(F.col("feed") == feed).count() <= BROADCAST_ROWS
        )

    def with_verdicts(self, validation_results: DataFrame) -> DataFrame:
        """Join the runs to their validation results. A run that already has a source file digest keeps it."""
        joined = self.rows.join(
            validation_results.withColumnRenamed("digest", "judged"),
            ["feed", "delivery_id"],
        )
        return joined.withColumn("digest", F.coalesce("digest", "judged")).drop(
            "judged"
        )


def get_accepted_rows(
    tables: Transaction,
    runs: DeliveryRuns,
    landed: LandedFrames,
    checked_runs: DataFrame,
) -> LandedFrames:
    """Return the landed rows of the runs that passed validation, adding each run's `audit_id` and `arrived_at`.

    Every merge step reads these rows, so if there are too many runs to broadcast, the join result is materialized.
    """

    def filter_accepted(feed: str, rows: DataFrame) -> DataFrame:
        valid_runs = checked_runs.where((F.col("feed") == feed) & F.isnull("fault"))
        run_metadata = valid_runs.select("delivery_id", "audit_id", "arrived_at")
        can_broadcast = runs.are_few(feed)
        enriched = lookup(
            rows,
            F.broadcast(run_metadata) if can_broadcast else run_metadata,
            delivery_id="delivery_id",
        )
        enriched = filter_not_null(enriched, "audit_id")
        return (
            enriched
            if can_broadcast
            else materialize(enriched, tables.scratch_folder())
        )

    return {table: filter_accepted(table.feed, rows) for table, rows in landed.items()}


def close_runs(tables: Transaction, checked_runs: DataFrame) -> None:
    """Close each run according to its validation result. A rejected delivery keeps its row counts but has 0 keys."""
    is_valid = F.isnull("fault")
    closed_runs = checked_runs.withColumn(
        "n_keys", F.when(is_valid, F.col("n_keys")).otherwise(0)
    )
    tables.write(
        AUDIT, _mark_ended(closed_runs, F.when(is_valid, SUCCESS).otherwise(FAIL))
    )


def _start_runs(
    tables: Transaction, deliveries: DataFrame, runs: DataFrame, now: datetime
) -> DataFrame:
    """Write one run per delivery. Any of `runs` left open by a killed job is reused, so its file has only one run."""
    orphaned_runs = runs.where(F.col("status") == RUNNING).groupBy(
        "feed", "delivery_id"
    )
    pending = deliveries.join(
        orphaned_runs.agg(F.max("audit_id").alias("audit_id")),
        ["feed", "delivery_id"],
        "left",
    )
    started_runs = pending.withColumns(
        {"status": F.lit(RUNNING), "start_tms": F.lit(now)}
    )
    tables.write(AUDIT, tables.with_new_keys(AUDIT, started_runs))
    return tables.written(AUDIT).select("audit_id", "start_tms", *OFFER.columns)


def _build_started_run(tables: Snapshot, run: AuditRun, name: str) -> DataFrame:
    values = {"audit_id": run.audit_id, "start_tms": run.now, "file_name": name}
    return tables.spark.sql(
        "SELECT :audit_id AS audit_id, :start_tms AS start_tms, :file_name AS file_name",
        values,
    )


def _mark_ended(runs: DataFrame, status: Column) -> DataFrame:
    return runs.withColumns({"status": status, "end_tms": F.lit(utc_now())})


@contextmanager
def _record_failure_on_error(
    warehouse: Warehouse, runs: Callable[[Transaction], DataFrame]
) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        # Keep only the error message; any JVM stack trace that follows belongs in the log.
        message = f"{type(error).__name__}: {error}".partition("\n\tat ")[0]
        with warehouse.transaction() as tables:
            tables.write(
                AUDIT,
                _mark_ended(runs(tables), F.lit(FAIL)).withColumn(
                    "message", F.lit(message)
                ),
            )
        raise
