"""Load data from the landing tables into the model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.feeds.faults import collect_landed_findings, verdicts
from pitchlake.model.audit import (
    DeliveryRuns,
    AuditRun,
    close_runs,
    named_run,
    get_finalized_runs,
)
from pitchlake.model.identity import (
    assign_upload_delivery_ids,
    assign_route_delivery_ids,
    compute_row_digests,
)
from pitchlake.model.limits import get_text_limits
from pitchlake.model.load import LoadContext, MergeFunction
from pitchlake.model.merge import merge_all
from pitchlake.operators.joins import lookup
from pitchlake.operators.rows import union_all, filter_not_null
from pitchlake.operators.tranches import split_into_batches
from pitchlake.plans.landing import landed_rows, purge
from pitchlake.plans.staging import remap_delivery_ids
from pitchlake.schemas.landing import LandedFrames, LandingTable
from pitchlake.schemas.model import OFFER, QUARANTINE_TABLES, RECEIPT, UPLOAD
from pitchlake.session import run_in_parallel, materialize, get_checkpoint_dir
from pitchlake.sources.filesystem import ManagedDirectory
from pitchlake.sources.warehouse import Snapshot, Transaction, Warehouse

# Run name recorded in the audit table for bulk merges.
BULK_RUN_NAME = "bulk merge of landed rows"

_DELIVERY_KEY = ["feed", "delivery_id"]


def process_deliveries(
    warehouse: Warehouse,
    landed: LandedFrames,
    only: DataFrame | None = None,
    check_faults: bool = True,
    merge: MergeFunction = merge_all,
    route: str | None = None,
) -> int:
    """Load the landed deliveries that have not been loaded or rejected yet, and return their count.

    Each delivery gets an audit run. Rows of an invalid delivery are quarantined and do not modify any model table.
    `only` optionally restricts the load to its `delivery_id` values. Pass `route` if the sender has its own ID sequence.
    Raises `DeliveryConflictError` if an existing delivery ID is reused for different rows.
    """
    candidates = _get_candidate_deliveries(landed)
    if only is not None:
        candidates = candidates.join(only, "delivery_id", "left_semi")
    return _process_candidates(
        warehouse,
        landed,
        assign_route_delivery_ids(warehouse, candidates, route),
        check_faults,
        merge,
    )


def process_landing(
    landing: Warehouse, warehouse: Warehouse, route: str | None = None
) -> int:
    """Process all deliveries in a landing area, then purge that area's finalized deliveries.

    A file landed from a drop folder is identified as the same delivery as in a direct load from that folder.
    Deliveries that arrived with an ID are handled as in `process_deliveries`. If `DeliveryConflictError` is raised,
    nothing is processed or purged.
    """
    landing_snapshot = landing.snapshot()
    if not (landed := landed_rows(landing_snapshot)):
        return 0
    with ManagedDirectory(
        landing_snapshot.spark, get_checkpoint_dir(landing_snapshot.spark)
    ) as scratch_dir:
        pending = materialize(
            _with_file_receipts(landing_snapshot, _get_candidate_deliveries(landed)),
            scratch_dir.path,
        )
        candidates = _assign_delivery_ids(warehouse, landing_snapshot, pending, route)
        n_processed = _process_candidates(
            warehouse,
            landed,
            candidates,
            check_faults=True,
            merge=merge_all,
            in_place=True,
        )
        finalized = candidates.join(
            get_finalized_runs(warehouse.snapshot(), candidates.select("delivery_id")),
            _DELIVERY_KEY,
            "left_semi",
        )
        purge(landing, finalized.selectExpr("upload_no AS delivery_id"))
    return n_processed


def bulk_merge(
    warehouse: Warehouse,
    landed: LandedFrames,
    merge: MergeFunction = merge_all,
    n_batches: int = 1,
) -> None:
    """Merge prevalidated rows without further checks, using one audit run and one commit per batch.

    Idempotent: merging the same rows again leaves the model rows unchanged.
    """
    for batch in split_into_batches(landed, n_batches):
        with named_run(warehouse, BULK_RUN_NAME) as (txn, run):
            merge_prevalidated(txn, run, batch, merge)


def merge_prevalidated(
    txn: Transaction, run: AuditRun, landed: LandedFrames, merge: MergeFunction
) -> None:
    """Merge complete deliveries under a single audit run, skipping validation."""
    n_deliveries = (
        union_all(df.select("delivery_id") for df in landed.values()).distinct().count()
    )
    if n_deliveries:
        audit_id = F.lit(run.audit_id).cast("bigint")
        with_audit_id = {
            table: df.withColumn("audit_id", audit_id) for table, df in landed.items()
        }
        merge(LoadContext(txn, with_audit_id, n_deliveries, run.now))


def load_rows(
    txn: Transaction,
    runs: DeliveryRuns,
    landed: LandedFrames,
    merge: MergeFunction,
    check_faults: bool = True,
    numbered_by: str = "upload_no",
    in_place: bool = False,
) -> None:
    """Validate the rows of each open run, merge or quarantine them, and close the run.

    `numbered_by` is the column of `runs` that joins to the landed rows' `delivery_id`. Set `in_place` to skip
    materializing the input when it is immutable during the load and mostly pending, as in a landing area.
    """

    def get_pending_rows(table: LandingTable) -> DataFrame:
        """Return the pending rows joined to their run, as input for validation and all merge steps."""
        feed_runs = runs.rows.where(F.col("feed") == table.feed).withColumn(
            "upload_no", F.col(numbered_by)
        )
        if in_place and runs.are_few(table.feed):
            run_metadata = F.broadcast(
                feed_runs.select("upload_no", "delivery_id", "audit_id", "arrived_at")
            )
            source_rows = landed[table].withColumnRenamed("delivery_id", "upload_no")
            return source_rows.join(run_metadata, "upload_no").drop("upload_no")
        remapped = remap_delivery_ids(
            landed[table], feed_runs, runs.count, "audit_id", "arrived_at"
        )
        return materialize(remapped, txn.scratch_folder())

    pending = dict(
        zip(
            landed,
            run_in_parallel(
                txn.spark, [partial(get_pending_rows, table) for table in landed]
            ),
            strict=True,
        )
    )
    findings = [
        *collect_landed_findings(pending, check_faults, get_text_limits(txn)),
        compute_row_digests(pending),
    ]
    validated_runs = materialize(
        runs.with_verdicts(verdicts(findings)), txn.scratch_folder()
    )
    rejected = filter_not_null(validated_runs, "fault")
    accepted = {
        table: df.join(
            rejected.where(F.col("feed") == table.feed), "delivery_id", "left_anti"
        )
        for table, df in pending.items()
    }
    context = LoadContext(txn, accepted, runs.count, runs.now)
    run_in_parallel(
        txn.spark,
        [
            lambda: merge(context),
            lambda: _quarantine_rows(txn, pending, validated_runs),
        ],
    )
    close_runs(txn, validated_runs)


def _process_candidates(
    warehouse: Warehouse,
    landed: LandedFrames,
    candidates: DataFrame,
    check_faults: bool,
    merge: MergeFunction,
    in_place: bool = False,
) -> int:
    def get_digests(deliveries: DataFrame, n_deliveries: int) -> DataFrame:
        requested = candidates.join(
            deliveries.select(*_DELIVERY_KEY), _DELIVERY_KEY, "left_semi"
        )
        missing_digest = {
            table: requested.where(F.isnull("digest") & (F.col("feed") == table.feed))
            for table in landed
        }
        computed = compute_row_digests(
            {
                table: remap_delivery_ids(df, missing_digest[table], n_deliveries)
                for table, df in landed.items()
            }
        )
        return computed.union(
            filter_not_null(requested, "digest").select(*computed.columns)
        )

    runs = DeliveryRuns.open(warehouse, candidates, _DELIVERY_KEY, get_digests)
    if runs.count:
        with runs.transaction() as txn:
            load_rows(txn, runs, landed, merge, check_faults, in_place=in_place)
    return runs.count


def _get_candidate_deliveries(landed: LandedFrames) -> DataFrame:
    delivery_metadata = union_all(
        df.select(
            F.lit(table.feed).alias("feed"), "delivery_id", "file_name", "landed_at"
        )
        for table, df in landed.items()
    )
    aggregations = F.min("file_name").alias("file_name"), F.min("landed_at").alias(
        "arrived_at"
    )
    return OFFER.conform(
        delivery_metadata.distinct().groupBy(*_DELIVERY_KEY).agg(*aggregations)
    )


def _with_file_receipts(landing_snapshot: Snapshot, candidates: DataFrame) -> DataFrame:
    """Enrich deliveries that were landed from a file with that file's arrival time, origin and digest."""
    receipts = landing_snapshot.read(
        RECEIPT, near=candidates.select("delivery_id")
    ).where("fault IS NULL")
    file_metadata = receipts.select(
        *_DELIVERY_KEY,
        "landed_at",
        F.struct("arrived_at", "origin", "digest").alias("file"),
    )
    overrides = {
        name: F.coalesce(f"file.{name}", name)
        for name in ("arrived_at", "origin", "digest")
    }
    joined = lookup(
        candidates,
        file_metadata,
        feed="feed",
        delivery_id="delivery_id",
        landed_at="arrived_at",
    )
    return joined.withColumns(overrides).drop("file")


def _assign_delivery_ids(
    warehouse: Warehouse,
    landing_snapshot: Snapshot,
    candidates: DataFrame,
    route: str | None,
) -> DataFrame:
    if landing_snapshot.is_blank(UPLOAD):
        return assign_route_delivery_ids(warehouse, candidates, route)
    upload_origins = landing_snapshot.read(
        UPLOAD, near=candidates.select("delivery_id")
    ).selectExpr("identity", "identity AS origin")
    uploads = (
        candidates.join(upload_origins, "origin")
        .withColumn("upload_no", F.col("delivery_id"))
        .drop("delivery_id")
    )
    non_uploads = candidates.join(upload_origins, "origin", "left_anti")
    return OFFER.conform(
        union_all(
            [
                assign_upload_delivery_ids(warehouse, uploads),
                assign_route_delivery_ids(warehouse, non_uploads, route),
            ]
        )
    )


def _quarantine_rows(
    txn: Transaction, landed: LandedFrames, validated_runs: DataFrame
) -> None:
    rejected = filter_not_null(validated_runs, "fault").select(
        "delivery_id", "feed", "fault", "message"
    )
    feeds_with_faults = rejected.agg(F.collect_set("feed")).first()[0]
    writes = []
    for table, df in landed.items():
        if table.feed in feeds_with_faults:
            with_faults = lookup(
                df,
                rejected.where(F.col("feed") == table.feed),
                delivery_id="delivery_id",
            )
            writes.append(
                partial(
                    txn.write,
                    QUARANTINE_TABLES[table],
                    filter_not_null(with_faults, "fault"),
                )
            )
    run_in_parallel(txn.spark, writes)
