"""Staging steps shared by all jobs that process XML files."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.feeds import Feed, faults
from pitchlake.feeds.faults import FaultType
from pitchlake.feeds.feed import file_digest
from pitchlake.model.identity import DigestProvider, assign_upload_delivery_ids
from pitchlake.model.limits import get_text_limits
from pitchlake.operators.joins import (
    broadcast_if_small,
    build_pushdown_filter,
    adaptive_semi_join,
    lookup,
)
from pitchlake.operators.rows import filter_not_null
from pitchlake.schemas.landing import LandedFrames
from pitchlake.schemas.model import OFFER, QUARANTINED_FILES, VALIDATION_ERROR_FIELDS
from pitchlake.schemas.table import names
from pitchlake.session import run_in_parallel, materialize, get_checkpoint_dir
from pitchlake.sources.drop_folder import decoded, with_contents
from pitchlake.sources.filesystem import ManagedDirectory
from pitchlake.sources.warehouse import Transaction, Warehouse


def match_feed_name(feeds: Sequence[Feed]) -> Column:
    """Return the name of the first feed that matches `file_name`, or null if none does."""
    return F.coalesce(
        *(F.when(feed.claims(F.col("file_name")), feed.name) for feed in feeds)
    )


def route_files(
    files: DataFrame, feeds: Sequence[Feed], keep_others: bool = False
) -> DataFrame:
    """Return each file's metadata and the first `feed` that matches its name, without reading its contents."""
    candidates = OFFER.conform(
        files.withColumns(
            {"feed": match_feed_name(feeds), "upload_no": F.col("delivery_id")}
        )
    )
    return candidates if keep_others else filter_not_null(candidates, "feed")


@contextmanager
def fetched_uploads(
    warehouse: Warehouse, listing: DataFrame, done: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield the files in a drop folder `listing` as deliveries of `warehouse`, valid only inside the `with` block.

    `done` takes origins and returns at least those already processed; their files are not read. The remaining files are
    read once and copied, so the validated content is exactly what gets loaded or quarantined, despite concurrent uploads.
    """
    spark = warehouse.spark
    with ManagedDirectory(spark, get_checkpoint_dir(spark)) as scratch_dir:
        listing = materialize(listing, f"{scratch_dir.path}/listing", spark)
        pending = listing.join(done(listing.select("origin")), "origin", "left_anti")
        if pending.isEmpty():
            yield QUARANTINED_FILES.empty(spark).drop(*names(VALIDATION_ERROR_FIELDS))
        else:
            with_ids = assign_upload_delivery_ids(
                warehouse, pending.withColumn("identity", F.col("origin"))
            )
            raw_files = with_contents(with_ids).select(
                "delivery_id", "file_name", "arrived_at", "origin", "content"
            )
            yield decoded(materialize(raw_files, f"{scratch_dir.path}/sent"))


def remap_delivery_ids(
    df: DataFrame, candidates: DataFrame, n_candidates: int, *extra_columns: str
) -> DataFrame:
    """Keep rows whose `delivery_id` is a candidate's `upload_no`, and give them its `delivery_id` and `extra_columns`."""
    id_mapping = broadcast_if_small(
        candidates.select("upload_no", "delivery_id", *extra_columns), n_candidates
    )
    source_rows = df.drop(*extra_columns).withColumnRenamed("delivery_id", "upload_no")
    return lookup(
        adaptive_semi_join(source_rows, candidates, "upload_no", n_candidates),
        id_mapping,
        upload_no="upload_no",
    ).drop("upload_no")


def make_file_digest_provider(files: DataFrame) -> DigestProvider:
    def get_digests(candidates: DataFrame, n_candidates: int) -> DataFrame:
        return remap_delivery_ids(files, candidates, n_candidates).select(
            "delivery_id", file_digest(files).alias("digest")
        )

    return get_digests


@dataclass(frozen=True)
class StagedFiles:
    """Flattened rows parsed from files, staged for the duration of a transaction and purged afterwards."""

    by_feed: dict[Feed, DataFrame]

    @classmethod
    def of(
        cls,
        txn: Transaction,
        files: DataFrame,
        feeds: Sequence[Feed],
        pending: DataFrame,
    ) -> StagedFiles:
        """Parse each file listed in `pending` (by `feed` and `delivery_id`) once, using the text limits in `txn`."""
        counts_by_feed = dict(pending.groupBy("feed").count().collect())
        limits = get_text_limits(txn)

        def stage_feed(feed: Feed) -> DataFrame:
            feed_files = files.where(feed.claims(F.col("file_name")))
            feed_pending = pending.where(F.col("feed") == feed.name)
            parsed = feed.stage(
                adaptive_semi_join(
                    feed_files, feed_pending, "delivery_id", counts_by_feed[feed.name]
                ),
                limits,
            )
            return materialize(parsed, txn.scratch_folder())

        pending_feeds = [feed for feed in feeds if feed.name in counts_by_feed]
        staged = run_in_parallel(
            txn.spark, [partial(stage_feed, feed) for feed in pending_feeds]
        )
        return cls(dict(zip(pending_feeds, staged, strict=True)))

    @property
    def landed(self) -> LandedFrames:
        return {
            table: df
            for feed, staged in self.by_feed.items()
            for table, df in feed.landed(staged).items()
        }

    def verdicts(self, up_to: FaultType = FaultType.CONFLICT) -> DataFrame:
        findings = [
            finding
            for feed, staged in self.by_feed.items()
            for finding in feed.findings(staged, up_to)
        ]
        return faults.verdicts(findings, up_to)


def quarantine_files(
    txn: Transaction, files: DataFrame, validation_results: DataFrame
) -> None:
    """Write an unmodified copy of each file that failed validation to the quarantine table."""
    rejected = filter_not_null(validation_results, "fault").select(
        "delivery_id", "feed", "fault", "message"
    )
    if n_rejected := rejected.count():
        prefiltered_files = files.where(build_pushdown_filter(rejected, "delivery_id"))
        txn.write(
            QUARANTINED_FILES,
            prefiltered_files.join(
                broadcast_if_small(rejected, n_rejected), "delivery_id"
            ),
        )
