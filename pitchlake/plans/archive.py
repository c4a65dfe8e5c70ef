"""Decode raw uploads into a verbatim text archive that every load can read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.feeds import FEEDS
from pitchlake.feeds.faults import FaultType
from pitchlake.feeds.feed import file_digest
from pitchlake.functions.names import infer_feed
from pitchlake.model.identity import check_duplicate_deliveries
from pitchlake.plans.staging import (
    make_file_digest_provider,
    quarantine_files,
    route_files,
)
from pitchlake.schemas.model import ARCHIVED_FILES, OFFER
from pitchlake.sources.drop_folder import decoded
from pitchlake.sources.warehouse import Warehouse


def archive_uploads(warehouse: Warehouse, uploads_df: DataFrame) -> int:
    """Append new uploads to `archived_files` and return the number appended.

    An upload that cannot be decoded is archived with null text, so that a load rejects it with an audit run, and
    its raw bytes are quarantined. A different upload with an existing delivery id raises `DeliveryConflictError`.
    """

    def get_digests(incoming_df: DataFrame, row_count: int) -> DataFrame:
        # `decoded` reads the uploads, so defer it until a delivery id needs a conflict check.
        return make_file_digest_provider(decoded(uploads_df))(incoming_df, row_count)

    with warehouse.transaction() as txn:
        archived_df = txn.read(ARCHIVED_FILES, near=uploads_df.select("delivery_id"))
        incoming_df = route_files(uploads_df, FEEDS, keep_others=True)
        if check_duplicate_deliveries(
            incoming_df, OFFER.conform(archived_df), ["delivery_id"], get_digests
        ):
            uploads_df = uploads_df.dropDuplicates(["delivery_id"])
        new_df = decoded(uploads_df.join(archived_df, "delivery_id", "left_anti"))
        txn.write(ARCHIVED_FILES, new_df.withColumn("digest", file_digest(new_df)))
        malformed_df = (
            txn.written(ARCHIVED_FILES)
            .where("xml_text IS NULL")
            .withColumns(
                {
                    "feed": infer_feed(F.col("file_name")),
                    "fault": F.lit(FaultType.MALFORMED.label),
                    "message": F.concat(
                        F.lit("the content cannot be read as "), "encoding_name"
                    ),
                }
            )
        )
        quarantine_files(txn, uploads_df, malformed_df)
        return txn.n_written(ARCHIVED_FILES)
