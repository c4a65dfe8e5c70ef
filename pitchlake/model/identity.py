"""Duplicate and conflict detection for deliveries that share a number, and delivery id assignment for named routes.

A number alone does not identify a delivery: senders number independently, and file names are reused. Each delivery
is therefore recorded with a `digest` of its content. If it also has an `origin`, a fingerprint of its source location,
it is recognized by that fingerprint without being read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.rows import union_all
from pitchlake.schemas.landing import FILE_TIMESTAMP, LandedFrames, LandingTable
from pitchlake.schemas.model import UPLOAD
from pitchlake.schemas.table import names
from pitchlake.sources.warehouse import Warehouse

# Takes a subset of the incoming deliveries and its row count, and returns the key and content `digest` of each.
DigestProvider = Callable[[DataFrame, int], DataFrame]


class DeliveryConflictError(RuntimeError):
    """Deliveries with different content share a number. Nothing was loaded or purged; give one sender its own route."""

    def __init__(self, delivery_number: int):
        super().__init__(f"different deliveries have the number {delivery_number}")


def compute_row_digests(landed: LandedFrames) -> DataFrame:
    """Compute a `digest` per `feed` and `delivery_id` for rows with no source file. Duplicate rows count once."""
    hashes = union_all(
        table.conform(rows).select(
            F.lit(table.feed).alias("feed"),
            "delivery_id",
            row_hash(["file_name", *names(table.payload)]),
        )
        for table, rows in landed.items()
    )
    digest = F.concat_ws(
        " rows ", F.count("*").cast("string"), F.hex(F.bit_xor("row_hash"))
    )
    return hashes.distinct().groupBy("feed", "delivery_id").agg(digest.alias("digest"))


def check_duplicate_deliveries(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    get_digests: DigestProvider,
) -> bool:
    """Raise `DeliveryConflictError` if `incoming` or `existing` deliveries share a `key` but differ in content.

    An incoming delivery is only read if its key is duplicated or already exists without a matching origin. An existing
    delivery with no digest, such as a migrated one, can only be compared by file name. Returns whether any key occurs
    more than once in `incoming`.
    """
    key = list(key)
    incoming_by_key = incoming.groupBy(*key).agg(
        F.count("*").alias("n_offers"),
        *(F.min(name).alias(name) for name in ("upload_no", "file_name", "origin")),
    )
    existing_by_key = existing.select(
        *key, F.struct("file_name", "origin", "digest").alias("holder")
    )
    origin_mismatch = "holder IS NOT NULL AND (origin = holder.origin) IS NOT TRUE"
    candidates = incoming_by_key.join(existing_by_key, key, "left").where(
        f"n_offers > 1 OR {origin_mismatch}"
    )
    n_candidates, max_occurrences = candidates.agg(
        F.count("*"), F.max("n_offers")
    ).first()
    if not n_candidates:
        return False
    digests = get_digests(
        candidates.select(*key, "upload_no").distinct(), n_candidates
    ).groupBy(*key)
    compared = candidates.join(
        digests.agg(F.min("digest").alias("digest"), F.max("digest").alias("other")),
        key,
    )
    content_mismatch = "digest != other OR coalesce(digest != holder.digest, file_name != holder.file_name)"
    if conflict := compared.where(content_mismatch).first():
        raise DeliveryConflictError(conflict.upload_no)
    return max_occurrences > 1


def filter_new_delivery_rows(
    table: LandingTable, rows: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the `rows` of deliveries not yet in `stored`. The rest must match it on every column the model uses."""
    existing_rows = stored.join(
        rows.select("delivery_id").distinct(), "delivery_id", "left_semi"
    )
    if existing_rows.isEmpty():
        return rows
    existing_ids = existing_rows.select("delivery_id").distinct()
    hash_columns = [
        name
        for name in names(table.payload)
        if name not in (FILE_TIMESTAMP.name, *table.landed_only)
    ]
    sides = (existing_rows, rows.join(existing_ids, "delivery_id", "left_semi"))
    hashes = union_all(
        table.conform(side).select("delivery_id", row_hash(hash_columns)).distinct()
        for side in sides
    )
    if (
        conflict := hashes.groupBy("delivery_id", "row_hash")
        .count()
        .where("count = 1")
        .first()
    ):
        raise DeliveryConflictError(conflict.delivery_id)
    return rows.join(existing_ids, "delivery_id", "left_anti")


def assign_route_delivery_ids(
    warehouse: Warehouse, incoming: DataFrame, route: str | None
) -> DataFrame:
    """Return `incoming` with its original number as `upload_no` and the `delivery_id` that orders it in the model.

    Without a `route` the two are equal, since the provider's numbers apply across all senders. A named route has its
    own sequence, so its new uploads are ordered by `upload_no` after every delivery the model has seen.
    """
    incoming = incoming.withColumns(
        {"upload_no": F.col("delivery_id"), "route": F.lit(route).cast("string")}
    )
    if route is None:
        return incoming
    uploads = incoming.drop("delivery_id").withColumn(
        "identity", F.format_string("route %s #%020d", "route", "upload_no")
    )
    return assign_upload_delivery_ids(warehouse, uploads, order=["upload_no"])


def assign_upload_delivery_ids(
    warehouse: Warehouse, uploads: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Add the `delivery_id` of each upload's `identity`. New ones get a permanent id, by `order` and then identity."""
    identities = uploads.select("identity")
    with warehouse.transaction() as tables:
        new_uploads = uploads.join(
            tables.read(UPLOAD, near=identities), "identity", "left_anti"
        ).select(*order, "identity")
        if not new_uploads.isEmpty():
            tables.write(
                UPLOAD,
                tables.with_new_keys(
                    UPLOAD, new_uploads.distinct().orderBy(*order, "identity")
                ),
            )
    return uploads.join(tables.read(UPLOAD, near=identities), "identity")


def row_hash(columns: Sequence[str]) -> Column:
    """Hash `row_no` and `columns`. `xxhash64` skips nulls, so a null flag for each column is hashed too."""
    return F.expr(
        f"xxhash64(row_no, {', '.join(f'`{name}`, isnull(`{name}`)' for name in columns)}) AS row_hash"
    )
