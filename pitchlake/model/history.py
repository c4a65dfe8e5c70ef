"""Archive of the landed rows of each loaded delivery. The model keeps only the latest values, so rollbacks need it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.feeds.faults import row_count_column_name
from pitchlake.functions.times import utc_literal
from pitchlake.model.audit import SUCCESS
from pitchlake.model.identity import filter_new_delivery_rows
from pitchlake.model.load import LoadContext
from pitchlake.operators.rows import count_distinct_bitmap, union_all, filter_not_null
from pitchlake.schemas import model
from pitchlake.schemas.landing import (
    LANDED_EVENTS,
    LANDED_MATCHES,
    LANDED_PLAYERS,
    LANDING_TABLES,
    LandedFrames,
    LandingTable,
)
from pitchlake.schemas.model import ARCHIVE_TABLES, AUDIT, WITHDRAWAL
from pitchlake.sources.warehouse import Snapshot

# Per landing table, the model columns whose referenced deliveries must have rows in its archive.
_DELIVERY_REFERENCES = {
    LANDED_EVENTS: {model.EVENT: "last_delivery", model.EVENT_EDITION: "delivery_id"},
    LANDED_MATCHES: {model.MATCH: "last_delivery"},
    LANDED_PLAYERS: {model.PLAYER: "last_delivery"},
}


class IncompleteHistoryError(RuntimeError):
    """The archive is missing loaded rows, so an earlier state cannot be rebuilt. Nothing was changed."""


def archive_rows(table: LandingTable, load: LoadContext) -> None:
    """Append the load's rows to the archive, skipping archived deliveries. Unknown arrival times default to now."""
    tables, rows, archive = load.tables, load.landed[table], ARCHIVE_TABLES[table]
    if not tables.is_blank(archive):
        rows = filter_new_delivery_rows(
            table, rows, tables.read(archive, near=rows.select("delivery_id"))
        )
    timestamp_columns = [
        name for name in ("arrived_at", "landed_at") if name in rows.columns
    ]
    tables.write(
        archive,
        rows.withColumn(
            "arrived_at", F.coalesce(*timestamp_columns, utc_literal(load.now))
        ),
    )


def read_active_archived_rows(
    tables: Snapshot, landing_tables: Sequence[LandingTable] = LANDING_TABLES
) -> LandedFrames:
    """Return the archived rows of all deliveries that have not been withdrawn."""
    archived = {table: tables.read(ARCHIVE_TABLES[table]) for table in landing_tables}
    if LANDED_EVENTS in archived:
        archived[LANDED_EVENTS] = archived[LANDED_EVENTS].join(
            tables.read(WITHDRAWAL), "delivery_id", "left_anti"
        )
    return archived


def check_archive(
    tables: Snapshot, landing_tables: Sequence[LandingTable] = LANDING_TABLES
) -> None:
    """Raise `IncompleteHistoryError` if a delivery has fewer archived rows than audited, or is referenced but absent."""
    if gap := union_all(
        _find_archive_gaps(tables, table) for table in landing_tables
    ).first():
        raise IncompleteHistoryError(
            f"{gap.archive} lacks rows of the loaded delivery {gap.delivery_id}"
        )


def _find_archive_gaps(tables: Snapshot, table: LandingTable) -> DataFrame:
    runs = tables.read(AUDIT).where(
        (F.col("status") == SUCCESS) & (F.col("feed") == table.feed)
    )
    count_sources = [
        runs.selectExpr("delivery_id", f"{row_count_column_name(table)} AS n_landed")
    ]
    for referencing_table, column in _DELIVERY_REFERENCES.get(table, {}).items():
        count_sources.append(
            tables.read(referencing_table).selectExpr(
                f"{column} AS delivery_id", "1L AS n_landed"
            )
        )
    expected_counts = filter_not_null(
        union_all(count_sources), "delivery_id"
    ).distinct()
    archived_counts = count_distinct_bitmap(
        tables.read(ARCHIVE_TABLES[table]), ["delivery_id"], "row_no", "n_kept"
    )
    gaps = expected_counts.join(archived_counts, "delivery_id", "left").where(
        "coalesce(n_kept, 0) < n_landed"
    )
    return gaps.select(
        F.lit(ARCHIVE_TABLES[table].name).alias("archive"), "delivery_id"
    )
