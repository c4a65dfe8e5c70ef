"""A change feed of matches, for consumers that react when a match is added, rescheduled or decided."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlake.feeds import RESULTS
from pitchlake.model.load import LoadContext
from pitchlake.operators.joins import attach
from pitchlake.operators.rows import get_versions_per_delivery, get_last_rows
from pitchlake.operators.timeline import Timeline, has_skewed_group, previous_row
from pitchlake.plans.ingest import ingest_files
from pitchlake.schemas.landing import LANDED_MATCHES
from pitchlake.schemas.table import LONG, TIMESTAMP_NTZ, Field, Table, names
from pitchlake.sources.warehouse import Warehouse
from pitchlake.streaming.runner import KEEP_RUNNING, Trigger, start

_TRACKED_FIELDS = (
    Field("match_period"),
    Field("match_date", TIMESTAMP_NTZ),
    Field("match_winner"),
)
_PREVIOUS_VALUE_FIELDS = (
    Field("old_period"),
    Field("old_date", TIMESTAMP_NTZ),
    Field("old_winner"),
)

MATCH_CHANGE = Table(
    "match_change",
    (
        Field("g_id"),
        Field("delivery_id", LONG),
        Field("change_kind"),
        *_TRACKED_FIELDS,
        *_PREVIOUS_VALUE_FIELDS,
    ),
)

# The latest tracked values of each match. This state never expires.
MATCH_STATE = Table("match_state", (Field("g_id"), *_TRACKED_FIELDS), key=("g_id",))


def stream_match_changes(
    files_df: DataFrame, warehouse: Warehouse, trigger: Trigger = KEEP_RUNNING
) -> StreamingQuery:
    """Append to `match_change` whenever a result file adds a match or changes its status, date or winner.

    Use a dedicated warehouse, because this job keeps its own audit log of processed files.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        ingest_files(warehouse, batch, [RESULTS], merge=_record_changes)

    return start(files_df, warehouse, MATCH_CHANGE.name, process_batch, trigger)


def _record_changes(load: LoadContext) -> None:
    tables = load.tables
    tracked_columns = names(_TRACKED_FIELDS)
    incoming_df = get_versions_per_delivery(
        load.landed[LANDED_MATCHES], ["g_id"]
    ).select("g_id", "delivery_id", *tracked_columns)
    stored_df = tables.read(MATCH_STATE, near=incoming_df.select("g_id")).select(
        "g_id", F.struct(*tracked_columns).alias("stored")
    )
    is_skewed = has_skewed_group(incoming_df, ["g_id"], at_most=load.n_deliveries)
    changes_df = (
        Timeline.of(
            attach(incoming_df, stored_df, ["g_id"]),
            ["g_id"],
            ["delivery_id"],
            is_skewed,
        )
        .look_back(earlier=previous_row(*tracked_columns))
        .rows.withColumn("old", F.coalesce("earlier", "stored"))
        .where(~F.struct(*tracked_columns).eqNullSafe(F.col("old")))
        .selectExpr(
            *incoming_df.columns,
            "IF(old IS NULL, 'insert', 'update') AS change_kind",
            *(
                f"old.{new.name} AS {old.name}"
                for new, old in zip(
                    _TRACKED_FIELDS, _PREVIOUS_VALUE_FIELDS, strict=True
                )
            ),
        )
    )
    tables.write(MATCH_CHANGE, changes_df)
    tables.write(
        MATCH_STATE,
        get_last_rows(tables.written(MATCH_CHANGE), ["g_id"], ["delivery_id"]),
    )
