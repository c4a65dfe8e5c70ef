"""Live totals per match and team. A resent event corrects the totals instead of being double-counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlake.functions.football import action_predicates
from pitchlake.operators.changes import DELETED
from pitchlake.operators.joins import attach
from pitchlake.operators.rows import ARRIVAL_ORDER, get_last_rows
from pitchlake.schemas.table import (
    INTEGER,
    LONG,
    STRING,
    Field,
    Table,
    make_fields,
    names,
)
from pitchlake.sources.warehouse import Transaction, Warehouse
from pitchlake.streaming.runner import KEEP_RUNNING, Trigger, exactly_once, start

_MATCH_TEAM_FIELDS = make_fields(STRING, "g_uid", "team_id")
_MINUTE_FIELD = Field("event_min", INTEGER)
_ACTION = Table(
    "action",
    (*_MATCH_TEAM_FIELDS, _MINUTE_FIELD, Field("type_id"), Field("outcome", INTEGER)),
)
_COUNT_FIELDS = make_fields(
    LONG, "n_events", "passes", "completed_passes", "shots", "goals", "cards"
)

# The landing columns that the job reads.
INPUT_COLUMNS = ("e_uid", *ARRIVAL_ORDER, *_ACTION.columns)

# The current version of each event (`counted`) and the version it superseded (`withdrawn`).
COUNTED_EVENT = Table(
    "counted_event",
    (
        Field("e_uid"),
        Field("arrival", "struct<delivery_id bigint, row_no int>"),
        *make_fields(f"struct<{_ACTION.ddl}>", "counted", "withdrawn"),
    ),
    key=("e_uid",),
)

# Counts are stored per minute, because the maximum minute cannot be retracted by subtraction.
MINUTE_TOTALS = Table(
    "minute_totals",
    (*_MATCH_TEAM_FIELDS, _MINUTE_FIELD, *_COUNT_FIELDS),
    key=("g_uid", "team_id", "event_min"),
)

MATCH_TOTALS = Table(
    "match_totals",
    (*_MATCH_TEAM_FIELDS, *_COUNT_FIELDS, Field("latest_minute", INTEGER)),
    key=("g_uid", "team_id"),
)


def stream_match_totals(
    events_df: DataFrame, warehouse: Warehouse, trigger: Trigger = KEEP_RUNNING
) -> StreamingQuery:
    """Maintain `match_totals` from landed events, which may be duplicated or arrive out of order."""
    batch_handler = exactly_once(warehouse, _process_batch)
    return start(
        events_df.select(*INPUT_COLUMNS),
        warehouse,
        MATCH_TOTALS.name,
        batch_handler,
        trigger,
    )


def _process_batch(tables: Transaction, batch: DataFrame) -> None:
    _upsert_counted_events(tables, batch)
    _update_minute_totals(tables)
    _update_match_totals(tables)


def _upsert_counted_events(tables: Transaction, batch: DataFrame) -> None:
    incoming_df = get_last_rows(batch, ["e_uid"]).select(
        "e_uid",
        F.struct(*ARRIVAL_ORDER).alias("arrival"),
        F.struct(*_ACTION.columns).alias("counted"),
    )
    stored_df = tables.read(COUNTED_EVENT, near=batch.select("e_uid"))
    joined_df = incoming_df.join(
        stored_df.selectExpr(
            "e_uid", "arrival AS stored_arrival", "counted AS withdrawn"
        ),
        "e_uid",
        "left",
    )
    tables.write(
        COUNTED_EVENT,
        joined_df.where("stored_arrival IS NULL OR arrival > stored_arrival"),
    )


def _update_minute_totals(tables: Transaction) -> None:
    predicates = {"n_events": F.lit(True), **action_predicates()}
    signed_df = tables.written(COUNTED_EVENT).selectExpr(
        "stack(2, counted, 1, withdrawn, -1) AS (action, sign)"
    )
    deltas_df = (
        signed_df.where("action IS NOT NULL")
        .select("action.*", "sign")
        .groupBy(*MINUTE_TOTALS.key)
        .agg(
            *(
                F.sum(F.when(predicates[name], F.col("sign")).otherwise(0)).alias(
                    f"more_{name}"
                )
                for name in names(_COUNT_FIELDS)
            )
        )
    )
    stored_df = tables.read(MINUTE_TOTALS, near=deltas_df.select(*MINUTE_TOTALS.key))
    updated_df = attach(deltas_df, stored_df, MINUTE_TOTALS.key).selectExpr(
        *MINUTE_TOTALS.key,
        *(
            f"coalesce({name}, 0) + more_{name} AS {name}"
            for name in names(_COUNT_FIELDS)
        ),
    )
    tables.write(MINUTE_TOTALS, updated_df)


def _update_match_totals(tables: Transaction) -> None:
    affected_keys_df = (
        tables.written(MINUTE_TOTALS).select(*MATCH_TOTALS.key).distinct()
    )
    totals_df = (
        tables.read(MINUTE_TOTALS, near=affected_keys_df)
        .where("n_events > 0")
        .groupBy(*MATCH_TOTALS.key)
        .agg(
            *(F.sum(name).alias(name) for name in names(_COUNT_FIELDS)),
            F.max("event_min").alias("latest_minute"),
        )
    )
    tables.write(
        MATCH_TOTALS,
        attach(affected_keys_df, totals_df, MATCH_TOTALS.key).withColumn(
            DELETED, F.isnull("n_events")
        ),
    )
