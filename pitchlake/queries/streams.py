"""The streaming jobs, run over the historical data in a data directory.

Each job replays its input in batches, stopping and resuming from its checkpoint between them, and returns
the table that it maintains.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.feeds import EVENTS, RESULTS, Feed
from pitchlake.model import views
from pitchlake.model.audit import SUCCESS, get_finalized_runs
from pitchlake.model.merge import build_merge
from pitchlake.operators.tranches import split_into_batches
from pitchlake.queries.workspace import (
    NUM_BATCHES,
    create_scratch_warehouse,
    create_seeded_warehouse,
)
from pitchlake.schemas.inputs import FEED_FILES, FILE_NOTICES, RUN_LOG
from pitchlake.schemas.landing import (
    EVENT_FIELDS,
    LANDED_EVENTS,
    LANDED_PLAYERS,
    PERSON_FIELDS,
)
from pitchlake.schemas.model import CODE, EVENT_EDITION, EVENT_DIMENSIONS, ORPHAN_LEDGER
from pitchlake.schemas.table import Table, names
from pitchlake.sources.dataset import read_landing_tables, read_table, table_path
from pitchlake.streaming import live_totals, loads, match_changes, monitors
from pitchlake.streaming.runner import replay


def _read_table_batches(
    spark: SparkSession, data_dir: str, table: Table, by: str
) -> list[dict[Table, DataFrame]]:
    return split_into_batches(
        {table: read_table(spark, data_dir, table)}, NUM_BATCHES, by
    )


def _read_file_batches(
    spark: SparkSession, data_dir: str, feed: Feed
) -> list[dict[Table, DataFrame]]:
    files = read_table(spark, data_dir, FEED_FILES).where(
        feed.claims(F.col("file_name"))
    )
    return split_into_batches({FEED_FILES: files}, NUM_BATCHES)


def ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file named in a notification into a new model exactly once, and return its audit run."""
    warehouse = create_seeded_warehouse(spark, data_dir, CODE)
    archive_path = table_path(data_dir, FEED_FILES)
    replay(
        spark,
        _read_table_batches(spark, data_dir, FILE_NOTICES, "notice_id"),
        lambda streams, trigger: loads.follow_notices(
            streams[FILE_NOTICES], archive_path, warehouse, trigger
        ),
    )
    return get_finalized_runs(warehouse.snapshot()).selectExpr(
        *("delivery_id", "audit_id", "feed", "file_name", "status AS run_status"),
        f"IF(status = '{SUCCESS}', n_rows, 0) AS n_rows",
        f"IF(status = '{SUCCESS}', file_tms, NULL) AS file_tms",
    )


def stream_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events and qualifiers from incoming files, and return each event with its qualifiers."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        spark,
        _read_file_batches(spark, data_dir, EVENTS),
        lambda streams, trigger: loads.stream_files(
            streams[FEED_FILES], warehouse, [EVENTS], trigger
        ),
    )
    tables = warehouse.snapshot()
    delivery_counts = (
        tables.read(EVENT_EDITION)
        .groupBy(F.col("src_event_uid").alias("e_uid"))
        .count()
    )
    return (
        views.events(tables)
        .join(delivery_counts, "e_uid")
        .join(views.qualifier_lists(tables), "event_key", "left")
        .selectExpr(
            *("e_uid", "delivery_id", *names(EVENT_FIELDS), "count AS n_deliveries"),
            "bigint(coalesce(array_size(uids), 0)) AS n_qualifiers",
            "concat_ws(',', uids) AS q_uids",
        )
    )


def stream_match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a change record for every result file that inserts a match or updates its status, date or winner."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        spark,
        _read_file_batches(spark, data_dir, RESULTS),
        lambda streams, trigger: match_changes.stream_match_changes(
            streams[FEED_FILES], warehouse, trigger
        ),
    )
    return warehouse.snapshot().read(match_changes.MATCH_CHANGE)


def stream_squad_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert players and memberships from landed squads, and return each player with their latest team."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        spark,
        split_into_batches(
            loads.merged_columns(read_landing_tables(spark, data_dir, LANDED_PLAYERS)),
            NUM_BATCHES,
        ),
        lambda streams, trigger: loads.stream_landed(
            loads.merged_columns(streams), warehouse, trigger=trigger
        ),
    )
    tables = warehouse.snapshot()
    membership_summary = (
        views.memberships(tables)
        .groupBy("p_id")
        .agg(
            F.count("*").alias("n_memberships"),
            F.max_by(
                F.struct("t_id", "season_id"), F.struct("last_delivery", "last_row_no")
            ).alias("last"),
        )
    )
    return (
        views.players(tables)
        .join(membership_summary, "p_id", "left")
        .selectExpr(
            *(
                "p_id",
                *names(PERSON_FIELDS),
                "inserted_by AS first_delivery",
                "last_delivery",
            ),
            "coalesce(n_memberships, 0) AS n_memberships",
            "last.t_id AS last_t_id",
            "last.season_id AS last_season_id",
        )
    )


def stream_late_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store events immediately, resolve their team, player and match keys on arrival, and return each key's state."""
    warehouse = create_scratch_warehouse(spark)
    merge = build_merge(*EVENT_DIMENSIONS, ORPHAN_LEDGER)
    prune_columns = partial(loads.merged_columns, with_qualifiers=False)
    replay(
        spark,
        split_into_batches(
            prune_columns(read_landing_tables(spark, data_dir)), NUM_BATCHES
        ),
        lambda streams, trigger: loads.stream_landed(
            prune_columns(streams), warehouse, merge, trigger
        ),
    )
    return views.link_states(warehouse.snapshot())


def stream_live_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per match and team, where a resent event replaces its earlier contribution."""
    warehouse = create_scratch_warehouse(spark)
    events = read_table(spark, data_dir, LANDED_EVENTS).select(
        *live_totals.INPUT_COLUMNS
    )
    replay(
        spark,
        split_into_batches({LANDED_EVENTS: events}, NUM_BATCHES),
        lambda streams, trigger: live_totals.stream_match_totals(
            streams[LANDED_EVENTS], warehouse, trigger
        ),
    )
    return warehouse.snapshot().read(live_totals.MATCH_TOTALS)


def stream_notice_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct notifications and uploads per feed and day."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        spark,
        _read_table_batches(spark, data_dir, FILE_NOTICES, "notice_id"),
        lambda streams, trigger: monitors.stream_notice_windows(
            streams[FILE_NOTICES], warehouse, trigger
        ),
    )
    return warehouse.snapshot().read(monitors.NOTICE_WINDOW)


def stream_unanswered_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that were not loaded within fifteen minutes of their notification, with the reason."""
    warehouse = create_scratch_warehouse(spark)
    notice_batches = _read_table_batches(spark, data_dir, FILE_NOTICES, "notice_id")
    log_batches = _read_table_batches(spark, data_dir, RUN_LOG, "entry_id")
    replay(
        spark,
        [
            notice_batch | log_batch
            for notice_batch, log_batch in zip(notice_batches, log_batches, strict=True)
        ],
        lambda streams, trigger: monitors.stream_unanswered_deliveries(
            streams[FILE_NOTICES], streams[RUN_LOG], warehouse, trigger=trigger
        ),
    )
    return monitors.get_overdue_deliveries(warehouse.snapshot())
