"""The end-to-end batch jobs."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.analytics.operations import get_delivery_states
from pitchlake.feeds import EVENTS, RESULTS, SQUADS
from pitchlake.model import clashes, views
from pitchlake.model.audit import FAIL, SUCCESS, get_finalized_runs
from pitchlake.model.dimensions import MEMBERSHIP_COLUMNS
from pitchlake.model.merge import build_merge
from pitchlake.model.orphans import read_event_entries
from pitchlake.operators.joins import lookup
from pitchlake.operators.rows import union_all
from pitchlake.plans import (
    export,
    ingest,
    landing,
    migrate,
    process,
    reconcile,
    resume,
    sync,
    withdraw,
)
from pitchlake.plans.release import release_quarantined
from pitchlake.plans.restore import restore
from pitchlake.queries.workspace import (
    clone_landing_area,
    create_scratch_warehouse,
    create_seeded_warehouse,
)
from pitchlake.schemas.inputs import FEED_FILES, FEED_UPLOADS, RUN_LOG
from pitchlake.schemas.landing import (
    DECLARED_LIMITS,
    EVENT_FIELDS,
    LANDED_EVENTS,
    MATCH_FIELDS,
    PERSON_FIELDS,
    TEAM_FIELDS,
)
from pitchlake.schemas.model import (
    ARCHIVE_TABLES,
    AUDIT,
    CODE,
    EVENT,
    EVENT_DIMENSIONS,
    MATCH_CLASH,
    MODEL_TABLES,
    ORPHAN_LEDGER,
    QUALIFIER,
)
from pitchlake.schemas.table import names
from pitchlake.session import run_in_parallel, materialize
from pitchlake.sources.database import Database
from pitchlake.sources.dataset import read_landing_tables, read_table
from pitchlake.sources.drop_folder import decoded

# The initial load of `sync_model_to_database` covers the rows that landed before this date.
FIRST_SYNC_DAY = "2023-01-01"

# The point-in-time restore targets of `restore_model_as_of`.
RESTORED_TIMES = (datetime(2025, 1, 1), datetime(2025, 7, 1))


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event files into a copy of the stored model, replacing resent events.

    Returns every event with its keys, qualifier count and number of unresolved foreign keys.
    """
    warehouse = create_seeded_warehouse(
        spark, data_dir, CODE, *EVENT_DIMENSIONS, EVENT, QUALIFIER, ORPHAN_LEDGER
    )
    ingest.ingest_files(warehouse, read_table(spark, data_dir, FEED_FILES), [EVENTS])
    tables = warehouse.snapshot()
    qualifiers = (
        views.qualifiers(tables)
        .groupBy("event_key")
        .agg(F.count("*").alias("n_qualifiers"))
    )
    orphans = (
        read_event_entries(tables)
        .groupBy(F.col("pk_value").alias("e_uid"))
        .agg(F.count("*").alias("n_orphans"))
    )
    return (
        views.events(tables)
        .join(qualifiers, "event_key", "left")
        .join(orphans, "e_uid", "left")
        .fillna(0, ["n_qualifiers", "n_orphans"])
        .select(
            "e_uid",
            "event_key",
            *views.STORED_EVENT_VALUES,
            "n_qualifiers",
            "n_orphans",
        )
    )


def ingest_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the result files into new competition, team and match tables.

    Returns every match with its competition and team names, and the deliveries that inserted and last updated it.
    """
    warehouse = create_scratch_warehouse(spark)
    ingest.ingest_files(warehouse, read_table(spark, data_dir, FEED_FILES), [RESULTS])
    return views.matches(warehouse.snapshot()).select(
        *("g_id", "match_key", *names(MATCH_FIELDS)),
        *("competition_name", "home_name", "away_name", "inserted_by", "updated_by"),
    )


def ingest_squad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the squad files into new country, team, player and membership tables.

    Returns every membership with its player and team, plus one row for each player with no membership.
    """
    warehouse = create_scratch_warehouse(spark)
    ingest.ingest_files(warehouse, read_table(spark, data_dir, FEED_FILES), [SQUADS])
    tables = warehouse.snapshot()
    person_cols = names(PERSON_FIELDS)
    team_cols = names(TEAM_FIELDS)
    memberships = lookup(
        views.memberships(tables),
        views.teams(tables).select("t_id", *team_cols),
        t_id="t_id",
    )
    return (
        views.players(tables)
        .select("p_id", *person_cols)
        .join(memberships, "p_id", "left")
        .select(
            "p_id",
            "t_id",
            "season_id",
            *person_cols,
            *team_cols,
            *MEMBERSHIP_COLUMNS,
            "inserted_by",
            "updated_by",
        )
    )


def reconcile_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the stored events' foreign keys to late-arriving teams, players and matches.

    Returns every event's keys, with counts of the keys resolved and the orphan ledger entries removed or remaining.
    """
    warehouse = create_seeded_warehouse(
        spark, data_dir, *EVENT_DIMENSIONS, EVENT, ORPHAN_LEDGER
    )
    before = warehouse.snapshot()
    reconcile.reconcile(warehouse)
    return reconcile.repair_report(before, warehouse.snapshot())


def backfill_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole model from the files of all feeds, and return the natural key of every row."""
    warehouse = create_seeded_warehouse(spark, data_dir, CODE)
    ingest.backfill(warehouse, read_table(spark, data_dir, FEED_FILES))
    return views.natural_keys(warehouse.snapshot())


def ingest_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model from raw uploads out of delivery order, with one commit per `load_no`.

    Returns the model listing, which is independent of load order.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, CODE)
    uploads = read_table(spark, data_dir, FEED_UPLOADS)
    for (load_no,) in uploads.select("load_no").distinct().orderBy("load_no").collect():
        ingest.ingest_files(
            warehouse, decoded(uploads.where(F.col("load_no") == load_no))
        )
    reconcile.reconcile(warehouse)
    return views.model_listing(warehouse.snapshot())


def refuse_clashing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded results, rejecting files with a match ID that differs from another only in its first character.

    Returns the run status, match count and ID conflict count of every file that has no other validation error.
    """
    warehouse = create_scratch_warehouse(spark)
    files = decoded(read_table(spark, data_dir, FEED_UPLOADS))
    ingest.ingest_files(
        warehouse, files, [RESULTS], refuse=clashes.refuse_clashing_matches
    )
    tables = warehouse.snapshot()
    runs = get_finalized_runs(tables).where(
        F.isnull("fault") | (F.col("fault") == clashes.ID_CONFLICT_FAULT)
    )
    return runs.join(tables.read(MATCH_CLASH), "delivery_id", "left").selectExpr(
        "delivery_id",
        "status AS run_status",
        "coalesce(n_matches, n_keys) AS n_matches",
        "coalesce(n_clashing, 0) AS n_clashing",
    )


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed events, then roll back the deliveries that the run log marks as failed.

    Returns every pre-rollback event with its `fate` ('kept', 'restored' or 'removed') and its post-rollback values.
    """
    landed = read_landing_tables(spark, data_dir, LANDED_EVENTS)
    warehouse = create_scratch_warehouse(spark)
    process.bulk_merge(
        warehouse, landed, build_merge(QUALIFIER, ARCHIVE_TABLES[LANDED_EVENTS])
    )
    before = views.events(warehouse.snapshot()).selectExpr(
        "e_uid", "delivery_id AS old_delivery"
    )
    failed = get_delivery_states(read_table(spark, data_dir, RUN_LOG)).where(
        F.col("delivery_state") == FAIL
    )
    withdraw.withdraw(warehouse, failed)

    tables = warehouse.snapshot()
    after = views.events(tables).join(
        views.qualifier_lists(tables), "event_key", "left"
    )
    outcome_expr = "IF(delivery_id IS NULL, 'removed', IF(delivery_id = old_delivery, 'kept', 'restored'))"
    return before.join(after, "e_uid", "left").selectExpr(
        *(
            "e_uid",
            f"{outcome_expr} AS fate",
            "old_delivery",
            "delivery_id",
            *names(EVENT_FIELDS),
        ),
        "concat_ws(',', uids) AS q_uids",
    )


def restore_model_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads, then restore the model as of each of RESTORED_TIMES using only the archived rows.

    Returns the listing of each restored model.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, CODE)
    ingest.ingest_files(warehouse, decoded(read_table(spark, data_dir, FEED_UPLOADS)))

    def restore_and_list(as_of: datetime) -> DataFrame:
        target = create_scratch_warehouse(spark)
        restore(warehouse, as_of, target)
        return views.model_listing(target.snapshot()).selectExpr(
            f"TIMESTAMP_NTZ '{as_of}' AS as_of", "*"
        )

    return union_all(
        run_in_parallel(
            spark, [partial(restore_and_list, as_of) for as_of in RESTORED_TIMES]
        )
    )


def release_quarantined_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, double every length limit, and retry the files quarantined for length violations.

    Returns each file's first and latest fault, its run count, and how many final records and qualifiers come from it.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, CODE)
    ingest.ingest_files(warehouse, read_table(spark, data_dir, FEED_FILES))
    release_quarantined(
        warehouse, {column: 2 * limit for column, limit in DECLARED_LIMITS.items()}
    )

    tables = warehouse.snapshot()
    fault_aggs = F.min_by("fault", "audit_id").alias("first_fault"), F.max_by(
        "fault", "audit_id"
    ).alias("fault")
    runs = tables.read(AUDIT).where("feed IS NOT NULL").groupBy("delivery_id", "feed")
    qualifiers = (
        views.qualifiers(tables)
        .groupBy("delivery_id")
        .agg(F.count("*").alias("n_qualifiers"))
    )
    return (
        runs.agg(*fault_aggs, F.count("*").alias("n_runs"))
        .join(views.current_records(tables), ["delivery_id", "feed"], "left")
        .join(qualifiers, "delivery_id", "left")
        .fillna(0)
    )


def process_landed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the landed deliveries into a new model, rejecting each invalid delivery in full.

    Returns each delivery's outcome and its counts of new and resent records.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, CODE)
    process.process_landing(clone_landing_area(spark, data_dir), warehouse)
    return views.delivery_outcomes(warehouse.snapshot()).selectExpr(
        "feed",
        "delivery_id",
        "status AS run_status",
        "fault",
        "n_rows + n_team_rows AS n_rows",
        "n_new",
        "n_resent",
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the event tables to the state recorded in the run log, then load the unfinished deliveries.

    Returns how each delivery was handled, and how many final events and qualifiers come from it.
    """
    landed = read_landing_tables(spark, data_dir, LANDED_EVENTS)
    run_log = read_table(spark, data_dir, RUN_LOG)
    warehouse = create_scratch_warehouse(spark)
    merge = build_merge(EVENT, QUALIFIER)
    deliveries = materialize(resume.classify_deliveries(landed, run_log))
    done = lookup(landed[LANDED_EVENTS], deliveries, delivery_id="delivery_id").where(
        F.col("handling") == resume.DONE
    )
    process.bulk_merge(warehouse, {LANDED_EVENTS: done}, merge)
    resume.resume(warehouse, landed, run_log, merge)

    tables = warehouse.snapshot()
    record_counts = (
        union_all([views.events(tables), views.qualifiers(tables)])
        .groupBy("delivery_id")
        .agg(F.count("e_uid").alias("n_events"), F.count("q_uid").alias("n_qualifiers"))
    )
    return deliveries.join(record_counts, "delivery_id", "left").fillna(0)


def create_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ten model tables, migrate the stored model into them and register them for SQL.

    Returns each table's row count and maximum surrogate key, read back by table name.
    """
    exported_tables = migrate.read_export(
        spark, data_dir, CODE, *EVENT_DIMENSIONS, EVENT, QUALIFIER, AUDIT
    )
    migrate.create_model(create_scratch_warehouse(spark), exported_tables)
    return union_all(
        spark.table(table.name).selectExpr(
            f"'{table.name}' AS model_table",
            "count(1) AS n_rows",
            f"bigint(max({table.surrogate or 'NULL'})) AS max_key",
        )
        for table in MODEL_TABLES
    )


def purge_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the deliveries whose latest run succeeded or failed from a copy of the landing tables.

    Returns each delivery's state and its row counts before and after the purge.
    """
    landing_area = clone_landing_area(spark, data_dir)
    before = landing.row_counts(landing_area.snapshot()).withColumnRenamed(
        "n_rows", "n_before"
    )
    states = get_delivery_states(read_table(spark, data_dir, RUN_LOG))
    landing.purge(
        landing_area, states.where(F.col("delivery_state").isin(SUCCESS, FAIL))
    )
    return (
        before.join(
            landing.row_counts(landing_area.snapshot()),
            ["landed_table", "delivery_id"],
            "left",
        )
        .join(states, "delivery_id", "left")
        .selectExpr(
            "landed_table",
            "delivery_id",
            "delivery_state",
            "n_before",
            "coalesce(n_rows, 0) AS n_after",
        )
    )


def export_landing_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing tables to a relational database, and report what was exported per delivery.

    The JDBC URL comes from `spark.pitchlake.export.url`. If it is unset, a local session
    uses an embedded database that is visible only to its own process.
    """
    return export.export_landed(
        read_landing_tables(spark, data_dir), Database.configured(spark)
    )


def sync_model_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the model to a database as of FIRST_SYNC_DAY, bring it up to date, then sync again to check idempotency.

    Returns the changes that each of the three syncs made to each table; the last is a no-op. The database
    is configured as for `export_landing_to_database`.
    """
    landed = read_landing_tables(spark, data_dir)
    database = Database.configured(spark)
    initial = {
        table: df.where(f"landed_at < TIMESTAMP_NTZ '{FIRST_SYNC_DAY}'")
        for table, df in landed.items()
    }
    return union_all(
        sync.sync_model(frames, database).selectExpr(f"{sync_no} AS sync_no", "*")
        for sync_no, frames in enumerate([initial, landed, landed], 1)
    )
