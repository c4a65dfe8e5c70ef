"""Views of the model that use the landing column names and resolve surrogate keys to source uids and names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.model import dimensions
from pitchlake.model.audit import get_finalized_runs
from pitchlake.model.dimensions import read_dimension
from pitchlake.model.facts import EVENT_COLUMNS, QUALIFIER_COLUMNS
from pitchlake.model.load import to_landing
from pitchlake.model.orphans import read_event_entries
from pitchlake.operators.joins import lookup
from pitchlake.operators.rows import union_all
from pitchlake.schemas import model
from pitchlake.schemas.table import Table
from pitchlake.sources.warehouse import Snapshot

# The columns of `events` available for every stored event, including those migrated without their source ids.
STORED_EVENT_VALUES = (
    *("delivery_id", "event_id", "type_key", "event_version", "x", "y", "outcome"),
    *("event_min", "event_sec", "period_id", "team_key", "player_key", "match_key"),
)

_LINEAGE_COLUMNS = (
    "first_delivery AS inserted_by",
    "updated_by",
    "n_updates",
    "last_delivery",
    "last_row_no",
)


def countries(tables: Snapshot) -> DataFrame:
    return read_dimension(tables, model.COUNTRY).selectExpr(
        "name AS country_name",
        "country_id AS country_key",
        "code AS country_code",
        *_LINEAGE_COLUMNS,
    )


def competitions(tables: Snapshot) -> DataFrame:
    return read_dimension(tables, model.COMPETITION).selectExpr(
        "competition_id AS competition_key",
        *to_landing(dimensions.COMPETITION_KEY | dimensions.COMPETITION_COLUMNS),
        *_LINEAGE_COLUMNS,
    )


def teams(tables: Snapshot) -> DataFrame:
    rows = _with_natural_keys(
        tables, read_dimension(tables, model.TEAM), dimensions.TEAM_LINKS, model.COUNTRY
    )
    return rows.selectExpr(
        "src_team_uid AS t_id",
        "team_id AS team_key",
        "name AS team_name",
        *to_landing(dimensions.TEAM_DETAILS),
        *dimensions.TEAM_LINKS,
        *_LINEAGE_COLUMNS,
    )


def players(tables: Snapshot) -> DataFrame:
    rows = _with_natural_keys(
        tables,
        read_dimension(tables, model.PLAYER),
        dimensions.PLAYER_LINKS,
        model.COUNTRY,
    )
    return rows.selectExpr(
        "src_player_uid AS p_id",
        "player_id AS player_key",
        *to_landing(dimensions.PLAYER_COLUMNS),
        *dimensions.PLAYER_LINKS,
        *_LINEAGE_COLUMNS,
    )


def memberships(tables: Snapshot) -> DataFrame:
    rows = _with_natural_keys(
        tables,
        read_dimension(tables, model.PLAYER_TEAM),
        {"p_id": "player_id"},
        model.PLAYER,
    )
    return _with_natural_keys(tables, rows, {"t_id": "team_id"}, model.TEAM).selectExpr(
        "p_id",
        "t_id",
        "src_season_id AS season_id",
        *to_landing(dimensions.MEMBERSHIP_COLUMNS),
        *_LINEAGE_COLUMNS,
    )


def matches(tables: Snapshot) -> DataFrame:
    """Return matches with their competition and the uid and name of each linked team."""
    rows = read_dimension(tables, model.MATCH)
    team_dim = tables.read(model.TEAM)
    for role, fk_column in dimensions.MATCH_LINKS.items():
        team_lookup = team_dim.selectExpr(
            "team_id", f"src_team_uid AS {role}", f"name AS {role}_name"
        )
        rows = lookup(rows, team_lookup, team_id=fk_column)
    competition_columns = [*dimensions.COMPETITION_KEY, "competition_name"]
    rows = lookup(
        rows,
        competitions(tables).select("competition_key", *competition_columns),
        competition_key="competition_id",
    )
    return rows.selectExpr(
        "src_match_uid AS g_id",
        "match_id AS match_key",
        *to_landing(dimensions.MATCH_COLUMNS),
        *dimensions.MATCH_LINKS,
        *competition_columns,
        "home_name",
        "away_name",
        *_LINEAGE_COLUMNS,
    )


def events(tables: Snapshot) -> DataFrame:
    """Return events with their source ids and the surrogate keys those ids resolved to."""
    return tables.read(model.EVENT).selectExpr(
        *to_landing(EVENT_COLUMNS),
        "event_id AS event_key",
        "replaced_event_id AS replaced_key",
        "type_id AS type_key",
        *(
            f"{fk.key_column} AS {fk.dimension.name}_key"
            for fk in model.EVENT_FOREIGN_KEYS
        ),
    )


def qualifiers(tables: Snapshot) -> DataFrame:
    return tables.read(model.QUALIFIER).selectExpr(
        *to_landing(QUALIFIER_COLUMNS),
        "qualifier_id AS qualifier_key",
        "qualifier_code_id AS code_key",
        "event_id AS event_key",
    )


def qualifier_lists(tables: Snapshot) -> DataFrame:
    """Return the sorted qualifier `uids` of each event. They all come from one file, which bounds the list size."""
    return (
        qualifiers(tables)
        .groupBy("event_key")
        .agg(F.sort_array(F.collect_list("q_uid")).alias("uids"))
    )


def link_states(tables: Snapshot) -> DataFrame:
    """Return the resolution status of each event's team, player and match foreign keys.

    'none': the event has no source id. 'linked': the dimension row already existed. 'repaired': the row arrived in
    a later delivery. 'orphan': the row has not arrived yet.
    """
    rows = tables.read(model.EVENT)
    for fk in model.EVENT_FOREIGN_KEYS:
        dimension_rows = read_dimension(tables, fk.dimension)
        dimension_rows = dimension_rows.selectExpr(
            f"{fk.dimension.surrogate} AS key", "first_delivery"
        )
        state = (
            F.when(
                F.isnull(fk.key_column),
                F.when(F.isnull(fk.sent_column), "none").otherwise("orphan"),
            )
            .when(F.col("first_delivery") > F.col("last_delivery"), "repaired")
            .otherwise("linked")
        )
        rows = lookup(rows, dimension_rows, key=fk.key_column)
        rows = rows.withColumn(f"{fk.dimension.name}_link", state).drop(
            "first_delivery"
        )
    return rows.selectExpr(
        "src_event_uid AS e_uid",
        "last_delivery AS delivery_id",
        *(f"{fk.dimension.name}_link" for fk in model.EVENT_FOREIGN_KEYS),
    )


def natural_keys(tables: Snapshot) -> DataFrame:
    """Return the table name, natural key and last delivery of every model row and unresolved orphan entry."""
    table_specs = (
        ("country", countries(tables), "country_name", "last_delivery"),
        (
            "competition",
            competitions(tables),
            "competition_code, season_id",
            "last_delivery",
        ),
        ("team", read_dimension(tables, model.TEAM), "src_team_uid", "last_delivery"),
        (
            "player",
            read_dimension(tables, model.PLAYER),
            "src_player_uid",
            "last_delivery",
        ),
        ("player_team", memberships(tables), "p_id, t_id, season_id", "last_delivery"),
        (
            "match",
            read_dimension(tables, model.MATCH),
            "src_match_uid",
            "last_delivery",
        ),
        ("event", events(tables), "e_uid", "delivery_id"),
        ("qualifier", qualifiers(tables), "q_uid", "delivery_id"),
        ("orphan", read_event_entries(tables), "pk_value, raw_value", "delivery_id"),
    )
    return union_all(
        rows.selectExpr(
            f"'{name}' AS model_table",
            f"concat_ws('|', {key}) AS natural_key",
            f"{delivery_column} AS last_delivery",
        )
        for name, rows, key, delivery_column in table_specs
    )


def model_listing(tables: Snapshot) -> DataFrame:
    """Return `natural_keys` plus one sample value per row (`shown`) and the natural keys the row references.

    Surrogate keys and audit timestamps are excluded, so models loaded in different ways can be compared.
    """
    linked_events = tables.read(model.EVENT)
    for fk in model.EVENT_FOREIGN_KEYS:
        linked_events = _with_natural_keys(
            tables, linked_events, {fk.dimension.name: fk.key_column}, fk.dimension
        )
    linked_qualifiers = _with_natural_keys(
        tables, tables.read(model.QUALIFIER), {"event": "event_id"}, model.EVENT
    )
    orphans = read_event_entries(tables).withColumnRenamed(
        "delivery_id", "last_delivery"
    )
    table_specs = (
        ("country", countries(tables), "country_name", "country_code"),
        (
            "competition",
            competitions(tables),
            "competition_code, season_id",
            "competition_name",
        ),
        ("team", teams(tables), "t_id", "team_name", "country"),
        (
            "player",
            players(tables),
            "p_id",
            "last_name",
            "player_country",
            "first_nationality",
        ),
        ("player_team", memberships(tables), "p_id, t_id, season_id", "jersey_num"),
        ("match", matches(tables), "g_id", "venue", *dimensions.MATCH_LINKS),
        (
            "event",
            linked_events,
            "src_event_uid",
            "version",
            *(table.name for table in model.EVENT_DIMENSIONS),
        ),
        ("qualifier", linked_qualifiers, "src_qualifier_uid", "value", "event"),
        ("orphan", orphans, "pk_value, raw_value", "NULL"),
    )
    return union_all(
        rows.selectExpr(
            *(
                f"'{name}' AS model_table",
                f"concat_ws('|', {key}) AS natural_key",
                "last_delivery",
            ),
            *(
                f"{sample_expr} AS shown",
                *(
                    f"`{column}` AS link_{i}"
                    for i, column in enumerate(link_columns, 1)
                ),
            ),
        )
        for name, rows, key, sample_expr, *link_columns in table_specs
    )


def delivery_outcomes(tables: Snapshot) -> DataFrame:
    """Return the finalized run of each delivery, with its counts of new and resent records."""
    event_versions = tables.read(model.EVENT_EDITION)
    records = {
        "events": event_versions.groupBy("src_event_uid").agg(
            F.min("delivery_id").alias("first_delivery")
        ),
        "results": read_dimension(tables, model.MATCH),
        "squads": read_dimension(tables, model.PLAYER),
    }
    first_deliveries = (
        rows.selectExpr(f"'{feed}' AS feed", "first_delivery AS delivery_id")
        for feed, rows in records.items()
    )
    new_counts = (
        union_all(first_deliveries)
        .groupBy("feed", "delivery_id")
        .agg(F.count("*").alias("n_new"))
    )
    runs = (
        get_finalized_runs(tables)
        .join(new_counts, ["feed", "delivery_id"], "left")
        .fillna(0, "n_new")
    )
    return runs.withColumn("n_resent", F.col("n_keys") - F.col("n_new"))


def current_records(tables: Snapshot) -> DataFrame:
    """Count the events, matches or players not superseded by a later delivery, per `feed` and `delivery_id`."""
    records = {
        "events": tables.read(model.EVENT),
        "results": read_dimension(tables, model.MATCH),
        "squads": read_dimension(tables, model.PLAYER),
    }
    last_deliveries = (
        rows.selectExpr(f"'{feed}' AS feed", "last_delivery AS delivery_id")
        for feed, rows in records.items()
    )
    return (
        union_all(last_deliveries)
        .groupBy("feed", "delivery_id")
        .agg(F.count("*").alias("n_current"))
    )


def _with_natural_keys(
    tables: Snapshot, rows: DataFrame, foreign_keys: Mapping[str, str], parent: Table
) -> DataFrame:
    """Add the natural keys of the referenced `parent` rows. `foreign_keys` maps output columns to foreign key columns."""
    parent_rows = tables.read(parent)
    for alias, fk_column in foreign_keys.items():
        rows = lookup(
            rows,
            parent_rows.selectExpr(
                f"{parent.surrogate} AS key", f"{parent.key[0]} AS {alias}"
            ),
            key=fk_column,
        )
    return rows
