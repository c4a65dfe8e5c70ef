"""Merge the dimension tables: countries, competitions, teams, players, memberships and matches.

Each step builds the updates per key and delivery, then passes them to the shared upsert. Rows are never deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.football import is_on_loan
from pitchlake.functions.times import utc_literal
from pitchlake.model.load import LoadContext, to_model
from pitchlake.operators.joins import attach, lookup
from pitchlake.operators.rows import (
    get_versions_per_delivery,
    union_all,
    filter_not_null,
)
from pitchlake.operators.timeline import has_skewed_group
from pitchlake.operators.upsert import upsert
from pitchlake.schemas.landing import LANDED_MATCHES, LANDED_PLAYERS, LANDED_TEAMS
from pitchlake.schemas.model import (
    COMPETITION,
    COUNTRY,
    MATCH,
    PLAYER,
    PLAYER_TEAM,
    SOURCE_TEAM_UID_FIELDS,
    HISTORY_TABLES,
    TEAM,
    UPLOAD,
)
from pitchlake.schemas.table import Table, names
from pitchlake.session import run_in_parallel, materialize
from pitchlake.sources.warehouse import Snapshot

# Mappings from landing columns to model columns. The *_LINKS columns are stored as surrogate keys.
COMPETITION_KEY = {"competition_code": "code", "season_id": "season"}
COMPETITION_COLUMNS = {
    "competition_id": "number",
    "competition_name": "name",
    "season_name": "season_name",
}

TEAM_DETAILS = {
    "official_club_name": "official_name",
    "short_club_name": "short_name",
    "symid": "symid",
    "region_name": "region",
    "team_founded": "founded_year",
}
TEAM_LINKS = {"country": "country_id"}

PLAYER_COLUMNS = {
    "first_name": "first_name",
    "middle_name": "middle_name",
    "last_name": "last_name",
    "known_name": "known_name",
    "birth_date": "birth_date",
    "birth_place": "birth_city",
    "deceased": "deceased",
}
PLAYER_LINKS = {
    "first_nationality": "first_natlty_country_id",
    "player_country": "country_id",
}

MEMBERSHIP_COLUMNS = {
    "on_loan": "on_loan",
    "join_date": "join_date",
    "jersey_num": "jersey_num",
    "real_position": "position",
    "real_position_side": "position_side",
    "weight": "weight",
    "height": "height",
    "preferred_foot": "preferred_foot",
    "season_name": "season_name",
}

MATCH_COLUMNS = {
    "match_day": "day",
    "match_type": "type",
    "match_period": "period",
    "match_date": "date",
    "match_tz": "timezone",
    "venue": "venue",
    "city": "city",
    "round_type": "round_type",
    "leg": "leg",
    "additional_info": "additional_info",
    "timing_detail_type": "timing_detail_type",
    "timestamp_accuracy_type": "timestamp_accuracy_type",
    "timing_type": "timing_type",
}
MATCH_LINKS = {
    "home": "home_team_id",
    "away": "away_team_id",
    "match_winner": "winner_team_id",
}
MATCH_SOURCE_TEAM_COLUMNS = dict(
    zip(MATCH_LINKS, names(SOURCE_TEAM_UID_FIELDS), strict=True)
)

_LINEAGE_COLUMNS = ("delivery_id", "row_no", "audit_id")


def read_dimension(
    tables: Snapshot, table: Table, near: DataFrame | None = None
) -> DataFrame:
    """Read a dimension with its lineage as of the latest delivery. The table itself stores it as of the last change."""
    rows = tables.read(table, near)
    history_table = HISTORY_TABLES[table]
    if tables.is_blank(history_table):
        return rows
    tracked_columns = [name for name in history_table.columns if name not in table.key]
    history = tables.read(history_table, near).select(
        *table.key, F.struct(*tracked_columns).alias("seen")
    )
    latest_lineage = {
        name: F.expr(
            f"IF(seen.n_updates = coalesce(n_updates, 0), seen.{name}, {name})"
        )
        for name in tracked_columns
    }
    return attach(rows, history, table.key).withColumns(latest_lineage).drop("seen")


def merge_countries(load: LoadContext) -> None:
    """Upsert a country for every name in the three country columns. Only a team's country can supply a code."""
    countries = load.landed[LANDED_PLAYERS].selectExpr(
        *_LINEAGE_COLUMNS,
        "stack(3, country, country_iso, player_country, NULL, first_nationality, NULL) AS (name, code)",
    )
    updates = (
        filter_not_null(countries, "name")
        .groupBy("name", "delivery_id", "audit_id")
        .agg(F.max("code").alias("code"), F.max("row_no").alias("row_no"))
        .withColumn("has_details", F.isnotnull("code"))
    )
    _upsert_dimension(load, COUNTRY, updates, [], details=["code"])


def merge_competitions(load: LoadContext) -> None:
    updates = get_versions_per_delivery(
        load.landed[LANDED_MATCHES], list(COMPETITION_KEY)
    )
    updates = updates.selectExpr(
        *_LINEAGE_COLUMNS, *to_model(COMPETITION_KEY | COMPETITION_COLUMNS)
    )
    _upsert_dimension(load, COMPETITION, updates, list(COMPETITION_COLUMNS.values()))


def merge_teams(load: LoadContext) -> None:
    """Upsert teams. The results feed sets only the name; the squads feed also sets the detail columns."""
    base_columns = (*_LINEAGE_COLUMNS, "t_id AS src_team_uid", "team_name AS name")
    updates = [TEAM.empty(load.tables.spark)]
    if LANDED_TEAMS in load.landed:
        updates.append(
            get_versions_per_delivery(load.landed[LANDED_TEAMS], ["t_id"]).selectExpr(
                *base_columns, "false AS has_details"
            )
        )
    if LANDED_PLAYERS in load.landed:
        squad_teams = get_versions_per_delivery(
            load.landed[LANDED_PLAYERS], ["t_id"]
        ).selectExpr(
            *base_columns, "true AS has_details", *to_model(TEAM_DETAILS), *TEAM_LINKS
        )
        updates.append(_with_country_keys(load, squad_teams, TEAM_LINKS))
    _upsert_dimension(
        load,
        TEAM,
        union_all(updates),
        ["name"],
        details=list((TEAM_DETAILS | TEAM_LINKS).values()),
    )


def merge_players(load: LoadContext) -> None:
    updates = get_versions_per_delivery(load.landed[LANDED_PLAYERS], ["p_id"])
    updates = updates.selectExpr(
        *_LINEAGE_COLUMNS,
        "p_id AS src_player_uid",
        *to_model(PLAYER_COLUMNS),
        *PLAYER_LINKS,
    )
    _upsert_dimension(
        load,
        PLAYER,
        _with_country_keys(load, updates, PLAYER_LINKS),
        list((PLAYER_COLUMNS | PLAYER_LINKS).values()),
    )


def merge_memberships(load: LoadContext) -> None:
    """Upsert player-team memberships. A transfer inserts a new membership and keeps the old one."""
    updates = (
        get_versions_per_delivery(
            load.landed[LANDED_PLAYERS], ["p_id", "t_id", "season_id"]
        )
        .withColumn("on_loan", is_on_loan())
        .selectExpr(
            *_LINEAGE_COLUMNS,
            "p_id",
            "t_id",
            "season_id AS src_season_id",
            *to_model(MEMBERSHIP_COLUMNS),
        )
    )
    for table, source_column in ((PLAYER, "p_id"), (TEAM, "t_id")):
        dimension = load.tables.read(
            table,
            near=load.landed[LANDED_PLAYERS].select(
                F.col(source_column).alias(*table.key)
            ),
        )
        updates = lookup(
            updates,
            dimension.select(F.col(*table.key).alias("uid"), table.surrogate),
            uid=source_column,
        )
    _upsert_dimension(load, PLAYER_TEAM, updates, list(MEMBERSHIP_COLUMNS.values()))


def merge_matches(load: LoadContext) -> None:
    """Upsert matches, linking the teams from the same or a lower delivery id, regardless of load order.

    A team that first appears in a higher delivery id is linked when the match is resent.
    """
    teams = read_dimension(load.tables, TEAM).select(
        "src_team_uid", "team_id", F.col("first_delivery").alias("debut")
    )
    _link_late_arriving_teams(load, teams)
    if LANDED_MATCHES not in load.landed:
        return
    updates = get_versions_per_delivery(
        load.landed[LANDED_MATCHES], ["g_id"]
    ).selectExpr(
        *_LINEAGE_COLUMNS,
        "g_id AS src_match_uid",
        *to_model(MATCH_COLUMNS | MATCH_SOURCE_TEAM_COLUMNS),
        *COMPETITION_KEY,
    )
    for role, fk_column in MATCH_LINKS.items():
        updates = lookup(
            updates, teams, src_team_uid=MATCH_SOURCE_TEAM_COLUMNS[role]
        ).selectExpr(
            "* EXCEPT (team_id, debut)",
            f"IF(debut > delivery_id, NULL, team_id) AS {fk_column}",
        )
    competitions = load.tables.read(COMPETITION).select(
        "code", "season", "competition_id"
    )
    updates = lookup(updates, competitions, code="competition_code", season="season_id")
    _upsert_dimension(
        load,
        MATCH,
        updates,
        [*(MATCH_COLUMNS | MATCH_LINKS).values(), "competition_id"],
        notes=names(SOURCE_TEAM_UID_FIELDS),
    )


def _link_late_arriving_teams(load: LoadContext, teams: DataFrame) -> None:
    """Backfill null team keys of stored matches whose team arrives in a lower delivery id. In-order loads skip this."""
    tables = load.tables
    team_sources = [
        load.landed[table].select(*_LINEAGE_COLUMNS)
        for table in (LANDED_TEAMS, LANDED_PLAYERS)
        if table in load.landed
    ]
    if tables.is_blank(MATCH) or not team_sources:
        return
    max_delivery_id = tables.highest_key(UPLOAD, among=[MATCH, HISTORY_TABLES[MATCH]])
    late_audit_id = (
        union_all(team_sources)
        .where(F.col("delivery_id") <= max_delivery_id)
        .agg(F.min("audit_id"))
        .first()[0]
    )
    if late_audit_id is None:
        return
    has_unresolved_team = " OR ".join(
        f"{fk_column} IS NULL AND {MATCH_SOURCE_TEAM_COLUMNS[role]} IS NOT NULL"
        for role, fk_column in MATCH_LINKS.items()
    )
    matches = (
        read_dimension(tables, MATCH)
        .where(has_unresolved_team)
        .withColumn("is_linked", F.lit(False))
    )
    for role, fk_column in MATCH_LINKS.items():
        can_backfill = f"{fk_column} IS NULL AND debut <= last_delivery"
        backfill_columns = {
            fk_column: F.expr(f"IF({can_backfill}, team_id, {fk_column})"),
            "is_linked": F.expr(f"is_linked OR {can_backfill}"),
        }
        matches = (
            lookup(matches, teams, src_team_uid=MATCH_SOURCE_TEAM_COLUMNS[role])
            .withColumns(backfill_columns)
            .drop("team_id", "debut")
        )
    audit_columns = {
        "update_tms": utc_literal(load.now),
        "update_audit_id": F.lit(late_audit_id),
    }
    tables.write(
        MATCH,
        matches.where("is_linked").withColumns(
            audit_columns | {"n_updates": F.col("n_updates") + 1}
        ),
    )


def _with_country_keys(
    load: LoadContext, rows: DataFrame, fk_columns: Mapping[str, str]
) -> DataFrame:
    countries = load.tables.read(COUNTRY)
    for source_column, fk_column in fk_columns.items():
        rows = lookup(
            rows,
            countries.selectExpr("name", f"country_id AS {fk_column}"),
            name=source_column,
        )
    return rows


def _upsert_dimension(
    load: LoadContext,
    table: Table,
    updates: DataFrame,
    value_columns: Sequence[str],
    details: Sequence[str] = (),
    notes: Sequence[str] = (),
) -> None:
    """Write new and changed rows in full. For unchanged rows, write only their lineage to the history table."""
    tables = load.tables
    if tables.is_large(table) or tables.is_large(HISTORY_TABLES[table]):
        # Materialize the updates, since pruning a table to their keys reads them several times.
        updates = materialize(updates, tables.scratch_folder())
    stored = read_dimension(tables, table, near=updates.select(*table.key))
    is_skewed = has_skewed_group(updates, table.key, at_most=2 * load.n_deliveries)
    rows = upsert(
        stored, updates, table.key, value_columns, details, load.now, is_skewed, notes
    )
    if table.surrogate:
        rows = tables.with_new_keys(table, rows)
    if tables.is_blank(table):
        tables.write(table, rows)
        return
    history_struct = F.struct(*HISTORY_TABLES[table].columns)
    routed_rows = rows.select(
        F.when(rows["is_changed"], F.struct("*")),
        F.when(~rows["is_changed"], history_struct),
    )
    rows = materialize(routed_rows.toDF("changed", "seen"), tables.scratch_folder())
    column_by_target = {table: "changed", HISTORY_TABLES[table]: "seen"}
    run_in_parallel(
        tables.spark,
        [
            partial(
                tables.write,
                target,
                filter_not_null(rows, column).select(f"{column}.*"),
            )
            for target, column in column_by_target.items()
        ],
    )
