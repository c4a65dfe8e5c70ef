"""Squads feed: teams and their registered players for one season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchlake.feeds.feed import (
    ROOT_TAG,
    Feed,
    holds,
    explode_with_row_numbers,
    cast_columns,
    undated_root,
)
from pitchlake.functions.arrays import flatten_path
from pitchlake.functions.conversions import null_if
from pitchlake.schemas.landing import LANDED_PLAYERS, TEAM_FIELDS
from pitchlake.schemas.table import names
from pitchlake.sources.xml_layout import Element, identity_mapping

# A team whose Name attribute contains one of these words is a placeholder for a team yet to be determined.
PLACEHOLDER_WORDS = ("winner", "finalist")

# Sentinel value the feed uses for an unknown weight or height.
UNKNOWN_MEASURE = "Unknown"

# Maps source field names to team columns. Each field may be an attribute or a child element.
TEAM_COLUMNS = {
    "uID": "t_id",
    "Name": "team_name",
    "Founded": "team_founded",
    "SYMID": "symid",
    **identity_mapping("official_club_name", "short_club_name"),
    **identity_mapping(
        "country", "country_id", "country_iso", "region_id", "region_name"
    ),
}

# Maps the Type attribute of each Stat element to a player column.
STAT_COLUMNS = {
    **identity_mapping(
        "first_name",
        "middle_name",
        "last_name",
        "known_name",
        "birth_date",
        "birth_place",
    ),
    **identity_mapping("first_nationality", "deceased"),
    "country": "player_country",
    **identity_mapping(
        "join_date", "jersey_num", "real_position", "real_position_side"
    ),
    **identity_mapping("weight", "height", "preferred_foot", "on_loan_from"),
}

# XML layout: the elements and the mapping from their attributes to landing columns.
_PLAYER = Element(
    "Player",
    "players",
    {"uID": "p_id", "loan": "loan_ind"},
    (Element("Stat", "stats", {"Type": "type"}, has_text=True),),
)
_TEAM = Element(
    "Team",
    "teams",
    TEAM_COLUMNS,
    (
        _PLAYER,
        *(
            Element(tag, f"{name}_children", has_text=True, childless=True)
            for tag, name in TEAM_COLUMNS.items()
        ),
    ),
    any_depth=True,
)
_SECTION = Element(
    "SoccerDocument",
    "sections",
    {
        "Type": "doc_type",
        **identity_mapping(
            "competition_code",
            "competition_id",
            "competition_name",
            "season_id",
            "season_name",
        ),
    },
    (_TEAM,),
)
LAYOUT = Element(ROOT_TAG, "document", {"timestamp": "file_timestamp"}, (_SECTION,))

_IS_PLACEHOLDER = (
    "("
    + " OR ".join(f"contains(team.team_name, '{word}')" for word in PLACEHOLDER_WORDS)
    + ") IS TRUE"
)


def _team_value_sql(column: str) -> str:
    """Build SQL for a `team` field: the last non-null child element text, falling back to the attribute."""
    return f"coalesce(try_element_at(array_compact(team.{column}_children.text), -1), team.{column})"


def _flatten(documents: DataFrame) -> DataFrame:
    """Return one row per player per file. All windows share one shuffle, and no window spans multiple files."""
    # Sort teams without players last so they do not affect player row numbers or forward-filled values.
    sort_keys = F.desc(holds(LANDED_PLAYERS)), "team_no", "player_no"

    def file_window(*partition_cols: str) -> WindowSpec:
        return Window.partitionBy("delivery_id", *partition_cols).orderBy(*sort_keys)

    def forward_fill(name: str) -> Column:
        running_window = file_window("t_id").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.when(F.isnull("t_id"), F.col(name)).otherwise(
            F.last(name, ignorenulls=True).over(running_window)
        )

    deduplicated_df = (
        _explode_players(documents)
        .repartition("delivery_id")
        .withColumn("listing_no", F.row_number().over(file_window("p_id")))
        .where("listing_no = 1")
    )
    window_exprs = {
        "row_no": F.row_number().over(file_window()),
        **{name: forward_fill(name) for name in names(TEAM_FIELDS)},
    }
    return cast_columns(deduplicated_df.withColumns(window_exprs), LANDED_PLAYERS)


def _explode_players(documents: DataFrame) -> DataFrame:
    """Return one row per Player element with its stats, team and the file's first SoccerDocument attributes."""
    sections = F.col("document.sections")
    header = F.get(sections, 0).dropFields("teams").alias("header")
    teams_df = (
        explode_with_row_numbers(
            documents,
            flatten_path(sections, "teams"),
            "document.file_timestamp",
            header,
        )
        .withColumnsRenamed({"row_no": "team_no", "item": "team"})
        .selectExpr(
            "* EXCEPT (header, team)",
            "header.*",
            "team.players",
            *(
                f"IF({_IS_PLACEHOLDER}, NULL, {_team_value_sql(name)}) AS {name}"
                for name in TEAM_COLUMNS.values()
            ),
        )
    )
    return (
        teams_df.selectExpr(
            "* EXCEPT (players)", "posexplode_outer(players) AS (player_no, player)"
        )
        .selectExpr(
            "*",
            "reverse(player.stats.type) AS stat_types",
            "reverse(player.stats.text) AS stat_texts",
        )
        .selectExpr(
            "* EXCEPT (player, stat_types, stat_texts)",
            f"player IS NOT NULL AS {holds(LANDED_PLAYERS)}",
            "player.p_id",
            "player.loan_ind",
            *(
                f"get(stat_texts, int(array_position(stat_types, '{stat_type}')) - 1) AS {name}"
                for stat_type, name in STAT_COLUMNS.items()
            ),
        )
        .withColumns(
            {name: null_if(name, UNKNOWN_MEASURE) for name in ("weight", "height")}
        )
    )


SQUADS = Feed(
    "squads", "squads-*.xml", LAYOUT, (LANDED_PLAYERS,), _flatten, undated_root
)


def record_counts(files_df: DataFrame) -> DataFrame:
    """Count the distinct players in each well-formed file."""
    player_ids = F.array_compact(
        flatten_path(F.col("document.sections"), "teams", "players")["p_id"]
    )
    return SQUADS.counted(
        files_df,
        ("sections", "teams", "players", "p_id"),
        n_players=F.size(F.array_distinct(player_ids)),
    )


def teams(files_df: DataFrame) -> DataFrame:
    """Return every team in each well-formed file, at any nesting depth.

    Child element and attribute values are coalesced, but placeholders are not masked and nulls are not forward-filled.
    """
    output_columns = (
        "t_id",
        "team_name",
        "team_founded",
        "symid",
        "country",
        "region_name",
    )
    fields = (
        "sections",
        "teams",
        "n_wrappers",
        "players",
        *output_columns,
        *(f"{name}_children" for name in output_columns),
    )
    exploded_teams = F.posexplode(
        flatten_path(F.col("document.sections"), "teams")
    ).alias("pos", "team")
    return (
        SQUADS.documents(files_df, fields=fields)
        .select("delivery_id", exploded_teams)
        .selectExpr(
            "delivery_id",
            "pos + 1 AS team_no",
            "coalesce(int(team.n_wrappers), 0) AS n_wrappers",
            *(f"{_team_value_sql(name)} AS {name}" for name in output_columns),
            f"{_IS_PLACEHOLDER} AS is_placeholder",
            "bigint(coalesce(array_size(team.players), 0)) AS n_players",
        )
        .withColumnRenamed("team_founded", "founded")
    )
