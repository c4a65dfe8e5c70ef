"""Enriched views of current events, and event aggregates per team and player."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.current import (
    get_current_events,
    get_current_matches,
    get_current_players,
    get_current_team_names,
    with_qualifier_counts,
    with_qualifiers,
)
from pitchlake.functions.conversions import as_number
from pitchlake.functions.football import (
    CARD,
    PASS,
    PLAYER_OFF,
    PLAYER_ON,
    count_actions,
    is_type,
)
from pitchlake.functions.names import add_uid_prefix
from pitchlake.model.codes import EVENT_TYPE, with_code
from pitchlake.operators.joins import attach, lookup
from pitchlake.operators.rows import filter_not_null
from pitchlake.schemas.landing import (
    LANDED_EVENTS,
    LANDED_MATCHES,
    LANDED_PLAYERS,
    LANDED_TEAMS,
    LandedFrames,
)
from pitchlake.schemas.model import MATCH_FK, PLAYER_FK, TEAM_FK
from pitchlake.session import materialize

STARTING_PLAYERS = 11


def count_event_types(
    landed_events: DataFrame, landed_teams: DataFrame, codes: DataFrame
) -> DataFrame:
    """Count events and qualifiers per team and event type. Labels are joined after aggregation."""
    counts_by_type_id = (
        with_qualifier_counts(get_current_events(landed_events), landed_events)
        .groupBy(add_uid_prefix(TEAM_FK).alias("t_id"), "type_id")
        .agg(
            F.count("*").alias("n_events"), F.sum("n_qualifiers").alias("n_qualifiers")
        )
    )
    # Re-aggregate, since several type ids can share a label or have none.
    counts_by_label = (
        with_code(
            counts_by_type_id, codes, EVENT_TYPE, "type_id", "value AS event_type"
        )
        .groupBy("t_id", "event_type")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum("n_qualifiers").alias("n_qualifiers"),
        )
    )
    with_team_names = lookup(
        counts_by_label, get_current_team_names(landed_teams), t_id="t_id"
    )
    return with_team_names.select(
        "t_id", "event_type", "team_name", "n_events", "n_qualifiers"
    )


def build_event_details(landed: LandedFrames, codes: DataFrame) -> DataFrame:
    """Return one denormalized row per event with its type, team, player and match. Unmatched lookups yield nulls."""
    player_name_expr = "coalesce(known_name, first_name || ' ' || last_name, first_name, last_name) AS player_name"
    players = get_current_players(landed[LANDED_PLAYERS]).selectExpr(
        "p_id", player_name_expr
    )
    match_cols = ("match_date", "competition_code", "season_id")
    matches = get_current_matches(landed[LANDED_MATCHES]).select(
        "g_id", *match_cols, "home", "away"
    )

    event_cols = ("period_id", "event_min", "event_sec", "x", "y", "outcome")
    events = with_qualifier_counts(
        get_current_events(landed[LANDED_EVENTS]), landed[LANDED_EVENTS]
    ).select(
        "e_uid",
        add_uid_prefix(MATCH_FK).alias("g_id"),
        add_uid_prefix(TEAM_FK).alias("t_id"),
        add_uid_prefix(PLAYER_FK).alias("p_id"),
        *event_cols,
        "type_id",
        "n_qualifiers",
    )
    events = with_code(events, codes, EVENT_TYPE, "type_id", "value AS event_type")
    events = lookup(events, get_current_team_names(landed[LANDED_TEAMS]), t_id="t_id")
    events = lookup(events, players, p_id="p_id")
    return lookup(events, matches, g_id="g_id").selectExpr(
        *(
            "e_uid",
            "g_id",
            "t_id",
            "p_id",
            *event_cols,
            "event_type",
            "team_name",
            "player_name",
            *match_cols,
        ),
        "CASE t_id WHEN home THEN 'home' WHEN away THEN 'away' END AS side",
        "CASE t_id WHEN home THEN away WHEN away THEN home END AS opponent",
        "n_qualifiers",
    )


def build_pass_details(landed_events: DataFrame) -> DataFrame:
    """Return one row per pass, with its qualifiers pivoted into typed columns."""
    numeric_qualifiers = {
        "length": "pass_length",
        "end_x": "end_x",
        "end_y": "end_y",
        "angle": "angle",
    }
    flags = ("header", "long_ball", "cross")
    passes = get_current_events(landed_events).where(is_type(PASS))
    return with_qualifiers(
        passes, landed_events, *numeric_qualifiers, "zone", *flags
    ).select(
        *("e_uid", "g_uid", "team_id", "player_id", "x", "y"),
        F.col("outcome").eqNullSafe(1).alias("is_completed"),
        *(
            as_number(F.col(qualifier)["q_value"]).alias(name)
            for qualifier, name in numeric_qualifiers.items()
        ),
        F.col("zone.q_value").alias("pitch_zone"),
        *(F.isnotnull(flag).alias(f"is_{flag}") for flag in flags),
    )


def aggregate_player_seasons(
    landed_events: DataFrame, landed_players: DataFrame
) -> DataFrame:
    """Return each player's season totals across all teams, including players not listed in any squad."""
    actions = ("passes", "completed_passes", "shots", "goals", "tackles", "cards")
    totals = (
        filter_not_null(get_current_events(landed_events), "player_id")
        .groupBy(add_uid_prefix(PLAYER_FK).alias("p_id"), "season_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("g_uid").alias("n_matches"),
            *count_actions(*actions),
        )
    )
    return lookup(
        totals,
        get_current_players(landed_players).select("p_id", "last_name"),
        p_id="p_id",
    ).select(
        *("p_id", "season_id", "last_name", "n_events", "n_matches", *actions),
        F.try_divide("completed_passes", "passes").alias("pass_rate"),
    )


def compute_minutes_played(landed_events: DataFrame) -> DataFrame:
    """Compute minutes played per player and match from line-ups, substitutions and red cards."""
    events = filter_not_null(get_current_events(landed_events), "g_uid", "team_id")
    events = with_qualifiers(events, landed_events, "lineup", "card_colour")

    # Position 0 holds the event's own player. For line-up events, the starters follow it.
    starters = F.slice(
        F.split(F.replace("lineup.q_value", F.lit(" ")), ","), 1, STARTING_PLAYERS
    )
    player_ids = F.array_prepend(F.coalesce(starters, F.array()), F.col("player_id"))
    is_event_player = F.col("position") == 0
    minute = F.col("event_min")
    is_exit_event = is_type(PLAYER_OFF) | (
        is_type(CARD) & (F.col("card_colour.q_value") == "red")
    )
    players = materialize(
        events.select("*", F.posexplode(player_ids).alias("position", "player"))
        .groupBy("g_uid", "team_id", F.col("player").alias("player_id"))
        .agg(
            F.bool_or(~is_event_player).alias("started"),
            F.min(F.when(is_event_player & is_type(PLAYER_ON), minute)).alias(
                "came_on"
            ),
            F.min(F.when(is_event_player & is_exit_event, minute)).alias("went_off"),
            F.max(minute).alias("last_seen"),
        )
    )
    match_ends = players.groupBy("g_uid").agg(F.max("last_seen").alias("match_end"))
    return (
        attach(
            players.where("player_id != '' AND (started OR came_on IS NOT NULL)"),
            match_ends,
            ["g_uid"],
        )
        .selectExpr(
            *("g_uid", "team_id", "player_id", "started"),
            "IF(started, 0, came_on) AS minute_on",
            "coalesce(went_off, match_end) AS minute_off",
        )
        .withColumn(
            "minutes_on_pitch",
            F.expr("IF(minute_off < minute_on, 0, minute_off - minute_on)"),
        )
    )
