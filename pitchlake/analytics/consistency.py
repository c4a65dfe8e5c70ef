"""Consistency checks across the three feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.current import get_current_events, get_current_matches
from pitchlake.functions.conversions import as_integer
from pitchlake.functions.football import GOAL, is_type
from pitchlake.functions.names import add_uid_prefix
from pitchlake.operators.joins import lookup
from pitchlake.operators.rows import get_last_rows, filter_not_null
from pitchlake.schemas.model import MATCH_FK, PLAYER_FK, TEAM_FK


def reconcile_scores(landed_events: DataFrame, landed_matches: DataFrame) -> DataFrame:
    """Compare each match's goal events with its reported score and with the winner in the results feed."""
    scores = get_last_rows(landed_events, ["g_uid"]).select(
        "g_uid",
        "home_team_id",
        "away_team_id",
        as_integer(F.col("home_score")).alias("stated_home"),
        as_integer(F.col("away_score")).alias("stated_away"),
    )
    goal_counts = (
        get_current_events(landed_events)
        .where(is_type(GOAL))
        .groupBy("g_uid", "team_id")
        .count()
    )
    for side in ("home", "away"):
        side_goals = goal_counts.withColumnRenamed("count", f"counted_{side}")
        scores = lookup(
            scores, side_goals, g_uid="g_uid", team_id=f"{side}_team_id"
        ).fillna(0, f"counted_{side}")

    results = get_current_matches(landed_matches).select(
        "g_id", "match_period", "match_winner"
    )
    goal_diff = F.col("counted_home") - F.col("counted_away")
    home_id = add_uid_prefix(TEAM_FK, "home_team_id")
    away_id = add_uid_prefix(TEAM_FK, "away_team_id")
    winner = F.when(goal_diff > 0, home_id).when(goal_diff < 0, away_id)
    return lookup(scores, results, g_id=add_uid_prefix(MATCH_FK)).select(
        *scores.columns,
        F.when(
            F.isnotnull("stated_home") & F.isnotnull("stated_away"),
            F.expr("stated_home = counted_home AND stated_away = counted_away"),
        ).alias("score_agrees"),
        F.when(
            F.col("match_period") == "FullTime",
            winner.eqNullSafe(F.col("match_winner")),
        ).alias("winner_agrees"),
    )


def check_match_coverage(
    landed_events: DataFrame, landed_matches: DataFrame
) -> DataFrame:
    """Flag matches without events, events without a match, and gaps in a match's event sequence numbers."""
    sequence_no = as_integer(F.col("event_id"))
    event_counts = (
        filter_not_null(get_current_events(landed_events), "g_uid")
        .select(
            add_uid_prefix(MATCH_FK).alias("g_id"),
            F.when(sequence_no > 0, sequence_no).alias("number"),
        )
        .groupBy("g_id")
        .agg(
            F.count("*").alias("n_events"),
            (F.max("number") - F.count_distinct("number")).alias("n_missing"),
        )
    )
    matches = get_current_matches(landed_matches).selectExpr(
        "g_id", "match_period", "true AS is_known"
    )
    coverage = (
        F.when(F.isnull("is_known"), "no_match")
        .when(F.col("n_events") == 0, "no_events")
        .when(F.col("n_missing") > 0, "gaps")
        .otherwise("complete")
    )
    return (
        matches.join(event_counts, "g_id", "full")
        .fillna(0, ["n_events", "n_missing"])
        .select(
            "g_id", "match_period", "n_events", "n_missing", coverage.alias("coverage")
        )
    )


def unregistered_players(
    landed_events: DataFrame, landed_players: DataFrame
) -> DataFrame:
    """Return players who have events for a team in a season but were never listed in its squad for that season."""
    squad_keys = ["p_id", "t_id", "season_id"]
    appearances = get_current_events(landed_events).select(
        add_uid_prefix(PLAYER_FK).alias("p_id"),
        add_uid_prefix(TEAM_FK).alias("t_id"),
        as_integer(F.col("season_id")).alias("season_id"),
        "g_uid",
    )
    unregistered = (
        filter_not_null(appearances, *squad_keys)
        .groupBy(*squad_keys)
        .agg(
            F.count("*").alias("n_events"), F.count_distinct("g_uid").alias("n_matches")
        )
        .join(landed_players.select(*squad_keys).distinct(), squad_keys, "left_anti")
    )
    known_players = landed_players.selectExpr(
        "p_id", "'no_squad' AS if_known"
    ).distinct()
    squad_players = filter_not_null(landed_players, "t_id").selectExpr(
        "p_id", "season_id", "'other_team' AS if_signed"
    )
    with_reasons = lookup(
        lookup(unregistered, known_players, p_id="p_id"),
        squad_players.distinct(),
        p_id="p_id",
        season_id="season_id",
    )
    return with_reasons.selectExpr(
        *squad_keys,
        "coalesce(if_signed, if_known, 'unknown_player') AS reason",
        "n_events",
        "n_matches",
    )
