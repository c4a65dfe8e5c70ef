"""Football analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.analytics import competitions, events, models, play, squads
from pitchlake.feeds.results import parse_scoresheets
from pitchlake.model.codes import from_code_list
from pitchlake.plans import export
from pitchlake.queries.workspace import create_scratch_warehouse
from pitchlake.schemas.inputs import FEED_CODES, FEED_FILES
from pitchlake.schemas.landing import (
    LANDED_EVENTS,
    LANDED_MATCHES,
    LANDED_PLAYERS,
    LANDED_TEAMS,
)
from pitchlake.schemas.model import EVENT_DETAILS
from pitchlake.sources.dataset import read_landing_tables, read_table, read_tables


def team_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and qualifiers by team and type, deduplicating resent records."""
    landed_events, landed_teams, codes = read_tables(
        spark, data_dir, LANDED_EVENTS, LANDED_TEAMS, FEED_CODES
    )
    return events.count_event_types(landed_events, landed_teams, from_code_list(codes))


def publish_event_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a denormalized table with one row per event, partitioned by season, and read it back."""
    warehouse = create_scratch_warehouse(spark)
    codes = from_code_list(read_table(spark, data_dir, FEED_CODES))
    export.publish_event_details(warehouse, read_landing_tables(spark, data_dir), codes)
    return warehouse.snapshot().read(EVENT_DETAILS)


def pivot_pass_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pass with its length, end position, zone and flags pivoted into typed columns."""
    return events.build_pass_details(read_table(spark, data_dir, LANDED_EVENTS))


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passes, shots, goals, tackles and cards by player and season."""
    return events.aggregate_player_seasons(
        *read_tables(spark, data_dir, LANDED_EVENTS, LANDED_PLAYERS)
    )


def minutes_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes played by each player in each match."""
    return events.compute_minutes_played(read_table(spark, data_dir, LANDED_EVENTS))


def player_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a player's personal details with its validity period (SCD Type 2)."""
    return squads.build_player_history(read_table(spark, data_dir, LANDED_PLAYERS))


def player_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect player transfers between teams and flag loans."""
    return squads.detect_transfers(read_table(spark, data_dir, LANDED_PLAYERS))


def squad_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's squad per season: size, loans, foreign players, height and age."""
    return squads.build_squad_profiles(read_table(spark, data_dir, LANDED_PLAYERS))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the league table for each competition and season."""
    return competitions.compute_standings(read_table(spark, data_dir, LANDED_MATCHES))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's last five results, unbeaten streak and rest days as of each finished match."""
    return competitions.compute_team_form(read_table(spark, data_dir, LANDED_MATCHES))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record of each pair of teams across all finished matches."""
    return competitions.head_to_head(read_table(spark, data_dir, LANDED_MATCHES))


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten scorers per competition and season, including ties, directly from the raw result files."""
    return competitions.rank_top_scorers(
        parse_scoresheets(read_table(spark, data_dir, FEED_FILES))
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted Colley rating per season, across competitions."""
    return competitions.compute_colley_ratings(
        read_table(spark, data_dir, LANDED_MATCHES)
    )


def pitch_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's passes and shots by zone on a 10x5 pitch grid."""
    return play.compute_zone_activity(read_table(spark, data_dir, LANDED_EVENTS))


def zone_threat_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's expected threat (xT): the probability of a goal within ten actions."""
    return play.compute_expected_threat(read_table(spark, data_dir, LANDED_EVENTS))


def possession_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each match into possession sequences, with their length, field progression and outcome."""
    return play.sessionize_possessions(read_table(spark, data_dir, LANDED_EVENTS))


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passes from each player to each teammate, and how many were followed by a shot."""
    return play.build_pass_network(read_table(spark, data_dir, LANDED_EVENTS))


def pass_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's centrality in the team's pass network."""
    return play.compute_player_centrality(pass_network(spark, data_dir))


def shot_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each shot's goal probability (xG) with a model trained on shots before July 2023."""
    return models.predict_expected_goals(read_table(spark, data_dir, LANDED_EVENTS))


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home, draw and away probabilities per finished match with a model trained on data before July 2023."""
    return models.predict_match_outcomes(read_table(spark, data_dir, LANDED_MATCHES))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players with at least ten events into five playing styles."""
    return models.cluster_playing_styles(read_table(spark, data_dir, LANDED_EVENTS))
