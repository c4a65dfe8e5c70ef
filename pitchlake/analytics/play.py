"""Ball progression analytics: pitch zones, possession sequences and pass networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.analytics.current import get_current_events, with_qualifiers
from pitchlake.functions.conversions import as_number
from pitchlake.functions.football import (
    GOAL,
    ON_BALL_TYPES,
    PASS,
    SHOT_TYPES,
    N_ZONES_Y,
    count_actions,
    is_completed_pass,
    is_on_pitch,
    is_type,
    pitch_zone,
)
from pitchlake.functions.times import seconds_between
from pitchlake.operators.joins import attach
from pitchlake.operators.propagation import propagate
from pitchlake.operators.rows import filter_not_null
from pitchlake.operators.timeline import Timeline, has_skewed_group, previous_row, total
from pitchlake.session import materialize

# Session timeout: a longer gap between two actions ends the possession.
MAX_PAUSE_SECONDS = 20

# PageRank damping factor: the share of rank that follows passes. The rest is distributed evenly across the team.
DAMPING = 0.85

_PERIOD_KEY = ["g_uid", "period_id"]
_EVENT_ORDER_COLUMNS = ["event_time", "e_uid"]


def _get_passes_and_shots(landed_events: DataFrame) -> DataFrame:
    x, y = F.col("x"), F.col("y")
    actions = get_current_events(landed_events).where(
        is_type(PASS, *SHOT_TYPES) & is_on_pitch(x, y)
    )
    return actions.withColumn("start_zone", pitch_zone(x, y))


def _build_play_timeline(
    events: DataFrame, landed_events: DataFrame, *columns: str
) -> Timeline:
    timed_events = filter_not_null(events, *_PERIOD_KEY, *_EVENT_ORDER_COLUMNS).select(
        *_PERIOD_KEY, *_EVENT_ORDER_COLUMNS, *columns
    )
    return Timeline.of(
        timed_events,
        _PERIOD_KEY,
        _EVENT_ORDER_COLUMNS,
        has_skewed_group(filter_not_null(landed_events, *_PERIOD_KEY), _PERIOD_KEY),
    )


def compute_zone_activity(landed_events: DataFrame) -> DataFrame:
    """Count passes and shots per team and pitch zone, with each zone's share of the team total."""
    zone_counts = (
        filter_not_null(_get_passes_and_shots(landed_events), "team_id")
        .groupBy("team_id", "start_zone.zone_x", "start_zone.zone_y")
        .agg(*count_actions("passes", "completed_passes", "shots", "goals"))
    )
    # Window partitions are small: after aggregation, a team has at most one row per zone.
    n_actions = F.col("passes") + F.col("shots")
    return zone_counts.withColumn(
        "team_share", n_actions / F.sum(n_actions).over(Window.partitionBy("team_id"))
    )


def compute_expected_threat(landed_events: DataFrame, horizon: int = 10) -> DataFrame:
    """Compute expected threat (xT): the probability that possession in a zone yields a goal within `horizon` actions."""
    end_x = as_number(F.col("end_x.q_value"))
    end_y = as_number(F.col("end_y.q_value"))
    end_zone = F.when(
        is_completed_pass() & is_on_pitch(end_x, end_y), pitch_zone(end_x, end_y)
    )
    transitions = materialize(
        with_qualifiers(
            _get_passes_and_shots(landed_events), landed_events, "end_x", "end_y"
        )
        .withColumn("end_zone", end_zone)
        .groupBy(
            F.expr(f"start_zone.zone_x * {N_ZONES_Y} + start_zone.zone_y AS node"),
            F.expr(f"end_zone.zone_x * {N_ZONES_Y} + end_zone.zone_y AS source"),
        )
        .agg(F.count("*").alias("n"), F.count_if(is_type(GOAL)).alias("n_goals"))
        .withColumn("graph", F.lit("pitch"))
    )
    zones = transitions.groupBy("graph", "node").agg(
        F.sum("n").alias("n_actions"),
        F.expr("sum(IF(source IS NULL, 0, n)) AS n_moves"),
        F.sum("n_goals").alias("n_goals"),
    )
    # Threat propagates from a move's end zone back to its start zone. Zones with no actions contribute none.
    moves = transitions.join(
        zones.selectExpr("node AS source"), "source", "left_semi"
    ).drop("n_goals")
    threat = propagate(
        zones.selectExpr(
            "graph",
            "node",
            "0D AS start",
            "n_goals / n_actions AS base",
            "0D AS spread",
        ),
        moves.join(zones, ["graph", "node"]).selectExpr(
            "graph", "node", "source", "n / n_actions AS weight"
        ),
        horizon,
    )
    return zones.join(threat, ["graph", "node"]).selectExpr(
        f"int(node div {N_ZONES_Y}) AS zone_x",
        f"node % {N_ZONES_Y} AS zone_y",
        *("n_actions", "n_moves", "n_goals", "value AS threat"),
    )


def sessionize_possessions(landed_events: DataFrame) -> DataFrame:
    """Group on-ball events into possessions. A turnover, a shot or a long gap ends a possession."""
    actions = filter_not_null(get_current_events(landed_events), "team_id").where(
        is_type(*ON_BALL_TYPES)
    )
    is_same_possession = (
        (F.col("before.team_id") == F.col("team_id"))
        & ~F.col("before.type_id").isin(*SHOT_TYPES)
        & F.expr(
            f"event_time - before.event_time <= INTERVAL {MAX_PAUSE_SECONDS} SECONDS"
        )
    )
    start_flag = F.when(is_same_possession, 0).otherwise(1)
    action = F.struct(*_EVENT_ORDER_COLUMNS, "x", "type_id")
    return (
        _build_play_timeline(actions, landed_events, "team_id", "type_id", "x")
        .look_back(before=previous_row("team_id", "type_id", "event_time"))
        .look_back(n_started=total(start_flag))
        .rows.groupBy(
            *_PERIOD_KEY,
            (F.col("n_started") + start_flag).cast("int").alias("sequence_no"),
            "team_id",
        )
        .agg(
            F.min(action).alias("first"),
            F.max(action).alias("last"),
            F.count("*").alias("n_events"),
            F.count_if(is_type(PASS)).alias("n_passes"),
        )
        .select(
            *(*_PERIOD_KEY, "sequence_no", "team_id"),
            F.col("first.e_uid").alias("first_e_uid"),
            F.col("first.event_time").alias("started_at"),
            seconds_between("first.event_time", "last.event_time").alias(
                "duration_seconds"
            ),
            *("n_events", "n_passes"),
            F.col("first.x").alias("start_x"),
            F.col("last.x").alias("end_x"),
            F.col("last.type_id").isin(*SHOT_TYPES).alias("ends_in_shot"),
        )
    )


def build_pass_network(landed_events: DataFrame) -> DataFrame:
    """Count passes per passer and receiver. The feed has no receiver, so it is inferred as the teammate who acts next."""
    passer = F.when(is_completed_pass(), F.col("player_id")).alias("passer")
    return (
        _build_play_timeline(
            get_current_events(landed_events),
            landed_events,
            "team_id",
            "player_id",
            "type_id",
            "outcome",
        )
        .look_back(before=previous_row("team_id", passer))
        .rows.where("before.team_id = team_id AND before.passer != player_id")
        .groupBy("team_id", "before.passer", F.col("player_id").alias("receiver"))
        .agg(
            F.count("*").alias("n_passes"),
            F.count_distinct("g_uid").alias("n_matches"),
            F.count_if(is_type(*SHOT_TYPES)).alias("n_to_shot"),
        )
    )


def compute_player_centrality(network: DataFrame, n_iterations: int = 20) -> DataFrame:
    """Compute pass-weighted PageRank per team from the output of `build_pass_network`. Each team's scores sum to 1."""
    pass_counts = materialize(
        network.selectExpr(
            "team_id AS graph", "passer AS source", "receiver AS node", "n_passes"
        )
    )
    players = (
        pass_counts.selectExpr(
            "graph", "stack(2, source, n_passes, node, 0L) AS (node, n_made)"
        )
        .groupBy("graph", "node")
        .agg(F.sum("n_made").alias("n_made"))
    )
    team_sizes = players.groupBy("graph").agg(F.count("*").alias("n_players"))
    nodes = attach(players, team_sizes, ["graph"]).selectExpr(
        *("graph", "node", "1 / n_players AS start"),
        f"(1 - {DAMPING}D) / n_players AS base",
        f"IF(n_made = 0, {DAMPING}D / n_players, 0D) AS spread",
    )
    edges = attach(
        pass_counts, players.withColumnRenamed("node", "source"), ["graph", "source"]
    ).selectExpr("graph", "source", "node", f"{DAMPING}D * n_passes / n_made AS weight")
    return propagate(nodes, edges, n_iterations).selectExpr(
        "graph AS team_id", "node AS player_id", "value AS score"
    )
