"""Current-state views of the landing tables, deduplicated across redeliveries. All football reports build on these."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.football import QUALIFIER_TYPES
from pitchlake.operators.joins import match_large
from pitchlake.operators.rows import get_last_rows


def get_current_events(landed_events: DataFrame) -> DataFrame:
    """Return the latest row for each event."""
    return get_last_rows(landed_events, ["e_uid"])


def get_current_qualifiers(landed_events: DataFrame, *event_cols: str) -> DataFrame:
    """Return each qualifier's latest row if delivered with its event's latest row, which supplies `event_cols`."""
    events = get_current_events(landed_events).select(
        "e_uid", "delivery_id", *event_cols
    )
    qualifiers = get_last_rows(landed_events, ["q_uid"]).drop(*event_cols)
    return match_large(qualifiers, events, e_uid="e_uid", delivery_id="delivery_id")


def get_current_matches(landed_matches: DataFrame) -> DataFrame:
    """Return the latest row for each match."""
    return get_last_rows(landed_matches, ["g_id"])


def get_current_players(landed_players: DataFrame) -> DataFrame:
    """Return the latest row for each player."""
    return get_last_rows(landed_players, ["p_id"])


def get_current_team_names(landed_teams: DataFrame) -> DataFrame:
    """Return each team's latest name from the results feed."""
    return get_last_rows(landed_teams, ["t_id"]).select("t_id", "team_name")


def with_qualifier_counts(events: DataFrame, landed_events: DataFrame) -> DataFrame:
    """Add `n_qualifiers` to current events."""
    return _with_qualifier_aggregates(
        events, landed_events, F.count("*").alias("n_qualifiers")
    ).fillna(0, "n_qualifiers")


def with_qualifiers(
    events: DataFrame, landed_events: DataFrame, *qualifier_names: str
) -> DataFrame:
    """Add one column per qualifier type to current events.

    Each column is a struct with the `q_value` of the event's last qualifier of that type, or null if it has none.
    """
    is_requested = F.col("qualifier_id").isin(
        [QUALIFIER_TYPES[name] for name in qualifier_names]
    )
    # Other types are still needed to deduplicate by q_uid, but null out their possibly long values before the shuffle.
    pruned_events = landed_events.withColumn(
        "q_value", F.when(is_requested, F.col("q_value"))
    )
    aggregates = [
        F.expr(
            f"max_by(struct(q_value), IF(qualifier_id = '{QUALIFIER_TYPES[name]}', row_no, NULL)) AS `{name}`"
        )
        for name in qualifier_names
    ]
    return _with_qualifier_aggregates(
        events, pruned_events, *aggregates, only=is_requested
    )


def _with_qualifier_aggregates(
    events: DataFrame,
    landed_events: DataFrame,
    *aggregates: Column,
    only: Column | None = None,
) -> DataFrame:
    """Join aggregates over current qualifiers: those whose latest row shares a delivery with the event's latest row."""
    qualifiers = get_last_rows(landed_events, ["q_uid"])
    if only is not None:
        qualifiers = qualifiers.where(only)
    join_keys = ["e_uid", "delivery_id"]
    return events.join(
        qualifiers.groupBy(*join_keys).agg(*aggregates), join_keys, "left"
    )


def get_finished_matches(landed_matches: DataFrame) -> DataFrame:
    """Return current matches that reached full time and have distinct, non-null home and away teams."""
    return get_current_matches(landed_matches).where(
        "match_period = 'FullTime' AND home != away"
    )


def unpivot_team_results(matches: DataFrame) -> DataFrame:
    """Unpivot each match into one row per team, with `t_id`, `opponent` and `match_result` ('W', 'D' or 'L')."""
    winner = F.col("match_winner")
    result = (
        F.when(winner == F.col("t_id"), "W")
        .when(winner == F.col("opponent"), "L")
        .otherwise("D")
    )
    team_matches = matches.selectExpr(
        "*", "stack(2, home, away, away, home) AS (t_id, opponent)"
    )
    return team_matches.withColumn("match_result", result)


def count_results(**result_codes: str) -> list[Column]:
    """Build aggregates for `unpivot_team_results` output: `played`, plus a count per `alias=result_code` argument."""
    counts = [
        F.count_if(F.col("match_result") == code).alias(name)
        for name, code in result_codes.items()
    ]
    return [F.count("*").alias("played"), *counts]
