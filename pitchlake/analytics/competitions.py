"""League standings, team form and ratings computed from finished matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.current import (
    count_results,
    get_finished_matches,
    unpivot_team_results,
)
from pitchlake.operators.joins import attach
from pitchlake.operators.propagation import propagate
from pitchlake.operators.ranking import rank_by_count
from pitchlake.operators.rows import get_last_rows, filter_not_null
from pitchlake.operators.timeline import (
    Timeline,
    has_skewed_group,
    last_non_null,
    total,
    concat_preceding,
)
from pitchlake.session import materialize

POINTS_PER_WIN = 3
FORM_WINDOW_MATCHES = 5


def compute_standings(landed_matches: DataFrame) -> DataFrame:
    """Return the league table for each competition and season. Teams tied on points share a rank."""
    season_keys = ["competition_code", "season_id"]
    team_totals = (
        unpivot_team_results(
            get_finished_matches(landed_matches).where("match_type = 'Regular'")
        )
        .groupBy(*season_keys, "t_id")
        .agg(*count_results(won="W", drawn="D", lost="L"))
        .withColumn("points", POINTS_PER_WIN * F.col("won") + F.col("drawn"))
    )
    return rank_by_count(team_totals, season_keys, "points", "table_rank")


def compute_team_form(landed_matches: DataFrame) -> DataFrame:
    """Return each team's recent results, unbeaten run and rest days as of each match, across competitions."""
    results = unpivot_team_results(
        filter_not_null(get_finished_matches(landed_matches), "match_date")
    )
    results = results.select("t_id", "g_id", "match_date", "match_result")
    is_skewed = has_skewed_group(unpivot_team_results(landed_matches), ["t_id"])
    is_loss = F.col("match_result") == "L"
    n_before = F.col("n_before")
    return (
        Timeline.of(results, ["t_id"], ["match_date", "g_id"], is_skewed)
        .look_back(
            form_before=concat_preceding(F.col("match_result"), FORM_WINDOW_MATCHES),
            last_played=last_non_null(F.col("match_date")),
            n_before=total(F.lit(1)),
        )
        .look_back(n_up_to_loss=last_non_null(F.when(is_loss, n_before + 1)))
        .rows.select(
            *results.columns,
            "form_before",
            F.when(is_loss, 0)
            .otherwise(n_before + 1 - F.zeroifnull("n_up_to_loss"))
            .alias("unbeaten_run"),
            F.datediff("match_date", "last_played").alias("rest_days"),
        )
    )


def head_to_head(landed_matches: DataFrame) -> DataFrame:
    """Aggregate results for each pair of teams that have played each other, regardless of home side."""
    matchups = get_finished_matches(landed_matches).selectExpr(
        "least(home, away) AS team_a",
        "greatest(home, away) AS team_b",
        "match_winner",
        "match_date",
        "g_id",
    )
    return (
        matchups.groupBy("team_a", "team_b")
        .agg(
            F.count("*").alias("n_matches"),
            F.expr("count_if(match_winner = team_a) AS a_wins"),
            F.expr("count_if(match_winner = team_b) AS b_wins"),
            F.max(F.struct("match_date", "g_id")).alias("last"),
        )
        .selectExpr(
            "* EXCEPT (last)",
            "n_matches - a_wins - b_wins AS draws",
            "last.g_id AS last_g_id",
            "last.match_date AS last_match_date",
        )
    )


def rank_top_scorers(scoresheets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top scorers for each competition and season, including ties. Own goals are excluded.

    Only the latest version of each match is used, so goals removed by a redelivery are not counted.
    """
    season_keys = ["competition_code", "season_id"]
    goal_counts = (
        get_last_rows(scoresheets, ["g_id"])
        .selectExpr(*season_keys, "g_id", "inline(goals)")
        .where("p_id IS NOT NULL AND goal_type IS DISTINCT FROM 'Own'")
        .groupBy(*season_keys, "p_id")
        .agg(
            F.count("*").alias("goals"),
            F.count_if(F.col("goal_type") == "Penalty").alias("penalties"),
            F.count_distinct("g_id").alias("n_matches"),
        )
    )
    return rank_by_count(goal_counts, season_keys, "goals", "scorer_rank").where(
        F.col("scorer_rank") <= top_n
    )


def compute_colley_ratings(
    landed_matches: DataFrame, n_iterations: int = 20
) -> DataFrame:
    """Compute Colley ratings per season, which adjust each team's win-loss record for opponent strength.

    Ratings start at 0.5, and each iteration sets them to `(1 + (won - lost) / 2 + S) / (2 + played)`, where S
    is the sum of the opponents' ratings over the team's matches.
    """
    pair_totals = materialize(
        unpivot_team_results(get_finished_matches(landed_matches))
        .groupBy(
            F.col("season_id").alias("graph"),
            F.col("t_id").alias("node"),
            F.col("opponent").alias("source"),
        )
        .agg(*count_results(won="W", lost="L"))
    )
    node_keys = ["graph", "node"]
    team_totals = pair_totals.groupBy(*node_keys).agg(
        *(F.sum(name).alias(name) for name in ("played", "won", "lost"))
    )
    nodes = team_totals.selectExpr(
        *node_keys,
        "0.5D AS start",
        "(1 + (won - lost) / 2) / (2 + played) AS base",
        "0D AS spread",
    )
    edges = attach(
        pair_totals.selectExpr(*node_keys, "source", "played AS meetings"),
        team_totals,
        node_keys,
    )
    ratings = propagate(
        nodes,
        edges.selectExpr(*node_keys, "source", "meetings / (2 + played) AS weight"),
        n_iterations,
    )
    return attach(team_totals, ratings, node_keys).withColumnsRenamed(
        {"graph": "season_id", "node": "t_id", "value": "rating"}
    )
