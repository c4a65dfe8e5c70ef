"""Tests for the ML models on small synthetic datasets with known patterns."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from pitchlake.analytics.models import (
    predict_match_outcomes,
    cluster_playing_styles,
    predict_expected_goals,
)
from pitchlake.schemas.landing import LANDED_EVENTS, LANDED_MATCHES
from tests.support.rows import make_df, collect_tuples
from tests.support.samples import landed

EARLY = datetime(2022, 1, 1)
LATE = datetime(2023, 7, 1)


def make_shot(shot_id: int, x: int, is_goal: bool, event_time: datetime) -> dict:
    type_id = "10" if is_goal else "8"
    return {
        "e_uid": f"{shot_id:03}",
        "type_id": type_id,
        "x": Decimal(x),
        "y": Decimal(50),
        "event_time": event_time,
    }


def match(
    match_id: int, home: str, away: str, winner: str | None, match_date: datetime
) -> dict:
    teams = {"home": home, "away": away, "match_winner": winner}
    return {
        "g_id": f"{match_id:03}",
        "match_period": "FullTime",
        "match_date": match_date,
    } | teams


def test_expected_goals_favors_close_shots_regardless_of_test_labels_and_partitioning(
    spark,
):
    rng = Random(1)
    training = [
        make_shot(n, x, rng.random() < (x - 60) / 60, EARLY)
        for n, x in enumerate([65, 80, 95] * 60)
    ]

    def predict_test_shots(is_goal: bool, n_partitions: int) -> list[tuple]:
        test_shots = [
            make_shot(900 + n, x, is_goal, LATE)
            for n, x in enumerate([-(10**10), 65, 95])
        ]
        shots_df = make_df(
            spark, LANDED_EVENTS, landed(1, *training, *test_shots)
        ).repartition(n_partitions)
        return collect_tuples(
            predict_expected_goals(shots_df).where("data_split = 'test'"), "x", "p_goal"
        )

    (_, p_outlier), (_, p_far), (_, p_close) = baseline = predict_test_shots(True, 1)
    assert 0 <= p_outlier <= p_far < 0.25 < p_close < 1
    assert predict_test_shots(False, 5) == baseline


@pytest.mark.parametrize(
    "training", [[], [make_shot(1, 90, False, EARLY)]], ids=["no shots", "no goals"]
)
def test_expected_goals_handles_empty_or_single_class_training_data(spark, training):
    shots_df = make_df(
        spark, LANDED_EVENTS, landed(1, *training, make_shot(2, 90, True, LATE))
    )
    assert all(
        0 < p_goal < 1
        for (p_goal,) in collect_tuples(predict_expected_goals(shots_df), "p_goal")
    )


def test_match_prediction_uses_only_strictly_earlier_results(spark):
    rng, history = Random(2), []
    for index in range(150):
        home, away = rng.sample("abcdef", 2)
        winner = rng.choice([min(home, away)] * 4 + [None, max(home, away)])
        history.append(match(index, home, away, winner, EARLY + timedelta(days=index)))

    def predict_test_matches(winner: str) -> list[tuple]:
        test_matches = [
            match(900, "a", "f", winner, LATE),
            match(901, "f", "a", winner, LATE),
        ]
        test_matches.append(match(902, "x", "y", None, LATE))
        predictions_df = predict_match_outcomes(
            make_df(spark, LANDED_MATCHES, landed(1, *history, *test_matches))
        )
        return collect_tuples(
            predictions_df.where("data_split = 'test'"), "g_id", "p_home"
        )

    (_, p_strong), (_, p_weak), (_, p_unseen) = baseline = predict_test_matches("a")
    assert p_weak < p_unseen < p_strong
    assert predict_test_matches("f") == baseline


def test_clustering_recovers_known_styles_deterministically(spark):
    styles = [(5, "11"), (30, "6"), (50, "1"), (90, "8"), (95, "1")]
    events = [
        {
            "e_uid": f"{style}{player}{n}",
            "player_id": f"{style}{player}",
            "type_id": type_id,
            "x": Decimal(x + player),
        }
        for style, (x, type_id) in enumerate(styles)
        for player in range(4)
        for n in range(10)
    ]
    events_df = make_df(spark, LANDED_EVENTS, landed(1, *events))
    assignments = collect_tuples(
        cluster_playing_styles(events_df), "left(player_id, 1)", "cluster_no"
    )
    assert len(set(assignments)) == len({cluster for _, cluster in assignments}) == 5
    assert (
        collect_tuples(
            cluster_playing_styles(events_df.repartition(3)),
            "left(player_id, 1)",
            "cluster_no",
        )
        == assignments
    )


def test_clustering_is_independent_of_parallelism(spark, monkeypatch):
    rng = Random(2)
    actions = (
        {"type_id": rng.choice("1289"), "x": Decimal(rng.randrange(100))}
        for _ in range(3000)
    )
    events = (
        action | {"e_uid": str(n), "player_id": str(n % 300)}
        for n, action in enumerate(actions)
    )
    events_df = make_df(spark, LANDED_EVENTS, landed(1, *events))
    assignments = []
    for n_cores in (4, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        assignments.append(
            collect_tuples(
                cluster_playing_styles(events_df.repartition(n_cores)),
                "player_id",
                "cluster_no",
            )
        )
    assert assignments[0] == assignments[1]


@pytest.mark.parametrize("positions", [[], [10], [10, 10], [10, 10, 90]], ids=str)
def test_clustering_groups_identical_features_with_fewer_players_than_clusters(
    spark, positions
):
    events = [
        {"e_uid": f"{player}-{n}", "player_id": str(player), "x": Decimal(x)}
        for player, x in enumerate(positions)
        for n in range(10)
    ]
    assignments = collect_tuples(
        cluster_playing_styles(make_df(spark, LANDED_EVENTS, landed(1, *events))),
        "mean_x",
        "cluster_no",
    )
    assert len(assignments) == len(positions)
    assert (
        len(set(assignments))
        == len({cluster for _, cluster in assignments})
        == len(set(positions))
    )
