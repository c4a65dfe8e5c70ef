"""Validate each query against its equivalent SQL, a brute-force reference, or its documented error bounds."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitchlake.queries import catalog, get_equivalent_sql
from tests.support.plain_queries import REFERENCE_QUERIES, select
from tests.support.rows import assert_same_rows

QUERIES = catalog()

# Columns whose values are generated by the job. They are checked separately.
GENERATED_COLUMNS = {
    "ingest_event_files": "event_key",
    "ingest_on_arrival": "audit_id",
    "ingest_result_files": "match_key",
}
QUERIES_WITH_REFERENCE = [
    name for name in QUERIES if get_equivalent_sql(name) or name in REFERENCE_QUERIES
]

pytestmark = pytest.mark.parametrize("data", ["supplied", "tangled"])


def parametrize_queries(*names: str) -> pytest.MarkDecorator:
    return pytest.mark.parametrize("name", names)


@pytest.fixture
def rows(query_runs, name, data) -> list[dict]:
    return query_runs[name, data].result().rows


@pytest.fixture
def data_dir(data_dirs, data) -> str:
    return data_dirs[data]


@parametrize_queries(*QUERIES)
def test_plan_has_no_cross_join_or_row_wise_python_udf(query_runs, name, data):
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        query_runs[name, data].result().plan,
    )


@parametrize_queries(
    *(name for name, column in GENERATED_COLUMNS.items() if column != "detail")
)
def test_generated_keys_are_unique(name, rows):
    assert len({row[GENERATED_COLUMNS[name]] for row in rows} - {None}) == len(rows)


@parametrize_queries("approx_distinct_entities")
def test_distinct_counts_are_within_five_percent(rows, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT ['season', 'competition', NULL, 'all'][1 + grouping(competition_id, season_id)] AS grain,
                  competition_id, season_id, count(DISTINCT e_uid) AS n_events,
                  count(DISTINCT q_uid) AS n_qualifiers, count(DISTINCT player_id) AS n_players
           FROM landed_events GROUP BY ROLLUP (competition_id, season_id)""",
    )
    count_columns = ["n_events", "n_qualifiers", "n_players"]
    assert_same_rows(rows, exact_rows, count_columns)
    exact_by_group = {
        (row["grain"], row["competition_id"], row["season_id"]): row
        for row in exact_rows
    }
    for row in rows:
        exact = exact_by_group[row["grain"], row["competition_id"], row["season_id"]]
        assert all(
            abs(row[column] - exact[column]) <= max(3, 0.05 * exact[column])
            for column in count_columns
        )


@parametrize_queries("approx_event_delay_quantiles")
def test_quantile_rank_error_is_within_half_a_percent(rows, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT competition_id, count(*) AS n_events, max(delay) AS max_delay, list(delay ORDER BY delay) AS delays
           FROM (SELECT *, (epoch_us(landed_at) - epoch_us(event_time)) / 1e6 AS delay
                 FROM landed_events WHERE e_uid IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY e_uid ORDER BY delivery_id, row_no) = 1)
           WHERE delay IS NOT NULL GROUP BY ALL""",
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    assert_same_rows(rows, exact_rows, quantiles)
    delays_by_competition = {row["competition_id"]: row["delays"] for row in exact_rows}
    for row in rows:
        sorted_delays = delays_by_competition[row["competition_id"]]
        n = row["n_events"]
        assert row["p50"] <= row["p90"] <= row["p99"]
        for column, quantile in quantiles.items():
            min_rank = max(1, math.floor((quantile - 0.005) * n))
            max_rank = min(n, math.ceil((quantile + 0.005) * n) + 1)
            assert (
                sorted_delays[min_rank - 1]
                <= row[column]
                <= sorted_delays[max_rank - 1]
            )


@parametrize_queries("approx_frequent_qualifier_values")
def test_includes_frequent_values_and_excludes_rare_values(rows, data_dir):
    statement = """SELECT DISTINCT delivery_id, row_no, qualifier_id, q_value FROM landed_events
                   WHERE q_uid IS NOT NULL AND qualifier_id IS NOT NULL AND q_value IS NOT NULL"""
    counts = defaultdict(Counter)
    for row in select(data_dir, statement):
        counts[row["qualifier_id"]][row["q_value"]] += 1
    reported = {(row["qualifier_id"], row["q_value"]) for row in rows}
    assert len(reported) == len(rows)
    for qualifier_id, value_counts in counts.items():
        threshold = 0.02 * value_counts.total()
        assert all(
            (qualifier_id, value) in reported
            for value, count in value_counts.items()
            if count >= threshold
        )
    for row in rows:
        exact_count = counts[row["qualifier_id"]][row["q_value"]]
        total = counts[row["qualifier_id"]].total()
        assert row["n_rows"] == total
        assert exact_count >= 0.01 * total
        assert abs(row["est_count"] - exact_count) <= 0.01 * total


@parametrize_queries("shot_goal_model")
def test_shot_model_scores_every_shot_and_meets_holdout_auc_threshold(
    rows, data, data_dir
):
    shots = select(
        data_dir,
        """SELECT e_uid, x, y, e_uid IN (SELECT e_uid FROM event_qualifiers WHERE qualifier_id = '2') AS is_header,
                  type_id = '10' AS is_goal, if(event_time < '2023-07-01', 'train', 'test') AS data_split
           FROM current_events WHERE type_id IN ('8', '9', '10') AND x + y IS NOT NULL AND event_time IS NOT NULL""",
    )
    assert_same_rows(rows, shots, ["p_goal"])
    assert all(0 <= row["p_goal"] <= 1 for row in rows)
    scored_shots = {
        (row["x"], row["y"], row["is_header"], row["p_goal"]) for row in rows
    }
    assert len(scored_shots) == len({shot[:3] for shot in scored_shots})

    holdout_rows = [row for row in rows if row["data_split"] == "test"]
    if (
        data == "supplied"
        and min(len(holdout_rows), len(rows) - len(holdout_rows)) >= 300
    ):
        p_goal, is_goal = (
            np.array([row[column] for row in holdout_rows])
            for column in ("p_goal", "is_goal")
        )
        roc_auc = (
            np.sign(p_goal[is_goal, None] - p_goal[None, ~is_goal]).mean() + 1
        ) / 2
        assert roc_auc >= 0.70
        assert abs(p_goal.mean() - is_goal.mean()) <= 0.08


@parametrize_queries("match_outcome_model")
def test_match_model_scores_every_match_and_beats_baseline_log_loss(
    rows, data, data_dir
):
    matches = select(
        data_dir,
        """SELECT g_id, home, away, if(match_date < '2023-07-01', 'train', 'test') AS data_split,
                  CASE match_winner WHEN home THEN 'home' WHEN away THEN 'away' ELSE 'draw' END AS actual
           FROM finished_matches WHERE match_date IS NOT NULL""",
    )
    prob_columns = ["p_home", "p_draw", "p_away"]
    assert_same_rows(rows, matches, prob_columns)
    assert all(
        min(row[c] for c in prob_columns) > 0
        and math.isclose(sum(row[c] for c in prob_columns), 1)
        for row in rows
    )

    holdout_rows = [row for row in rows if row["data_split"] == "test"]
    if data == "supplied" and len(holdout_rows) >= 200:
        train_counts = Counter(
            row["actual"] for row in rows if row["data_split"] == "train"
        )
        log_loss = -sum(math.log(row[f"p_{row['actual']}"]) for row in holdout_rows)
        baseline_log_loss = -sum(
            math.log(train_counts[row["actual"]] / train_counts.total())
            for row in holdout_rows
        )
        assert log_loss / baseline_log_loss <= (
            0.97 if len(holdout_rows) >= 1000 else 1.02
        )


@parametrize_queries("player_style_clusters")
def test_style_clusters_have_low_within_cluster_variance(rows, data, data_dir):
    players = select(
        data_dir,
        """SELECT player_id, count(*) AS n_events, avg(x) AS mean_x,
                  count(*) FILTER (type_id = '1') / count(*) AS pass_share,
                  count(*) FILTER (type_id IN ('8', '9', '10')) / count(*) AS shot_share,
                  count(*) FILTER (type_id IN ('2', '3', '4', '11')) / count(*) AS defence_share
           FROM current_events WHERE player_id IS NOT NULL AND x IS NOT NULL GROUP BY ALL HAVING count(*) >= 10""",
    )
    assert_same_rows(rows, players, ["cluster_no"])
    labels = np.array([row["cluster_no"] for row in rows])
    assert set(labels) <= set(range(5))

    if data == "supplied" and len(rows) >= 100:
        features = np.array(
            [
                [
                    row[c]
                    for c in ("mean_x", "pass_share", "shot_share", "defence_share")
                ]
                for row in rows
            ]
        )
        scaled = (features - features.mean(0)) / features.std(0)
        assert set(labels) == set(range(5))
        inertia = sum(
            ((scaled[labels == k] - scaled[labels == k].mean(0)) ** 2).sum()
            for k in range(5)
        )
        assert inertia / (scaled**2).sum() <= 0.35
