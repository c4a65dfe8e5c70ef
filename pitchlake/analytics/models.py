"""Machine learning models, trained on the cluster with MLlib and scored with native column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.current import (
    count_results,
    get_current_events,
    get_finished_matches,
    unpivot_team_results,
    with_qualifiers,
)
from pitchlake.functions.football import (
    DEFENSIVE_ACTION_TYPES,
    GOAL,
    PASS,
    PITCH_SIZE,
    SHOT_TYPES,
    is_type,
)
from pitchlake.operators.joins import lookup
from pitchlake.operators.rows import filter_not_null
from pitchlake.operators.timeline import Timeline, has_skewed_group, total
from pitchlake.schemas.table import TIMESTAMP_NTZ
from pitchlake.session import run_in_parallel, materialize

# Train/test cutoff: rows before this date are used for training, and the rest are held out.
FIRST_TEST_DAY = "2023-07-01"

PITCH_LENGTH_METRES = 105
PITCH_WIDTH_METRES = 68
GOAL_WIDTH_METRES = 7.32

# Smoothing prior: this many draws are added to each team's record to shrink small samples towards zero.
PRIOR_MATCHES = 6

# Distributed floating-point sums vary slightly between runs, so fitted parameters are rounded for reproducibility.
_DIGITS = 5

_POINTS_PER_TASK = 200_000


def predict_expected_goals(
    landed_events: DataFrame, first_test_day: str = FIRST_TEST_DAY
) -> DataFrame:
    """Predict each shot's goal probability `p_goal` (xG) from its distance, lateral offset, angle and header flag."""
    shots = filter_not_null(
        get_current_events(landed_events), "x", "y", "event_time"
    ).where(is_type(*SHOT_TYPES))
    shots = materialize(
        with_qualifiers(shots, landed_events, "header").select(
            *("e_uid", "x", "y"),
            F.isnotnull("header").alias("is_header"),
            is_type(GOAL).alias("is_goal"),
            _data_split("event_time", first_test_day),
        )
    )
    dx = (1 - F.col("x").cast("double") / PITCH_SIZE) * PITCH_LENGTH_METRES
    dy = F.abs(F.col("y").cast("double") / PITCH_SIZE - 0.5) * PITCH_WIDTH_METRES
    distance = F.hypot(dx, dy)
    shot_angle = F.atan2(
        GOAL_WIDTH_METRES * F.abs(dx),
        distance * distance - (GOAL_WIDTH_METRES / 2) ** 2,
    )
    features = [distance / 10, dy / 10, shot_angle, F.col("is_header").cast("double")]
    _, p_goal = _fit_softmax_regression(
        shots.where("data_split = 'train'"), features, F.col("is_goal").cast("int"), 2
    )
    return shots.withColumn("p_goal", p_goal)


def predict_match_outcomes(
    landed_matches: DataFrame, first_test_day: str = FIRST_TEST_DAY
) -> DataFrame:
    """Predict home win, draw and away win probabilities from both teams' results in strictly earlier matches."""
    columns = ("g_id", "home", "away", "match_winner", "match_date")
    matches = materialize(
        filter_not_null(get_finished_matches(landed_matches), "match_date").select(
            *columns
        )
    )

    # Aggregate by kickoff time first to avoid leaking results between simultaneous matches.
    kickoff_totals = (
        unpivot_team_results(matches)
        .groupBy("t_id", "match_date")
        .agg(*count_results(won="W", lost="L"))
    )
    prior_form = (
        Timeline.of(
            kickoff_totals,
            ["t_id"],
            ["match_date"],
            has_skewed_group(unpivot_team_results(matches), ["t_id"]),
        )
        .look_back(
            n_played=total(F.col("played")),
            net_wins=total(F.col("won") - F.col("lost")),
        )
        .rows.selectExpr(
            "t_id", "match_date", f"net_wins / (n_played + {PRIOR_MATCHES}) AS record"
        )
    )
    for side in ("home", "away"):
        side_form = prior_form.withColumnRenamed("record", f"{side}_record")
        matches = lookup(matches, side_form, t_id=side, match_date="match_date")
    matches = materialize(
        matches.select(
            *("g_id", "home", "away"),
            F.expr(
                "CASE match_winner WHEN home THEN 'home' WHEN away THEN 'away' ELSE 'draw' END AS actual"
            ),
            _data_split("match_date", first_test_day),
            F.expr("home_record - away_record AS edge"),
        )
    )
    outcomes = ["home", "draw", "away"]
    label = F.array_position(F.lit(outcomes), F.col("actual")) - 1
    probabilities = _fit_softmax_regression(
        matches.where("data_split = 'train'"), [F.col("edge")], label, len(outcomes)
    )
    return matches.withColumns(
        {f"p_{name}": p for name, p in zip(outcomes, probabilities, strict=True)}
    ).drop("edge")


def cluster_playing_styles(
    landed_events: DataFrame,
    n_clusters: int = 5,
    min_events: int = 10,
    n_restarts: int = 4,
) -> DataFrame:
    """Cluster players by mean pitch position and event type shares, using k-means on standardized features."""
    share_features = {
        "pass_share": (PASS,),
        "shot_share": SHOT_TYPES,
        "defence_share": DEFENSIVE_ACTION_TYPES,
    }
    players = materialize(
        filter_not_null(get_current_events(landed_events), "player_id", "x")
        .groupBy("player_id")
        .agg(
            F.count("*").alias("n_events"),
            (F.sum("x").cast("double") / F.count("*")).alias("mean_x"),
            *(
                (F.count_if(is_type(*types)) / F.count("*")).alias(name)
                for name, types in share_features.items()
            ),
        )
        .where(F.col("n_events") >= min_events)
    )
    features = _standardize(players, ["mean_x", *share_features])
    centroids = (
        _fit_centroids(players, "player_id", features, n_clusters, n_restarts)
        if features
        else [[]]
    )
    squared_distances = [
        F.struct(
            sum(
                ((z - c) * (z - c) for z, c in zip(features, centroid, strict=True)),
                F.lit(0.0),
            ),
            F.lit(cluster_no),
        )
        for cluster_no, centroid in enumerate(centroids)
    ]
    return players.withColumn(
        "cluster_no", F.array_min(F.array(*squared_distances))["col2"]
    )


def _data_split(time_col: str, first_test_day: str) -> Column:
    return (
        F.when(F.col(time_col) < F.lit(first_test_day).cast(TIMESTAMP_NTZ), "train")
        .otherwise("test")
        .alias("data_split")
    )


def _assemble_features(
    df: DataFrame, features: Sequence[Column], *passthrough_cols: Column | str
) -> DataFrame:
    input_cols = [f"feature_{i}" for i in range(len(features))]
    features_df = df.select(
        *passthrough_cols,
        *(
            feature.alias(name)
            for feature, name in zip(features, input_cols, strict=True)
        ),
    )
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        features_df
    )


def _fit_softmax_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column, n_classes: int
) -> list[Column]:
    """Fit a softmax regression and return an expression for the probability of each class.

    If any class has no training examples, skip fitting and return Laplace-smoothed class frequencies.
    """
    class_counts = train_df.agg(
        *(F.count_if(label == class_index) for class_index in range(n_classes))
    ).first()
    if min(class_counts) == 0:
        return [
            F.lit((count + 1) / (sum(class_counts) + n_classes))
            for count in class_counts
        ]

    # Regularization weakens as the training set grows. It keeps the weights finite on small, separable samples.
    estimator = LogisticRegression(
        family="multinomial", regParam=4 / sum(class_counts), tol=1e-7
    )
    model = estimator.fit(
        _assemble_features(train_df, features, label.cast("double").alias("label"))
    )
    logits = [
        sum(
            (
                round(w, _DIGITS) * feature
                for w, feature in zip(weights, features, strict=True)
            ),
            round(bias, _DIGITS),
        )
        for weights, bias in zip(
            model.coefficientMatrix.toArray().tolist(),
            model.interceptVector.toArray().tolist(),
            strict=True,
        )
    ]
    exp_logits = [F.exp(logit - F.greatest(*logits)) for logit in logits]
    return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]


def _standardize(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return z-score expressions for the columns, omitting constant ones because they carry no information."""
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in columns)
    ).first()
    return [
        (F.col(name) - round(mean, 2 * _DIGITS)) / round(stddev, 2 * _DIGITS)
        for name, (mean, stddev) in zip(columns, stats, strict=True)
        if stddev is not None and not math.isclose(stddev, 0, abs_tol=1e-9)
    ]


def _fit_centroids(
    df: DataFrame, key: str, features: Sequence[Column], k: int, n_restarts: int
) -> list[list[float]]:
    """Run k-means with several seeds and return the centroids of the lowest-cost run, in ascending order."""
    spark = df.sparkSession
    # Seeded sampling is only reproducible with the same partitioning and row order, so derive both from the data alone.
    partitioned_df = df.repartition(
        1 + df.count() // _POINTS_PER_TASK, key
    ).sortWithinPartitions(key)
    points = _assemble_features(partitioned_df, features).select("features").persist()

    def fit(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(k=k, seed=seed, maxIter=20, tol=1e-2).fit(points)
        centroids = sorted(
            centroid.round(_DIGITS).tolist() for centroid in model.clusterCenters()
        )
        return round(model.summary.trainingCost, _DIGITS), centroids

    try:
        return min(
            run_in_parallel(spark, [partial(fit, seed) for seed in range(n_restarts)])
        )[1]
    finally:
        points.unpersist()
