"""Player and squad history, which the model's upserts overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.resends import build_version_timeline
from pitchlake.functions.football import is_on_loan
from pitchlake.operators.rows import (
    get_versions_per_delivery,
    get_last_rows,
    filter_not_null,
)
from pitchlake.operators.timeline import Timeline, has_skewed_group, previous_row, total
from pitchlake.schemas.landing import PERSON_FIELDS
from pitchlake.schemas.table import names


def build_player_history(landed_players: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's personal details, with a validity interval per version."""
    person_columns = names(PERSON_FIELDS)
    is_new_version = ~F.struct(*person_columns).eqNullSafe(F.col("before"))
    flagged_df = (
        build_version_timeline(landed_players, "p_id")
        .look_back(before=previous_row(*person_columns))
        .look_back(n_versions=total(is_new_version.cast("int")))
        .rows.withColumn("starts", is_new_version)
    )
    # A row that opens a version also closes the previous one, so emit it for both.
    versioned_df = flagged_df.selectExpr(
        "*",
        "explode(IF(starts AND n_versions > 0, array(false, true), array(false))) AS ends",
    ).withColumn(
        "version_no", F.expr("int(n_versions + IF(starts AND NOT ends, 1, 0))")
    )
    version_start = F.struct(
        *person_columns,
        F.col("delivery_id").alias("from_delivery"),
        F.col("landed_at").alias("valid_from"),
    )
    return (
        versioned_df.groupBy("p_id", "version_no")
        .agg(
            F.min_by(version_start, "delivery_id").alias("opening"),
            F.max(F.when(F.col("ends"), F.col("landed_at"))).alias("valid_to"),
            F.count_if(~F.col("ends")).alias("n_deliveries"),
        )
        .select("p_id", "version_no", "opening.*", "valid_to", "n_deliveries")
    )


def detect_transfers(landed_players: DataFrame) -> DataFrame:
    """Detect team changes. Files are ordered by source timestamp, so late arrivals cause no false transfers."""
    players_with_team = filter_not_null(landed_players, "t_id")
    timeline = Timeline.of(
        get_versions_per_delivery(players_with_team, ["p_id"]),
        ["p_id"],
        ["file_timestamp", "delivery_id"],
        has_skewed_group(players_with_team, ["p_id"]),
    )
    return (
        timeline.look_back(before=previous_row("t_id", "file_timestamp"))
        .where(F.col("t_id") != F.col("before.t_id"))
        .look_back(n_moves=total(F.lit(1)))
        .rows.withColumn("on_loan", is_on_loan())
        .selectExpr(
            "p_id",
            "int(n_moves + 1) AS move_no",
            "before.t_id AS from_team",
            "t_id AS to_team",
            "before.file_timestamp AS last_seen_at",
            "file_timestamp AS first_seen_at",
            "season_id",
            "join_date",
            "on_loan",
        )
    )


def build_squad_profiles(landed_players: DataFrame) -> DataFrame:
    """Aggregate squad size, loans, nationalities, height and age per team and season."""
    memberships = get_last_rows(landed_players, ["p_id", "t_id", "season_id"])
    return memberships.groupBy("t_id", "season_id").agg(
        F.count("*").alias("n_players"),
        F.count_if(is_on_loan()).alias("n_on_loan"),
        F.count_if(F.col("player_country") != F.col("country")).alias("n_foreign"),
        F.count_distinct("player_country").alias("n_countries"),
        F.avg("height").alias("mean_height"),
        # An exact median is cheap here: it keeps one counter per distinct value, and ages are whole years.
        F.median(F.col("season_id").cast("bigint") - F.year("birth_date")).alias(
            "median_age"
        ),
    )
