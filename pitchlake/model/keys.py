"""Extraction of the team, player and match uids supplied by landed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.rows import union_all, filter_not_null
from pitchlake.schemas.landing import (
    LANDED_MATCHES,
    LANDED_PLAYERS,
    LANDED_TEAMS,
    LandedFrames,
)
from pitchlake.schemas.model import MATCH, PLAYER, TEAM

_UID_SOURCES = (
    (LANDED_TEAMS, "t_id", TEAM),
    (LANDED_PLAYERS, "t_id", TEAM),
    (LANDED_PLAYERS, "p_id", PLAYER),
    (LANDED_MATCHES, "g_id", MATCH),
)


def get_supplied_uids(landed: LandedFrames) -> DataFrame:
    """Return one row per `dim_name` and `src_uid`, with its `first_delivery` and earliest landing time, `supplied_at`."""
    uids = union_all(
        landed[table].selectExpr(
            f"'{dimension.name}' AS dim_name",
            f"{uid_column} AS src_uid",
            "delivery_id",
            "landed_at",
        )
        for table, uid_column, dimension in _UID_SOURCES
        if table in landed
    )
    return (
        filter_not_null(uids, "src_uid")
        .groupBy("dim_name", "src_uid")
        .agg(
            F.min("delivery_id").alias("first_delivery"),
            F.min("landed_at").alias("supplied_at"),
        )
    )
