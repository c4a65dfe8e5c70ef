"""Profile landed events using mergeable sketches whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.times import seconds_between
from pitchlake.operators.rows import ARRIVAL_ORDER, get_first_rows, filter_not_null

# 2^14 registers give a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# With this many counters, the frequent-items sketch's error is below 0.2 percent of the row count.
MAX_TRACKED_VALUES = 2_000


def estimate_distinct_entities(landed_events: DataFrame) -> DataFrame:
    """Estimate distinct event, qualifier and player counts per season, per competition and overall.

    HyperLogLog sketches are built once at the finest grain, then merged for the rollup totals.
    """
    id_columns = {
        "n_events": "e_uid",
        "n_qualifiers": "q_uid",
        "n_players": "player_id",
    }
    # Hash the ids first: the sketch ignores empty strings, which are valid ids.
    season_sketches = landed_events.groupBy("competition_id", "season_id").agg(
        *(
            F.hll_sketch_agg(
                F.when(F.isnotnull(uid), F.xxhash64(uid)), HLL_LOG_REGISTERS
            ).alias(name)
            for name, uid in id_columns.items()
        )
    )
    grain = F.when(F.grouping("competition_id") == 1, "all").when(
        F.grouping("season_id") == 1, "competition"
    )
    return (
        season_sketches.rollup("competition_id", "season_id")
        .agg(
            grain.otherwise("season").alias("grain"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in id_columns
            ),
        )
        .select("grain", "competition_id", "season_id", *id_columns)
    )


def estimate_landing_latency(landed_events: DataFrame) -> DataFrame:
    """Estimate quantiles of the latency in seconds from event time to first landing, per competition."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    delay = seconds_between("event_time", "landed_at")
    return (
        filter_not_null(get_first_rows(landed_events, ["e_uid"]), "event_time")
        .groupBy("competition_id")
        .agg(
            F.count("*").alias("n_events"),
            F.max(delay).alias("max_delay"),
            F.percentile_approx(
                delay, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .selectExpr(
            "* EXCEPT (estimates)",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
        )
    )


def estimate_frequent_values(
    landed_events: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Return the values that make up roughly `min_share` or more of a qualifier type's rows, with estimated counts.

    With the default threshold, every value above 2 percent is returned and none below 1 percent is.
    """
    qualifiers = filter_not_null(landed_events, "q_uid", "qualifier_id", "q_value")
    deduplicated_df = qualifiers.select(
        *ARRIVAL_ORDER, "qualifier_id", "q_value"
    ).distinct()
    # Request twice as many values as could reach the threshold, to allow for sketch error.
    top_k = F.expr(
        f"approx_top_k(q_value, {min(int(2 / min_share), MAX_TRACKED_VALUES)}, {MAX_TRACKED_VALUES})"
    )
    return (
        deduplicated_df.groupBy("qualifier_id")
        .agg(F.count("*").alias("n_rows"), top_k.alias("top"))
        .selectExpr("qualifier_id", "n_rows", "inline(top) AS (q_value, est_count)")
        .where(F.col("est_count") >= min_share * F.col("n_rows"))
        .select("qualifier_id", "q_value", "n_rows", "est_count")
    )
