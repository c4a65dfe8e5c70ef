"""Standard competition ranking without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.joins import attach
from pitchlake.session import materialize


def rank_by_count(
    df: DataFrame, group_cols: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows in the group with a higher `score_col`.

    The window runs over distinct scores only. For a score that counts input rows, such as goals or
    points, the number of distinct values is at most about the square root of the input row count.
    """
    df = materialize(df)
    higher_scores = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc(score_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.coalesce(F.sum("count").over(higher_scores), F.lit(0)) + 1
    ranks_df = (
        df.groupBy(*group_cols, score_col)
        .count()
        .select(*group_cols, score_col, rank.cast("int").alias(rank_col))
    )
    return attach(df, ranks_df, [*group_cols, score_col])
