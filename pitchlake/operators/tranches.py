"""Split a backlog into consecutive batches, so that each commit covers a bounded amount of work."""

from __future__ import annotations

from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.rows import union_all

K = TypeVar("K")


def split_into_batches(
    dfs: Mapping[K, DataFrame], n_batches: int, split_col: str = "delivery_id"
) -> list[dict[K, DataFrame]]:
    """Split all `dfs` into `n_batches` batches of similar size, at shared boundaries of the integer `split_col`.

    Every row is in exactly one batch, and rows with the same value are always in the same batch.
    """
    boundaries = []
    if n_batches > 1:
        values_df = union_all(df.select(split_col) for df in dfs.values())
        quantiles = [index / n_batches for index in range(1, n_batches)]
        boundaries = values_df.agg(
            F.percentile_approx(split_col, quantiles, 20 * n_batches)
        ).first()[0] or [0] * len(quantiles)

    def filter_range(df: DataFrame, lower: int | None, upper: int | None) -> DataFrame:
        df = df if lower is None else df.where(F.col(split_col) > lower)
        return (
            df
            if upper is None
            else df.where((F.col(split_col) <= upper) | F.isnull(split_col))
        )

    return [
        {name: filter_range(df, lower, upper) for name, df in dfs.items()}
        for lower, upper in zip([None, *boundaries], [*boundaries, None], strict=True)
    ]
