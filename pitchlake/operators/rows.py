"""Helpers for deduplicating, filtering, counting and unioning rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("delivery_id", "row_no")


def get_last_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the last row for each key. Rows with a null key column are dropped."""
    return _get_top_row_per_key(df, key_cols, [F.desc(column) for column in order_cols])


def get_first_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first row for each key. Rows with a null key column are dropped."""
    return _get_top_row_per_key(df, key_cols, [F.asc(column) for column in order_cols])


def get_versions_per_delivery(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate within each delivery, keeping the last row for each key."""
    return get_last_rows(df, [*key_cols, "delivery_id"], ["row_no"])


def _get_top_row_per_key(
    df: DataFrame, key_cols: Sequence[str], sort_exprs: list[Column]
) -> DataFrame:
    # Spark also applies the rank limit before the shuffle, so a hot key shuffles one row per input
    # partition. Unlike max_by over a struct, this form lets unused columns be pruned from the scan.
    rank = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*sort_exprs))
    return (
        filter_not_null(df, *key_cols)
        .withColumn("_rank", rank)
        .where("_rank = 1")
        .drop("_rank")
    )


def count_distinct_bitmap(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    **max_exprs: Column,
) -> DataFrame:
    """Per group, count the distinct values of the integer `value_col` and take the maximum of each of `max_exprs`.

    Each value sets one bit of a 64-bit word, so sequential values shuffle 1/64 of the rows that a
    regular distinct count would. The count is exact.
    """
    bitmaps_df = df.groupBy(*group_cols, F.expr(f"shiftright({value_col}, 6)")).agg(
        F.expr(f"bit_or(shiftleft(1L, {value_col} & 63)) AS _word"),
        *(F.max(value).alias(column) for column, value in max_exprs.items()),
    )
    return bitmaps_df.groupBy(*group_cols).agg(
        F.sum(F.bit_count("_word")).alias(count_col),
        *(F.max(column).alias(column) for column in max_exprs),
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, the filter is pushed down to the scan."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
