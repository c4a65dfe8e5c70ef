"""Skew-tolerant many-to-one joins.

`lookup` and `attach` do not force a broadcast. Spark broadcasts the "one" side when its measured size is
below the threshold; otherwise both sides are shuffled and adaptive query execution (AQE) splits the skewed
partitions. AQE can only do so when each side reads directly from its own shuffle, which is not the case if
the "one" side was just grouped by the join key. Null-safe equality hashes different expressions than the
grouping did, so both sides always get that shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.rows import filter_not_null

# Maximum row count to broadcast: tens of megabytes of ids, paths or messages.
BROADCAST_ROWS = 500_000

# Maximum number of keys to inline in an IN filter.
LISTED_KEYS = 10_000


def lookup(rows: DataFrame, dimension: DataFrame, /, **on: Column | str) -> DataFrame:
    """Left join `dimension` to add its non-key columns, which are null for unmatched rows.

    Each keyword maps a join key of `dimension` to the value to look up. Null keys never match.
    """
    return _join_many_to_one(rows, filter_not_null(dimension, *on), on)


def match_large(
    rows: DataFrame, one_side: DataFrame, /, **on: Column | str
) -> DataFrame:
    """Like `lookup`, but keep only matched rows. Intended for a `one_side` that grows with `rows`.

    Both sides are always shuffled. In a plain inner join Spark may broadcast `rows`, because it
    estimates their size from the compressed files on disk, before any generator is applied.
    """
    flagged_df = one_side.withColumn("_matched", F.lit(True)).hint("merge")
    return lookup(rows, flagged_df, **on).where("_matched").drop("_matched")


def attach(
    rows: DataFrame, group_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Left join per-group columns onto `rows`, using null-safe equality on `group_cols`."""
    return _join_many_to_one(rows, group_df, {column: column for column in group_cols})


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Broadcast narrow rows if `row_count` is at most BROADCAST_ROWS, to avoid shuffling the large side of a join."""
    return F.broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi-join or anti-join on all columns of `keys_df`."""
    condition = " AND ".join(
        f"`{column}` <=> `_key_{column}`" for column in keys_df.columns
    )
    return rows.join(
        keys_df.toDF(*(f"_key_{column}" for column in keys_df.columns)),
        F.expr(condition),
        how,
    )


def build_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    """Build an IN predicate from the strings or integers in `column`. Unlike a join, it is pushed down to the scan.

    Falls back to a min/max range predicate if there are more than LISTED_KEYS distinct values.
    """
    if (values := collect_distinct_if_small(keys_df, column)) is not None:
        return isin_null_safe(column, values)
    return F.col(column).between(
        *keys_df.agg(F.min(column), F.max(column)).first()
    ) | F.isnull(column)


def collect_distinct_if_small(keys_df: DataFrame, column: str) -> list | None:
    """Return the distinct values of `column`, or None if there are more than LISTED_KEYS."""
    values = [
        value for (value,) in keys_df.select(column).distinct().take(LISTED_KEYS + 1)
    ]
    return values if len(values) <= LISTED_KEYS else None


def isin_null_safe(column: str, values: Sequence[str | int | None]) -> Column:
    literals = [
        f"string(X'{v.encode().hex()}')" if isinstance(v, str) else str(v)
        for v in values
        if v is not None
    ]
    predicate = (
        F.expr(f"`{column}` IN ({', '.join(literals)})") if literals else F.lit(False)
    )
    return predicate | F.isnull(column) if None in values else predicate


def adaptive_semi_join(
    large_df: DataFrame, keys_df: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Semi-join on `key`, without shuffling `large_df` if either the matched or the unmatched key set is small."""
    if key_count <= LISTED_KEYS:
        return large_df.where(build_pushdown_filter(filter_not_null(keys_df, key), key))
    if key_count <= BROADCAST_ROWS:
        return large_df.join(F.broadcast(keys_df.select(key)), key, "left_semi")
    unmatched_df = large_df.select(key).distinct().join(keys_df, key, "left_anti")
    flagged_df = broadcast_if_small(
        unmatched_df.withColumn("_unlisted", F.lit(True)), unmatched_df.count()
    )
    return (
        attach(large_df, flagged_df, [key]).where("_unlisted IS NULL").drop("_unlisted")
    )


def _join_many_to_one(
    rows: DataFrame, one_side: DataFrame, on: Mapping[str, Column | str]
) -> DataFrame:
    key_aliases = {column: f"_on_{column}" for column in on}
    condition = [
        F.col(key_aliases[column]).eqNullSafe(
            F.col(value) if isinstance(value, str) else value
        )
        for column, value in on.items()
    ]
    return rows.join(one_side.withColumnsRenamed(key_aliases), condition, "left").drop(
        *key_aliases.values()
    )
