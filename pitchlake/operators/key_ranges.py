"""Key-range partitioning, so that a batch of any size reads only the partitions that contain its keys.

A range is a key prefix. A small write uses a single range, the empty prefix. A large write uses the longest
prefixes that do not create more partitions than it can fill. A read joins on all prefixes of its keys, so
Spark's dynamic partition pruning selects the partitions regardless of the prefix length each write chose.
A read for a small number of keys filters on a literal list of prefixes instead.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import cache
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators.joins import (
    BROADCAST_ROWS,
    LISTED_KEYS,
    collect_distinct_if_small,
    filter_by_keys,
    isin_null_safe,
)
from pitchlake.schemas.table import WHOLE_RANGE, range_column

# Below this size, pruning a table to the keys of a batch or partitioning a write costs more than it saves.
LARGE_TABLE_SETTING = "spark.pitchlake.largeTableBytes"
LARGE_TABLE_BYTES = 8 << 20

# Maximum prefix length, and the width of the range name for each prefix length.
PREFIX_BYTES = 8
_RANGE_NAME_WIDTHS = [
    len(WHOLE_RANGE) + 2 * length for length in range(PREFIX_BYTES + 1)
]

# Target rows per partition and maximum number of partitions for a large write.
RANGE_ROWS, MAX_RANGES = 10_000, 2_000

# Prefixes are too coarse if their partition count falls short of the target by more than this factor.
_COARSE_FACTOR = 16

# Approximate on-disk row size. A batch with one key per ROW_BYTES of a table is considered as large as the table.
ROW_BYTES = 32


def get_large_table_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(LARGE_TABLE_SETTING, str(LARGE_TABLE_BYTES)))


def partition_by_key_range(
    rows: DataFrame, keys_df: DataFrame, once_per_key: bool = False
) -> DataFrame:
    """Sort `rows` by key and add a range column for each column of `keys_df`, a cheap proxy for their keys.

    Small inputs are only sorted within partitions. Larger ones are rebalanced by range, which spreads a large
    range over several tasks. A global sort evaluates the rows twice, first for sampling, so it is used only
    when the key prefixes have low cardinality.
    Set `once_per_key` if `keys_df` contains duplicates of keys that are unique in `rows`.
    """
    key_cols = keys_df.columns
    range_cols = [range_column(name) for name in keys_df.columns]
    is_large = _estimate_source_bytes(keys_df) > get_large_table_bytes(
        rows.sparkSession
    )
    n_rows, partitions_by_step = (
        _count_ranges(keys_df, once_per_key) if is_large else (0, {})
    )
    if (n_ranges := min(n_rows // RANGE_ROWS, MAX_RANGES)) < 2:
        return rows.drop(*range_cols).sortWithinPartitions(*key_cols)
    step, n_partitions = max(
        (step, count) for step, count in partitions_by_step.items() if count <= n_ranges
    )
    prefixes = (
        F.expr(_hex_range_name(prefix)) for prefix in _prefix_exprs(key_cols, step)
    )
    ranged_df = rows.withColumns(dict(zip(range_cols, prefixes, strict=True)))
    if n_partitions * _COARSE_FACTOR < n_ranges:
        return ranged_df.orderBy(*range_cols, *key_cols)
    return ranged_df.hint("rebalance", *range_cols).sortWithinPartitions(
        *range_cols, *key_cols
    )


def pruned_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on all columns of `keys_df`, pruning partitions and row groups by its first column.

    If there are too many keys for an IN filter and about as many keys as rows, the shuffle would cost more than
    the join saves, so all rows between the minimum and maximum key are returned.
    """
    column = keys_df.columns[0]
    is_partitioned = range_column(column) in rows.columns
    get_stats = cache(
        keys_df.agg(
            F.min(column),
            F.max(column),
            F.approx_count_distinct(column, 0.1).alias("n_keys"),
        ).first
    )
    # Collecting distinct keys shuffles all of them, so estimate the cardinality first for a large source.
    too_many_keys = (
        _estimate_source_bytes(keys_df) > get_large_table_bytes(keys_df.sparkSession)
        and get_stats().n_keys > 2 * LISTED_KEYS
    )
    if (
        not too_many_keys
        and (values := collect_distinct_if_small(keys_df, column)) is not None
    ):
        pruned_df = rows.where(isin_null_safe(column, values))
        pruned_df = (
            pruned_df.where(_build_range_filter(column, values))
            if is_partitioned
            else pruned_df
        )
    else:
        min_key, max_key, n_keys = get_stats()
        pruned_df = rows.where(
            F.col(column).between(min_key, max_key) | F.isnull(column)
        )
        if n_keys * ROW_BYTES >= _estimate_source_bytes(rows):
            return pruned_df
        pruned_df = (
            _join_on_key_ranges(pruned_df, keys_df, column)
            if is_partitioned
            else pruned_df
        )
    return filter_by_keys(pruned_df, keys_df.distinct(), "left_semi")


def _build_range_filter(column: str, values: list[str | None]) -> Column:
    range_names = {
        WHOLE_RANGE + (value or "").encode()[:PREFIX_BYTES].hex().upper()
        for value in values
    }
    levels = [{name[:width] for name in range_names} for width in _RANGE_NAME_WIDTHS]
    n_levels = bisect_right(list(accumulate(map(len, levels))), MAX_RANGES)
    in_list = ", ".join(
        f"'{name}'" for name in sorted({WHOLE_RANGE}.union(*levels[:n_levels]))
    )
    return F.expr(
        f"left({range_column(column)}, {_RANGE_NAME_WIDTHS[n_levels - 1]}) IN ({in_list})"
    )


def _join_on_key_ranges(rows: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Semi-join on the key prefixes, up to the longest length at which they can still be broadcast."""
    prefixes = [
        _prefix_exprs([column], length)[0] for length in range(PREFIX_BYTES + 1)
    ]
    n_prefixes = keys_df.selectExpr(
        *(f"approx_count_distinct({prefix}, 0.1)" for prefix in prefixes)
    ).first()
    n_levels = bisect_right(list(accumulate(n_prefixes)), BROADCAST_ROWS)

    longest_df = keys_df.selectExpr(
        f"{_hex_range_name(prefixes[n_levels - 1])} AS _longest"
    ).distinct()
    levels = ", ".join(
        f"left(_longest, {width})" for width in _RANGE_NAME_WIDTHS[:n_levels]
    )
    # Dynamic partition pruning only applies if the filtering side has a selective predicate.
    ranges_df = longest_df.selectExpr(f"explode(array({levels})) AS _wanted").where(
        F.col("_wanted") >= WHOLE_RANGE
    )
    condition = F.expr(
        f"left({range_column(column)}, {_RANGE_NAME_WIDTHS[n_levels - 1]}) = _wanted"
    )
    return rows.join(F.broadcast(ranges_df.distinct()), condition, "left_semi")


def _hex_range_name(prefix: str) -> str:
    """Return SQL for the range name, hex-encoded so that it is a valid directory name on any file system."""
    return f"concat_ws('', '{WHOLE_RANGE}', hex({prefix}))"


def _prefix_exprs(columns: list[str], step: int | str) -> list[str]:
    """Return SQL for each column's byte prefix. Each step extends one prefix by a byte, in round-robin order."""
    lengths = (
        f"int(({step} + {len(columns) - 1 - index}) DIV {len(columns)})"
        for index in range(len(columns))
    )
    return [
        f"substring(binary(`{name}`), 1, {length})"
        for name, length in zip(columns, lengths, strict=True)
    ]


def _count_ranges(keys_df: DataFrame, once_per_key: bool) -> tuple[int, dict[int, int]]:
    """Estimate the row count and the number of distinct prefix combinations at each step, in a single pass."""
    key_cols = keys_df.columns
    longest_prefixes = (
        F.expr(f"substring(binary(`{name}`), 1, {PREFIX_BYTES})").alias(name)
        for name in key_cols
    )
    n_rows = (
        F.approx_count_distinct(F.xxhash64(*key_cols), 0.1)
        if once_per_key
        else F.count("*")
    )
    counts_df = keys_df.groupBy(*longest_prefixes).agg(n_rows.alias("_n_rows"))
    steps_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, {len(key_cols) * PREFIX_BYTES})) AS _step"
    )
    n_partitions = F.expr(
        f"approx_count_distinct(xxhash64({', '.join(_prefix_exprs(key_cols, '_step'))}), 0.1) AS n_folders"
    )
    stats = (
        steps_df.groupBy("_step")
        .agg(n_partitions, F.sum("_n_rows").alias("n_rows"))
        .collect()
    )
    return stats[0].n_rows if stats else 0, {step: count for step, count, _ in stats}


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Return the size of the largest source table of `rows`. Uses plan statistics, so it triggers no Spark job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
