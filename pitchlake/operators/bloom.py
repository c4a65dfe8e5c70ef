"""Semi-joins and anti-joins that avoid shuffling a large DataFrame when the join keys are too many to broadcast.

The keys are aggregated into a split-block Bloom filter (Putze, Sanders and Singler, WEA 2007), stored as a DataFrame
with one row per block. Each key hashes to one block and sets one bit in each of its words. Only rows that pass the
filter are shuffled for the exact join, so a false positive costs time but never changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.joins import BROADCAST_ROWS, attach
from pitchlake.session import materialize

# Config key for the maximum number of keys, or Bloom filter blocks, to broadcast.
BROADCAST_SETTING = "spark.pitchlake.keyFilterRows"

# The false positive rate is about 0.1% at the target number of keys per block, and about a third at the maximum.
KEYS_PER_BLOCK, MOST_KEYS_PER_BLOCK = 32, 128

_BIT_MASK_EXPRS = {
    f"word_{word}": f"shiftleft(1L, int(shiftright(key_hash, {6 * word}) & 63))"
    for word in range(8)
}


def filter_with_bloom(
    df: DataFrame, key_exprs: Sequence[Column], keys: DataFrame, n_keys: int, how: str
) -> DataFrame:
    """Return the rows whose `key_exprs` are ('left_semi') or are not ('left_anti') in `keys`, using null-safe equality.

    `key_exprs` must match the column types of `keys`, which has `n_keys` rows. Keys within the broadcast limit are
    broadcast directly. Up to MOST_KEYS_PER_BLOCK times that limit, a Bloom filter is broadcast instead, and an
    anti-join scans `df` twice. Beyond that, the filter would pass most rows, so a shuffle join is used. Columns of
    `df` may have any names.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"not a filtering join: {how}")
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_ROWS))
    )
    if n_keys <= broadcast_limit:
        return _join_null_safe(df, key_exprs, F.broadcast(keys), how)
    if n_keys > broadcast_limit * MOST_KEYS_PER_BLOCK:
        return _join_null_safe(df, key_exprs, keys, how)
    candidates, non_matches = split_by_bloom_filter(
        df, key_exprs, keys, min(-(-n_keys // KEYS_PER_BLOCK), broadcast_limit)
    )

    # Use an outer join, since the optimizer would push a semi-join or anti-join below the Bloom filter.
    packed = candidates.select(
        F.struct("*").alias("row"),
        *(expr.alias(f"key_{i}") for i, expr in enumerate(key_exprs)),
    )
    join_key = packed.columns[1:]
    joined = attach(
        packed,
        keys.toDF(*join_key).distinct().withColumn("is_listed", F.lit(True)),
        join_key,
    )
    if how == "left_semi":
        return joined.where("is_listed").select("row.*")
    return non_matches.union(joined.where("is_listed IS NULL").select("row.*"))


def split_by_bloom_filter(
    df: DataFrame, key_exprs: Sequence[Column], keys: DataFrame, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key_exprs` are possibly in `keys` and definitely not in it."""
    if [dtype for _, dtype in df.select(*key_exprs).dtypes] != [
        dtype for _, dtype in keys.dtypes
    ]:
        raise TypeError(
            "values and keys must have the same types, or equal ones would hash apart"
        )
    block_index = F.pmod(F.xxhash64("key_hash"), F.lit(n_blocks))
    word_aggs = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in _BIT_MASK_EXPRS.items()
    )
    bloom_filter = materialize(
        keys.selectExpr("xxhash64(*) AS key_hash")
        .groupBy(block_index.alias("block"))
        .agg(*word_aggs)
    )

    hashed = df.select(
        F.struct("*").alias("row"), F.xxhash64(*key_exprs).alias("key_hash")
    )
    probed = hashed.join(
        F.broadcast(bloom_filter), block_index == F.col("block"), "left"
    )
    might_contain = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_EXPRS.items()
    )
    return probed.where(might_contain).select("row.*"), probed.where(
        f"({might_contain}) IS NOT TRUE"
    ).select("row.*")


def _join_null_safe(
    df: DataFrame, key_exprs: Sequence[Column], keys: DataFrame, how: str
) -> DataFrame:
    unique_prefix = "_" * max(map(len, df.columns))
    key_aliases = [f"{unique_prefix}{i}" for i in range(len(keys.columns))]
    join_conditions = [
        expr.eqNullSafe(F.col(alias))
        for expr, alias in zip(key_exprs, key_aliases, strict=True)
    ]
    return df.join(keys.toDF(*key_aliases), join_conditions, how)
