"""Skew-tolerant running aggregates over ordered groups.

A window function processes an entire group in a single task. A `Timeline` does so only after a check
that no group exceeds a task's fair share of rows. Otherwise it range-partitions the rows, evaluates
the window within each partition, and carries a partial aggregate from one partition to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pitchlake.operators.joins import attach
from pitchlake.session import materialize

# Set this to split every group above a fixed row count, overriding the fair-share rule.
HOT_GROUP_SETTING = "spark.pitchlake.hotGroupRows"

# Groups up to this size are not worth splitting, regardless of their share of the rows.
SMALL_GROUP_ROWS = 50_000

# Enough hash buckets that one exceeds a task's share only if it contains a group of nearly that size.
_BUCKETS_PER_TASK = 16

_BUCKET_COLUMN = "_stretch"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of `value` over preceding rows.

    `over` aggregates a window, `combine` merges an earlier partial aggregate with a later one, and
    `reach` is the lower bound of the window frame, as a row offset.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    reach: int = Window.unboundedPreceding


def last_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        lambda column, window: F.last(column, ignorenulls=True).over(window),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def previous_row(*columns: Column | str) -> RunningAggregate:
    """Build an aggregate for a struct of `columns` from the previous row; null for a group's first row."""
    return last_non_null(F.struct(*columns))


def total(value: Column) -> RunningAggregate:
    """Build an aggregate for the running sum of the preceding values; 0 if there are none."""
    return RunningAggregate(
        value,
        lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0)),
        lambda earlier, later: F.coalesce(earlier, F.lit(0))
        + F.coalesce(later, F.lit(0)),
    )


def concat_preceding(char: Column, length: int) -> RunningAggregate:
    """Build an aggregate that concatenates the one-character values of up to `length` preceding rows, oldest first."""

    def concat_tail(*parts: Column) -> Column:
        return F.right(F.concat_ws("", *parts), F.lit(length))

    return RunningAggregate(
        char,
        lambda column, window: concat_tail(F.collect_list(column).over(window)),
        concat_tail,
        -length,
    )


def has_skewed_group(
    df: DataFrame, group_cols: Sequence[str], at_most: int | None = None
) -> bool:
    """Return whether any group is too large for a single task.

    Counts `df` unless `at_most`, a known upper bound on the group size, already rules out skew. Pass
    the cheapest DataFrame whose groups are at least as large as those to be ordered, such as the raw input.
    The fair-share rule counts rows by hash bucket, which detects every skewed group without shuffling keys.
    """
    fixed_threshold = df.sparkSession.conf.get(HOT_GROUP_SETTING, None)
    threshold = SMALL_GROUP_ROWS if fixed_threshold is None else int(fixed_threshold)
    if at_most is not None and at_most <= threshold:
        return False
    n_tasks = _task_count(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*group_cols), F.lit(_BUCKETS_PER_TASK * n_tasks))
    counts_df = df.groupBy(
        bucket if fixed_threshold is None else list(group_cols)
    ).count()
    max_count, n_rows = counts_df.agg(F.max("count"), F.sum("count")).first()
    if max_count is None or max_count <= threshold:
        return False
    return fixed_threshold is not None or max_count > n_rows / n_tasks


def _task_count(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered by `order` within each `group`. The ordering must have no ties within a group."""

    _rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    is_split: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        split: bool,
    ) -> Timeline:
        """Create a timeline over `df`. Use `has_skewed_group` to determine `split`."""
        if split:
            # Range bounds are sampled, so materialize the partition ids before anything depends on them.
            partitioned_df = df.repartitionByRange(
                _task_count(df.sparkSession), *group_cols, *order_cols
            )
            df = materialize(
                partitioned_df.withColumn(_BUCKET_COLUMN, F.spark_partition_id())
            )
        return cls(df, group_cols, order_cols, split)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_BUCKET_COLUMN)

    def where(self, condition: Column) -> Timeline:
        return replace(self, _rows=self._rows.where(condition))

    def look_back(self, **aggregates: RunningAggregate) -> Timeline:
        """Add one column per keyword, aggregating the group's preceding rows and excluding the current row."""
        partition_cols = [*self.group, _BUCKET_COLUMN] if self.is_split else self.group
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self._rows.withColumns(
            {
                name: agg.over(agg.value, window.rowsBetween(agg.reach, -1))
                for name, agg in aggregates.items()
            }
        )
        return replace(
            self,
            _rows=self._with_earlier_stretches(df, aggregates) if self.is_split else df,
        )

    def _with_earlier_stretches(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        partition_cols = [*self.group, _BUCKET_COLUMN]
        inclusive_exprs = [
            agg.combine(F.col(name), agg.value).alias(name)
            for name, agg in aggregates.items()
        ]
        partials_df = df.groupBy(*partition_cols).agg(
            F.max_by(F.struct(*inclusive_exprs), F.struct(*self.order)).alias("_end")
        )

        window = Window.partitionBy(*self.group).orderBy(_BUCKET_COLUMN)
        carryover_exprs = [
            agg.over(F.col("_end")[name], window.rowsBetween(agg.reach, -1)).alias(name)
            for name, agg in aggregates.items()
        ]
        carryover_df = partials_df.select(
            *partition_cols,
            F.struct(*carryover_exprs).alias("_carried"),
            F.row_number().over(window).alias("_piece_no"),
        ).where("_piece_no > 1")

        # Only one group can cross each partition boundary, so this broadcasts at most one row per shuffle partition.
        joined_df = attach(
            df, F.broadcast(carryover_df.drop("_piece_no")), partition_cols
        )
        return joined_df.withColumns(
            {
                name: agg.combine(F.col("_carried")[name], F.col(name))
                for name, agg in aggregates.items()
            }
        ).drop("_carried")
