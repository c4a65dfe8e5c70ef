"""Upsert with change detection, used to maintain every dimension table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.times import utc_literal
from pitchlake.operators.joins import attach
from pitchlake.operators.timeline import Timeline, last_non_null

# Within a delivery, a source row without details is applied before one with details.
_ORDER = ("delivery_id", "has_details")

# Audit timestamps and lineage columns, derived from the stored row and the aggregated source rows.
_AUDIT_COLUMN_EXPRS = {
    "insert_tms": "IF(stored IS NULL, now, stored.insert_tms)",
    "insert_audit_id": "IF(stored IS NULL, first_offer.audit_id, stored.insert_audit_id)",
    "update_tms": "IF(last_update IS NULL, stored.update_tms, now)",
    "update_audit_id": "IF(last_update IS NULL, stored.update_audit_id, last_update.audit_id)",
    "updated_by": "greatest(last_update.delivery_id, stored.updated_by)",
    "n_updates": "n_new_updates + coalesce(stored.n_updates, 0)",
    # A migrated row predates all deliveries, so its first_delivery stays null.
    "first_delivery": """IF(stored IS NULL OR first_offer.delivery_id < stored.first_delivery,
                            first_offer.delivery_id, stored.first_delivery)""",
    "last_delivery": "greatest(last_offer.delivery_id, stored.last_delivery)",
    "last_row_no": "IF(last_offer.delivery_id <= stored.last_delivery, stored.last_row_no, last_offer.row_no)",
    "is_changed": "stored IS NULL OR n_new_updates > 0",
}


@dataclass(frozen=True)
class _ColumnSet:
    """Columns that are overwritten together by source rows that satisfy the `offered` predicate.

    `set_by` is the target column that records the delivery that last overwrote them.
    """

    name: str
    columns: Sequence[str]
    offered: str
    set_by: str

    def packed(self, prefix: str = "") -> str:
        return (
            "struct("
            + ", ".join(f"{prefix}`{column}` AS `{column}`" for column in self.columns)
            + ")"
        )

    def in_effect(self) -> str:
        """Return SQL for the source values; null if there are none or they are not newer than the stored values."""
        return f"IF({self.offered} AND coalesce(delivery_id > stored.{self.set_by}, true), {self.packed()}, NULL)"


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    detail_cols: Sequence[str],
    now: datetime,
    split: bool = False,
    untracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert multiple deliveries at once, with the same result as applying them sequentially.

    `source_df` has one row per key, delivery and `has_details`, with its `row_no` and `audit_id`. A
    source row overwrites `value_cols`, including with nulls; it overwrites `detail_cols` only if
    `has_details` is true. A row that changes nothing does not count as an update, and one older than
    the stored row overwrites nothing. `untracked_cols` are overwritten like `value_cols`, but are
    excluded from change detection. Set `split` if a key has too many source rows for a single task.

    Returns the new state of every key in `source_df`, with `is_changed` set for inserted or updated rows.
    Other target columns, such as the surrogate key, are preserved, and are null for new keys.
    """
    all_column_sets = (
        _ColumnSet("values", value_cols, offered="true", set_by="last_delivery"),
        _ColumnSet(
            "details", detail_cols, offered="has_details", set_by="details_delivery"
        ),
    )
    column_sets = [col_set for col_set in all_column_sets if col_set.columns]
    if not detail_cols:
        source_df = source_df.withColumn("has_details", F.lit(False))

    versions_df = attach(
        source_df, target_df.selectExpr(*key_cols, "struct(*) AS stored"), key_cols
    ).selectExpr(
        *(*key_cols, *_ORDER, *untracked_cols, "row_no", "audit_id", "stored"),
        *(f"{col_set.in_effect()} AS new_{col_set.name}" for col_set in column_sets),
    )
    summary_df = _aggregate_by_key(
        _mark_updates(Timeline.of(versions_df, key_cols, _ORDER, split), column_sets),
        key_cols,
        column_sets,
        untracked_cols,
    )

    exprs = {column: f"stored.`{column}`" for column in target_df.columns} | {
        column: column for column in key_cols
    }
    for col_set in column_sets:
        last_col = f"last_{col_set.name}"
        exprs |= {
            column: f"IF({last_col} IS NULL, stored.`{column}`, {last_col}.new.`{column}`)"
            for column in col_set.columns
        }
        exprs[col_set.set_by] = (
            f"coalesce({last_col}.delivery_id, stored.{col_set.set_by})"
        )
    for col_name in untracked_cols:
        exprs[col_name] = (
            f"IF(last_offer.delivery_id <= stored.last_delivery, stored.{col_name}, last_offer.{col_name})"
        )
    projections = [
        f"{expr} AS `{column}`"
        for column, expr in (exprs | _AUDIT_COLUMN_EXPRS).items()
    ]
    return summary_df.withColumn("now", utc_literal(now)).selectExpr(*projections)


def _mark_updates(timeline: Timeline, column_sets: Sequence[_ColumnSet]) -> DataFrame:
    """Add `is_update`, which is true if the key already existed and the source row changes its values."""
    with_previous = timeline.look_back(
        earlier_delivery=last_non_null(F.col("delivery_id")),
        **{
            f"old_{col_set.name}": last_non_null(F.col(f"new_{col_set.name}"))
            for col_set in column_sets
        },
    )
    # Struct comparison treats null fields as equal.
    has_changed = " OR ".join(
        f"new_{col_set.name} != coalesce(old_{col_set.name}, {col_set.packed('stored.')})"
        for col_set in column_sets
    )
    key_exists = "stored IS NOT NULL OR earlier_delivery IS NOT NULL"
    return with_previous.rows.selectExpr(
        "*", f"({key_exists}) AND ({has_changed}) AS is_update"
    )


def _aggregate_by_key(
    versions_df: DataFrame,
    key_cols: Sequence[str],
    column_sets: Sequence[_ColumnSet],
    untracked_cols: Sequence[str],
) -> DataFrame:
    """Aggregate each key's first and last source rows, its updates, and the latest values of each column set."""
    order_sql = ", ".join(_ORDER)
    aggregates = [
        "any_value(stored) AS stored",
        f"min(struct({order_sql}, audit_id)) AS first_offer",
        f"max(struct({', '.join([order_sql, 'row_no', *untracked_cols])})) AS last_offer",
        f"max(struct({order_sql}, audit_id)) FILTER (WHERE is_update) AS last_update",
        "count_if(is_update) AS n_new_updates",
    ]
    for col_set in column_sets:
        new_col = f"new_{col_set.name}"
        aggregates.append(
            f"max(struct({order_sql}, {new_col} AS new)) FILTER (WHERE {new_col} IS NOT NULL) AS last_{col_set.name}"
        )
    return versions_df.groupBy(*key_cols).agg(*map(F.expr, aggregates))
