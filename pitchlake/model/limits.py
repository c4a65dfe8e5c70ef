"""Maximum lengths of a model's text columns. They default to the declared limits and can only be widened."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from pitchlake.model.audit import named_run
from pitchlake.schemas.landing import DECLARED_LIMITS, Limits
from pitchlake.schemas.model import TEXT_LIMIT
from pitchlake.sources.warehouse import Snapshot, Warehouse

# The run name recorded in the audit table when limits change.
RUN_NAME = "widening of text limits"


def get_text_limits(tables: Snapshot) -> Limits:
    """Return the current maximum length of every length-limited landing column."""
    overrides = (
        []
        if tables.is_blank(TEXT_LIMIT)
        else tables.read(TEXT_LIMIT).drop("audit_id").collect()
    )
    return {**DECLARED_LIMITS, **dict(overrides)}


def widen_limits(warehouse: Warehouse, limits: Limits) -> None:
    """Apply `limits` to all later loads. Raise `ValueError` for an unknown column or a narrower limit."""
    current_limits = get_text_limits(warehouse.snapshot())
    if unknown_columns := limits.keys() - current_limits.keys():
        raise ValueError(
            f"these columns have no limit: {', '.join(sorted(unknown_columns))}"
        )
    if narrowed_columns := [
        column for column, limit in limits.items() if limit < current_limits[column]
    ]:
        raise ValueError(
            f"stored values might not fit the narrower limits of {', '.join(narrowed_columns)}"
        )
    if widened := {
        column: limit
        for column, limit in limits.items()
        if limit > current_limits[column]
    }:
        rows = warehouse.spark.createDataFrame(
            pa.table({"column_name": [*widened], "max_length": [*widened.values()]})
        )
        with named_run(warehouse, RUN_NAME) as (tables, run):
            tables.write(
                TEXT_LIMIT, rows.withColumn("audit_id", F.lit(run.audit_id)).coalesce(1)
            )
