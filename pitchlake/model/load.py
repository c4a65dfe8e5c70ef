"""The load context and column mapping helpers shared by all merge steps."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from pitchlake.schemas.landing import LandedFrames
from pitchlake.sources.warehouse import Transaction


@dataclass(frozen=True)
class LoadContext:
    """A batch of complete deliveries to load in one transaction.

    Every landed row also carries the `audit_id` of its run. `now` is used for all audit timestamps.
    """

    tables: Transaction
    landed: LandedFrames
    n_deliveries: int
    now: datetime


MergeFunction = Callable[[LoadContext], None]

# An extra check on otherwise valid deliveries. Returns the `delivery_id`, `fault` and `message` of those to reject.
RejectionRule = Callable[[LoadContext], DataFrame]


def to_model(column_mapping: Mapping[str, str]) -> list[str]:
    """Build select expressions that alias landing columns to model columns, given a landing-to-model mapping."""
    return [
        f"`{landing_name}` AS `{model_name}`"
        for landing_name, model_name in column_mapping.items()
    ]


def to_landing(column_mapping: Mapping[str, str]) -> list[str]:
    """Build select expressions that alias model columns to landing columns; the inverse of `to_model`."""
    return [
        f"`{model_name}` AS `{landing_name}`"
        for landing_name, model_name in column_mapping.items()
    ]
