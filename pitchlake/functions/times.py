"""Time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.schemas.table import TIMESTAMP_NTZ

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    return datetime.now(UTC)


def utc_literal(moment: datetime) -> Column:
    """`moment` as UTC wall-clock time. Unlike `current_timestamp()` it is the same in every action."""
    return F.lit(moment.astimezone(UTC).replace(tzinfo=None).isoformat()).cast(
        TIMESTAMP_NTZ
    )


def seconds_between(start: str, end: str) -> Column:
    """`end` minus `start` in seconds, with fractions."""
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(18,6)) AS DOUBLE)")


def utc_to_instant(column: str) -> Column:
    """The instant that a UTC wall-clock time stands for."""
    return F.expr(f"timestamp_seconds(CAST({column} - {_EPOCH} AS DECIMAL(18,6)))")


def instant_to_utc(column: str) -> Column:
    """The UTC wall-clock time of an instant."""
    return F.expr(f"{_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({column})")
