"""Strict parsers for feed strings. Each returns null unless the input exactly matches the expected format.

Spark's casts alone are too lenient for validation: they trim whitespace and accept '+5', '1e3' or a bare year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.schemas.table import DATE, INTEGER, DECIMAL, TIMESTAMP_NTZ

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def as_integer(text: Column) -> Column:
    """Parse an integer of up to nine digits with an optional minus sign."""
    return _null_unless_matches(text, "-?[0-9]{1,9}").try_cast(INTEGER)


def as_number(text: Column) -> Column:
    """Parse a plain decimal, rounding half up to six decimal places."""
    return _null_unless_matches(text, r"-?[0-9]{1,11}(?:\.[0-9]+)?").try_cast(DECIMAL)


def as_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp without a time zone, using 'T' or a space as the separator."""
    return _null_unless_matches(
        text, _DATE_PATTERN + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
    ).try_cast(TIMESTAMP_NTZ)


def as_hyphenated_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH-mm-ss` timestamp, the format of document timestamps in the results feed."""
    validated = _null_unless_matches(
        text, _DATE_PATTERN + " [0-9]{2}-[0-9]{2}-[0-9]{2}"
    )
    return F.regexp_replace(validated, "-(..)-(..)$", ":$1:$2").try_cast(TIMESTAMP_NTZ)


def as_date(text: Column) -> Column:
    """Parse a `yyyy-M-d` date."""
    return _null_unless_matches(
        text, _YEAR_PATTERN + "-[0-9]{1,2}-[0-9]{1,2}"
    ).try_cast(DATE)


def null_if(column: str, sentinel: str) -> Column:
    """Replace a feed's missing-value sentinel with null."""
    return F.when(F.col(column) != sentinel, F.col(column))
