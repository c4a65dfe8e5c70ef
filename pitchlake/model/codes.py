"""The code lookup table, which maps event types and qualifier types to their keys and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.conversions import as_integer
from pitchlake.operators.joins import lookup
from pitchlake.operators.rows import get_first_rows

EVENT_TYPE = "event_type"
QUALIFIER_TYPE = "qualifier_type"


def from_code_list(feed_codes: DataFrame) -> DataFrame:
    """Rename the columns of the provider's code list to match the model schema."""
    return feed_codes.withColumnsRenamed(
        {"code_type": "type", "code_label": "value", "code_note": "description"}
    )


def with_code(
    rows: DataFrame,
    codes: DataFrame,
    code_type: str,
    source_column: str,
    select_expr: str,
) -> DataFrame:
    """Look up the code for the numeric string in `source_column` and add its `select_expr`, or null if unmatched.

    Codes are deduplicated, keeping the lowest `code_id`, so that the join cannot multiply rows.
    """
    unique_codes = get_first_rows(
        codes.where(F.col("type") == code_type), ["source_id"], ["code_id"]
    )
    return lookup(
        rows,
        unique_codes.selectExpr("source_id", select_expr),
        source_id=as_integer(F.col(source_column)),
    )
