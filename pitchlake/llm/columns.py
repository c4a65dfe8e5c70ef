"""Column expressions shared by multiple operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(column: Column | str = "text") -> Column:
    """Sanitize input text for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))
