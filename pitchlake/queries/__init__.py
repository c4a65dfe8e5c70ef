"""All jobs and reports, exposed as functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` contains the input tables as `<table>.parquet` and is read-only. A query that loads or modifies
tables does so in a new warehouse under `spark.checkpoint.dir` and reports the resulting contents.
Where a result is expressible in SQL, `sql/<query>.sql` has the DuckDB equivalent, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from pitchlake.queries import football, loads, quality, streams

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files(__name__) / "sql"


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (loads, quality, football, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(name: str) -> str | None:
    """Return the SQL statement equivalent to the query, apart from generated keys, or None if there is none."""
    sql_file = _SQL_DIR / f"{name}.sql"
    return with_shared_sql(sql_file.read_text()) if sql_file.is_file() else None


def with_shared_sql(statement: str) -> str:
    """Prepend the shared CTEs, such as `current_events`, to a statement."""
    return (
        f"{(_SQL_DIR / 'current_rows.sql').read_text()}SELECT * FROM (\n{statement}\n)"
    )
