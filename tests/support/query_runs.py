"""Helpers for running queries end to end in tests."""

from __future__ import annotations

from collections import defaultdict
from contextlib import AbstractContextManager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pitchlake.operators.key_ranges import LARGE_TABLE_SETTING
from pitchlake.operators.propagation import TASK_GRAPH_SETTING
from pitchlake.operators.timeline import HOT_GROUP_SETTING
from pitchlake.queries import catalog
from tests.support.rows import collect_dicts

# Used with the "tangled" dataset to force every operator onto its large-input code path.
LARGE_INPUT_SETTINGS = {
    HOT_GROUP_SETTING: "1",
    TASK_GRAPH_SETTING: "25",
    LARGE_TABLE_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Identifies the query a session is running. Streaming micro-batch sessions inherit it.
_QUERY_SETTING = "spark.pitchlake.test.query"
_write_plans: dict[str, list[str]] = defaultdict(list)


class QueryRun(NamedTuple):
    """A query's result rows and physical plan. In large-input mode, `plan` also includes each preceding write's plan."""

    rows: list[dict]
    plan: str


def capture_write_plans() -> AbstractContextManager:
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if name := writer._df.sparkSession.conf.get(_QUERY_SETTING, None):
            _write_plans[name].append(_get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    return patch.object(DataFrameWriter, "parquet", record_and_write)


def run_query(
    spark: SparkSession, name: str, data_dir: str, as_if_large: bool
) -> QueryRun:
    """Run a query in a new session to isolate its configuration and temporary views."""
    session = spark.newSession()
    for setting, value in (
        (LARGE_INPUT_SETTINGS | {_QUERY_SETTING: name}).items() if as_if_large else ()
    ):
        session.conf.set(setting, value)
    result_df = catalog()[name](session, data_dir)
    return QueryRun(
        collect_dicts(result_df),
        "\n".join(
            [
                _get_physical_plan(result_df),
                *(_write_plans.pop(name, ()) if as_if_large else ()),
            ]
        ),
    )


def _get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()
