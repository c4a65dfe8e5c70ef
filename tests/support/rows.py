"""Helpers for building small test DataFrames and comparing rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pitchlake.schemas import table as types
from pitchlake.schemas.table import Table

_ARROW_TYPES = {
    types.STRING: pa.string(),
    types.INTEGER: pa.int32(),
    types.LONG: pa.int64(),
    types.DECIMAL: pa.decimal128(18, 6),
    types.BOOLEAN: pa.bool_(),
    types.DATE: pa.date32(),
    types.TIMESTAMP_NTZ: pa.timestamp("us"),
    types.BINARY: pa.binary(),
    types.TIMESTAMP_LTZ: pa.timestamp("us", "UTC"),
}


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), pa.schema([(f.name, _ARROW_TYPES[f.type]) for f in table.fields])
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with `table`'s schema. Columns missing from a row default to null."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as one tuple per row, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.selectExpr(*columns))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], generated_keys: Iterable[str] = ()
) -> None:
    """Assert multiset equality on all columns of `actual` except `generated_keys`, with a tolerance for floats."""
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = [column for column in actual[0] if column not in generated_keys]
    float_columns = [
        column
        for column in columns
        if any(isinstance(row[column], float) for row in actual)
    ]
    exact_columns = [column for column in columns if column not in float_columns]

    def get_row_key(row: dict) -> tuple:
        return tuple(row[column] for column in exact_columns)

    actual_counts = Counter(map(get_row_key, actual))
    expected_counts = Counter(map(get_row_key, expected))
    unexpected = sorted(actual_counts - expected_counts, key=str)[:3]
    missing = sorted(expected_counts - actual_counts, key=str)[:3]
    assert (
        not unexpected
    ), f"columns {exact_columns}\nunexpected {unexpected}\nmissing {missing}"

    expected_by_key = {get_row_key(row): row for row in expected}
    for row in actual:
        for column in float_columns:
            value = row[column]
            expected_value = expected_by_key[get_row_key(row)][column]
            is_close = (
                value is expected_value
                if None in (value, expected_value)
                else math.isclose(value, expected_value, abs_tol=1e-12)
            )
            assert is_close, f"{column} is {value}, not {expected_value}, in {row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows decoded by the Parquet scans in `df`'s plan after predicate pushdown."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
