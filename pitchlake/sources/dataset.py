"""Readers for a data directory containing one `<table>.parquet` file or directory per input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.schemas.landing import LANDING_TABLES, LandedFrames, LandingTable
from pitchlake.schemas.table import Table


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_landing_tables(
    spark: SparkSession, data_dir: str, *tables: LandingTable
) -> LandedFrames:
    """Read the given landing tables, or all four if none are specified."""
    return {
        table: read_table(spark, data_dir, table) for table in tables or LANDING_TABLES
    }
