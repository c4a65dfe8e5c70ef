"""The scratch warehouses in which queries run their jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pitchlake.plans import migrate
from pitchlake.schemas.landing import LANDING_TABLES
from pitchlake.schemas.table import Table
from pitchlake.session import scratch_folder
from pitchlake.sources.dataset import table_path
from pitchlake.sources.warehouse import Warehouse

# Number of commits used to process a backlog: an initial load, then an incremental merge.
NUM_BATCHES = 2


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse seeded with copies of the given model tables."""
    warehouse = create_scratch_warehouse(spark)
    migrate.import_tables(warehouse, migrate.read_export(spark, data_dir, *tables))
    return warehouse


def clone_landing_area(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a landing area as a copy-on-write clone of the four landing tables."""
    landing_area = create_scratch_warehouse(spark)
    with landing_area.transaction() as txn:
        for table in LANDING_TABLES:
            txn.adopt(table, table_path(data_dir, table))
    return landing_area
