"""Create the model tables and migrate an export of an existing model into them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.analytics.operations import run_status
from pitchlake.functions.names import infer_feed
from pitchlake.functions.times import utc_to_instant
from pitchlake.model.codes import from_code_list
from pitchlake.model.imported import register_import_snapshot
from pitchlake.model.keys import get_supplied_uids
from pitchlake.operators.joins import lookup
from pitchlake.operators.key_ranges import partition_by_key_range
from pitchlake.schemas import inputs, model
from pitchlake.schemas.inputs import STORED_KEYS
from pitchlake.schemas.landing import LandedFrames
from pitchlake.schemas.model import EVENT_FOREIGN_KEYS, EVENT_DIMENSIONS, MODEL_TABLES
from pitchlake.schemas.table import Table
from pitchlake.session import run_in_parallel
from pitchlake.sources.dataset import read_tables
from pitchlake.sources.warehouse import Warehouse


def import_tables(
    warehouse: Warehouse, dfs_by_table: Mapping[Table, DataFrame]
) -> None:
    """Create the given tables from their DataFrames, preserving keys. Existing tables are skipped.

    The rows remain queryable as `imported_<table>`, from which a withdrawal or restoration recovers them.
    """
    with warehouse.transaction() as txn:

        def create_table(table: Table, df: DataFrame) -> None:
            df = df.withColumn(model.WAS_IMPORTED_FIELD.name, F.lit(True))
            txn.replace(
                table,
                (
                    partition_by_key_range(df, df.select(*table.ranged_by))
                    if table.ranged_by
                    else df
                ),
            )
            register_import_snapshot(txn, table)

        new_tables = {
            table: df for table, df in dfs_by_table.items() if not txn.exists(table)
        }
        run_in_parallel(
            txn.spark,
            [partial(create_table, table, df) for table, df in new_tables.items()],
        )


def create_model(
    warehouse: Warehouse, dfs_by_table: Mapping[Table, DataFrame] | None = None
) -> None:
    """Create the ten model tables, empty unless provided in `dfs_by_table`, and register them as SQL views."""
    import_tables(
        warehouse,
        {table: table.empty(warehouse.spark) for table in MODEL_TABLES}
        | dict(dfs_by_table or {}),
    )
    warehouse.snapshot().register_views(MODEL_TABLES)


def read_export(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    """Read the given model tables from the export in `data_dir`, or all exported tables if none are given."""
    sources = {
        **{
            table: (partial(exported_dimension, table=table), STORED_KEYS)
            for table in EVENT_DIMENSIONS
        },
        model.CODE: (from_code_list, inputs.FEED_CODES),
        model.EVENT: (_convert_exported_events, inputs.STORED_EVENTS),
        model.QUALIFIER: (
            _convert_exported_qualifiers,
            inputs.STORED_QUALIFIERS,
            inputs.STORED_EVENTS,
        ),
        model.AUDIT: (_convert_exported_runs, inputs.RUN_LOG),
        model.ORPHAN_LEDGER: (model.ORPHAN_LEDGER.conform, inputs.STORED_LEDGER),
    }
    return {
        table: convert(*read_tables(spark, data_dir, *source_tables))
        for table, (convert, *source_tables) in sources.items()
        if not tables or table in tables
    }


def exported_dimension(stored_keys: DataFrame, table: Table) -> DataFrame:
    """Return the surrogate key and uid of each team, player or match. An export contains no other attributes."""
    dimension_df = stored_keys.where(F.col("dim_name") == table.name)
    return dimension_df.selectExpr(
        f"dim_key AS {table.surrogate}", f"src_uid AS {table.key[0]}"
    )


def _convert_exported_events(stored_events: DataFrame) -> DataFrame:
    return stored_events.selectExpr(
        "* EXCEPT (event_id)",
        "event_key AS event_id",
        "e_uid AS src_event_uid",
        "event_id AS src_event_id",
        "type_key AS type_id",
        "event_version AS version",
        "event_min AS min",
        "event_sec AS sec",
        *(
            f"{foreign_key.dimension.name}_key AS {foreign_key.key_column}"
            for foreign_key in EVENT_FOREIGN_KEYS
        ),
    )


def _convert_exported_qualifiers(
    stored_qualifiers: DataFrame, stored_events: DataFrame
) -> DataFrame:
    event_uids_df = stored_events.selectExpr("event_key", "e_uid AS src_event_uid")
    return lookup(stored_qualifiers, event_uids_df, event_key="event_key").selectExpr(
        "* EXCEPT (qualifier_id)",
        "qualifier_key AS qualifier_id",
        "q_uid AS src_qualifier_uid",
        "qualifier_id AS src_qualifier_id",
        "code_key AS qualifier_code_id",
        "q_value AS value",
        "event_key AS event_id",
    )


def _convert_exported_runs(run_log: DataFrame) -> DataFrame:
    """Convert a log of status changes to audit rows. Timestamps are assumed to be UTC."""
    return run_status(run_log).withColumns(
        {
            "status": F.col("run_status"),
            "message": F.col("error_text"),
            "feed": infer_feed(F.col("file_name")),
            "start_tms": utc_to_instant("start_tms"),
            "end_tms": utc_to_instant("end_tms"),
        }
    )


def extend_key_table(warehouse: Warehouse, landed: LandedFrames) -> int:
    """Add new teams, players and matches from `landed` to the exported key table and return the number added.

    This supports systems that still share that table. New surrogate keys are greater than all existing
    ones and increase with the first delivery of their uid. The ordering uses a distributed range sort.
    """
    with warehouse.transaction() as txn:
        new_uids_df = get_supplied_uids(landed).join(
            txn.read(STORED_KEYS), ["dim_name", "src_uid"], "left_anti"
        )
        sorted_df = new_uids_df.orderBy("first_delivery", "dim_name", "src_uid")
        txn.write(STORED_KEYS, txn.with_new_keys(STORED_KEYS, sorted_df))
        return txn.n_written(STORED_KEYS)
