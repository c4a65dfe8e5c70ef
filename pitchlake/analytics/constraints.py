"""Unique key, foreign key and maximum length constraint checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.current import get_current_events, get_current_qualifiers
from pitchlake.functions.conversions import as_integer
from pitchlake.functions.names import strip_uid_prefix
from pitchlake.model.codes import EVENT_TYPE, QUALIFIER_TYPE, with_code
from pitchlake.operators.joins import lookup
from pitchlake.operators.rows import union_all, filter_not_null
from pitchlake.schemas.landing import LANDED_MATCHES, LandedFrames, LandingTable
from pitchlake.schemas.model import MODEL_TABLES
from pitchlake.schemas.table import names
from pitchlake.sources.warehouse import Snapshot


def find_key_conflicts(landed: LandedFrames, feed_codes: DataFrame) -> DataFrame:
    """Return keys that map to more than one distinct record. Null keys and exact duplicates are not conflicts.

    Records are compared within a delivery, since a later delivery may update them. Unprefixed match ids
    and codes are compared across the whole table, because they are the join keys for events.
    """
    conflicts = [
        _find_conflicting_variants(
            entity.name, df, F.col(entity.key), names(entity.fields), "delivery_id"
        )
        for table, df in landed.items()
        for entity in table.entities
        if entity.fields
    ]
    conflicts.append(
        _find_conflicting_variants(
            "bare_match_id", landed[LANDED_MATCHES], strip_uid_prefix("g_id"), ["g_id"]
        )
    )
    conflicts.append(
        _find_conflicting_variants(
            "code", feed_codes, F.expr("code_type || '|' || source_id"), ["code_id"]
        )
    )
    return union_all(conflicts).select(
        "check_name", "delivery_id", "key_value", "n_variants"
    )


def _find_conflicting_variants(
    check_name: str, df: DataFrame, key: Column, value_cols: list[str], *scope_cols: str
) -> DataFrame:
    variants = filter_not_null(
        df.select(*scope_cols, key.alias("key_value"), *value_cols), "key_value"
    ).distinct()
    variant_counts = variants.groupBy(*scope_cols, "key_value").agg(
        F.count("*").alias("n_variants")
    )
    return variant_counts.where("n_variants > 1").withColumn(
        "check_name", F.lit(check_name)
    )


def find_foreign_key_violations(
    table_name: str, df: DataFrame, row_key: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a table's non-null foreign keys that have no parent row, scanning the table only once.

    `parents` maps each foreign key column to a single-column DataFrame of unique parent keys.
    """
    for column, parent_keys in parents.items():
        df = lookup(
            df,
            parent_keys.toDF("key").withColumn(f"has_{column}", F.lit(True)),
            key=column,
        )
    stack_args = ", ".join(
        f"'{column}', IF(has_{column}, NULL, {column})" for column in parents
    )
    unpivoted = df.selectExpr(
        f"'{table_name}' AS child_table",
        f"{row_key} AS row_key",
        f"stack({len(parents)}, {stack_args}) AS (key_column, missing_key)",
    )
    return filter_not_null(unpivoted, "missing_key")


def find_model_foreign_key_violations(snapshot: Snapshot) -> DataFrame:
    """Run `find_foreign_key_violations` on all declared foreign keys. Membership rows are identified by player key."""
    parent_keys = {
        table.name: snapshot.read(table).select(table.surrogate)
        for table in MODEL_TABLES
        if table.surrogate
    }
    return union_all(
        find_foreign_key_violations(
            table.name, snapshot.read(table), table.surrogate or table.key[0], parents
        )
        for table in MODEL_TABLES
        if (
            parents := {
                field.name: parent_keys[field.parent]
                for field in table.fields
                if field.parent in parent_keys
            }
        )
    )


def find_length_violations(landed: LandedFrames) -> DataFrame:
    """Report landed values that exceed their model column's maximum length, measured in code points."""
    return union_all(
        _find_table_length_violations(table, df) for table, df in landed.items()
    ).distinct()


def _find_table_length_violations(table: LandingTable, df: DataFrame) -> DataFrame:
    bounded_fields = [field for field in table.fields if field.limit]
    stack_args = ", ".join(
        f"'{field.name}', {field.limit}, length({field.name})"
        for field in bounded_fields
    )
    # Prefilter on byte length, which is an upper bound on code points and doesn't require scanning the string.
    candidates = df.where(
        " OR ".join(
            f"octet_length({field.name}) > {field.limit}" for field in bounded_fields
        )
    )
    return candidates.selectExpr(
        f"'{table.name}' AS landed_table",
        "delivery_id",
        "row_no",
        f"stack({len(bounded_fields)}, {stack_args}) AS (field_name, max_length, actual_length)",
    ).where("actual_length > max_length")


def unknown_codes(landed_events: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the raw type ids of current events and qualifiers that have no matching code, with usage counts."""
    dfs_by_code_type = {
        EVENT_TYPE: get_current_events(landed_events).withColumnRenamed(
            "type_id", "raw_id"
        ),
        QUALIFIER_TYPE: get_current_qualifiers(
            landed_events, "g_uid"
        ).withColumnRenamed("qualifier_id", "raw_id"),
    }
    unmatched = union_all(
        with_code(filter_not_null(df, "raw_id"), codes, code_type, "raw_id", "code_id")
        .where("code_id IS NULL")
        .select(F.lit(code_type).alias("code_type"), "raw_id", "g_uid", "delivery_id")
        for code_type, df in dfs_by_code_type.items()
    )
    return unmatched.groupBy("code_type", "raw_id").agg(
        F.when(as_integer(F.col("raw_id")).isNull(), "not_integer")
        .otherwise("unlisted")
        .alias("reason"),
        F.count("*").alias("n_rows"),
        F.count_distinct("g_uid").alias("n_matches"),
        F.max("delivery_id").alias("last_delivery"),
    )
