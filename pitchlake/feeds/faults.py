"""Delivery validation checks. A fault always rejects the whole delivery and never fails the job."""

from __future__ import annotations

from collections.abc import Iterable
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.conversions import as_integer
from pitchlake.operators.rows import count_distinct_bitmap, union_all, filter_not_null
from pitchlake.schemas.landing import (
    FILE_TIMESTAMP,
    LANDED_TEAMS,
    Entity,
    LandedFrames,
    LandingTable,
    Limits,
)
from pitchlake.schemas.table import STRING, TIMESTAMP_NTZ, Field, names


class FaultType(IntEnum):
    """Fault types in priority order. If a delivery has several, only the first is reported."""

    MALFORMED = 1
    MISSING = 2
    BAD_VALUE = 3
    TOO_LONG = 4
    CONFLICT = 5

    @property
    def label(self) -> str:
        return self.name.lower()

    def when(self, condition: Column, message: str) -> Column:
        """Return a finding of this type where `condition` is true, else null. The most severe finding sorts first."""
        return F.when(condition, f"{self.value}|{self.label}|{message}")


def check_missing_values(columns: Iterable[str], prefix: str = "") -> list[Column]:
    return [
        FaultType.MISSING.when(F.isnull(prefix + name), f"a row has no {name}")
        for name in columns
    ]


def check_unparseable_value(field: Field, prefix: str) -> Column:
    """Return a finding where the raw value in the `prefix` column is non-null but was cast to null."""
    cast_failed = F.expr(f"{prefix}{field.name} IS NOT NULL AND {field.name} IS NULL")
    return FaultType.BAD_VALUE.when(
        cast_failed, f"{field.name} cannot be read as {field.type}"
    )


def check_integer_codes(columns: Iterable[str]) -> list[Column]:
    return [
        FaultType.BAD_VALUE.when(
            F.isnotnull(name) & as_integer(F.col(name)).isNull(),
            f"{name} is no integer",
        )
        for name in columns
    ]


def check_max_lengths(fields: Iterable[Field], limits: Limits) -> list[Column]:
    return [
        FaultType.TOO_LONG.when(
            F.expr(f"length({name}) > {limits[name]}"),
            f"{name} exceeds {limits[name]} characters",
        )
        for name in names(field for field in fields if field.limit)
    ]


def check_key_conflicts(table: LandingTable, df: DataFrame) -> list[DataFrame]:
    """Return, per delivery, a finding if rows with the same key conflict, and the distinct record count `n_keys`."""
    return [_check_entity_conflicts(table, entity, df) for entity in table.entities]


def _check_entity_conflicts(
    table: LandingTable, entity: Entity, df: DataFrame
) -> DataFrame:
    fields_struct_sql = f"struct({', '.join(names(entity.fields))})"
    has_conflict_sql = (
        f"min({fields_struct_sql}) != max({fields_struct_sql})"
        if entity.fields
        else "false"
    )
    per_key_df = (
        filter_not_null(df, entity.key)
        .groupBy(entity.key, "delivery_id")
        .agg(F.expr(f"{has_conflict_sql} AS differs"))
    )
    finding = F.concat(
        FaultType.CONFLICT.when(F.col("differs"), f"rows disagree about {entity.key} "),
        entity.key,
    )
    is_primary_entity = entity is table.entity and table is not LANDED_TEAMS
    return (
        per_key_df.groupBy("delivery_id")
        .agg(
            F.min(finding).alias("finding"),
            F.count_if(F.lit(is_primary_entity)).alias("n_keys"),
        )
        .withColumn("feed", F.lit(table.feed))
    )


def row_count_column_name(table: LandingTable) -> str:
    """Return the name of the table's row count column. Team rows are counted separately from match rows."""
    return "n_team_rows" if table is LANDED_TEAMS else "n_rows"


def verdicts(
    findings: Iterable[DataFrame], max_fault_type: FaultType = FaultType.CONFLICT
) -> DataFrame:
    """Aggregate findings into one validation result per feed and delivery, ignoring faults after `max_fault_type`.

    Each result has `fault` and `message`, both null for a valid delivery, plus `n_rows`,
    `n_team_rows`, `n_keys`, `file_tms` and the `digest` of the validated content.
    """
    findings_df = union_all(findings)
    count_exprs = [
        f"coalesce(sum({name if name in findings_df.columns else '0'}), 0) AS {name}"
        for name in ("n_rows", "n_team_rows", "n_keys")
    ]
    most_severe_expr = (
        f"min(finding) FILTER (WHERE left(finding, 1) <= '{max_fault_type.value}')"
    )
    metadata_exprs = "max(file_tms) AS file_tms", "max(digest) AS digest"
    aggregates = [
        *count_exprs,
        *metadata_exprs,
        f"split({most_severe_expr}, '[|]', 3) AS finding",
    ]
    return (
        findings_df.groupBy("feed", "delivery_id")
        .agg(*map(F.expr, aggregates))
        .selectExpr(
            "* EXCEPT (finding)", "finding[1] AS fault", "finding[2] AS message"
        )
    )


def collect_landed_findings(
    landed: LandedFrames, check_faults: bool, limits: Limits
) -> list[DataFrame]:
    """Build the inputs to `verdicts` for landed deliveries, except digests. Rows appended twice are counted once."""
    findings = []
    for table, df in landed.items():
        checks = (
            check_missing_values(table.required)
            + check_integer_codes(table.code_columns)
            + check_max_lengths(table.fields, limits)
        )
        finding = F.coalesce(*checks) if check_faults else F.lit(None).cast(STRING)
        file_timestamp = (
            F.col("file_timestamp")
            if FILE_TIMESTAMP in table.fields
            else F.lit(None).cast(TIMESTAMP_NTZ)
        )
        # Duplicate rows produce the same finding, so grouping by finding still counts them once.
        findings.append(
            count_distinct_bitmap(
                df.withColumns({"feed": F.lit(table.feed), "finding": finding}),
                ["feed", "delivery_id", "finding"],
                "row_no",
                row_count_column_name(table),
                file_tms=F.when(F.col("row_no") == 1, file_timestamp),
            )
        )
        if check_faults:
            findings.extend(check_key_conflicts(table, df))
    return findings
