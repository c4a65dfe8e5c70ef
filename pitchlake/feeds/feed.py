"""Shared feed logic: parse XML into typed, validated rows in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.feeds import faults
from pitchlake.feeds.faults import FaultType
from pitchlake.functions.conversions import as_date, as_integer, as_number, as_time
from pitchlake.functions.names import matches_glob
from pitchlake.operators.rows import filter_not_null
from pitchlake.schemas.landing import (
    DECLARED_LIMITS,
    FILE_NAME,
    LandedFrames,
    LandingTable,
    Limits,
)
from pitchlake.schemas.table import (
    DATE,
    INTEGER,
    LONG,
    DECIMAL,
    STRING,
    TIMESTAMP_NTZ,
    names,
)
from pitchlake.sources.xml import read_documents, spread
from pitchlake.sources.xml_layout import Element

ROOT_TAG = "Feed"

# File-level columns carried on every flattened row.
FILE_COLUMNS = ("delivery_id", "file_name", "digest", "finding")

Conversion = Callable[[Column], Column]
_CONVERSIONS = {
    INTEGER: as_integer,
    LONG: as_integer,
    DECIMAL: as_number,
    TIMESTAMP_NTZ: as_time,
    DATE: as_date,
}


def holds(table: LandingTable) -> str:
    """Return the name of the boolean column that marks flattened rows containing a record for `table`."""
    return f"in_{table.name}"


def file_digest(files_df: DataFrame) -> Column:
    """Compute a SHA-256 digest of each file's name and text, falling back to its bytes if it has no text."""
    content_cols = [
        F.col(name).cast("binary")
        for name in ("xml_text", "content")
        if name in files_df.columns
    ]
    return F.sha2(
        F.concat_ws(
            "/", F.sha2(F.coalesce(*content_cols, F.lit(b"")), 256), "file_name"
        ),
        256,
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """Defines how one type of input file is matched, parsed and validated.

    `flatten` turns documents into rows with the FILE_COLUMNS, `row_no`, one `holds` flag per table,
    and the landing columns and `finding` as returned by `cast_columns`. Every file produces at least
    one row, so empty and malformed files are still reported. If a feed can determine that each key in
    a file has a single payload, it may add `n_sole_keys`, the file's distinct record count; such files
    cannot contain key conflicts and skip that check. `structure_faults` runs document-level validation.
    """

    name: str
    file_pattern: str
    layout: Element
    tables: tuple[LandingTable, ...]
    flatten: Callable[[DataFrame], DataFrame]
    structure_faults: Callable[[Column], list[Column]]

    def configured(
        self, file_pattern: str | None = None, root_tag: str | None = None
    ) -> Feed:
        """Return a copy of this feed with a provider-specific file pattern or root tag."""
        layout = replace(self.layout, tag=root_tag or self.layout.tag)
        return replace(
            self, file_pattern=file_pattern or self.file_pattern, layout=layout
        )

    def claims(self, file_name: Column) -> Column:
        return matches_glob(file_name, self.file_pattern)

    def documents(self, files_df: DataFrame, fields: Collection[str] = ()) -> DataFrame:
        """Parse this feed's files into a `document` column, optionally pruned to `fields`; null if malformed."""
        feed_files_df = spread(files_df.where(self.claims(F.col("file_name"))))
        return read_documents(
            feed_files_df, self.layout, fields, count_wrappers="n_wrappers" in fields
        )

    def counted(
        self, files_df: DataFrame, fields: Collection[str], **count_exprs: Column
    ) -> DataFrame:
        """Return one row per well-formed file, evaluating `count_exprs` on the given document `fields`."""
        return filter_not_null(
            self.documents(files_df, fields=fields), "document"
        ).select(
            "delivery_id",
            F.lit(self.name).alias("feed"),
            *(
                count_expr.cast(LONG).alias(name)
                for name, count_expr in count_exprs.items()
            ),
        )

    def stage(self, files_df: DataFrame, limits: Limits = DECLARED_LIMITS) -> DataFrame:
        """Flatten, cast and validate this feed's files. `finding` is each row's most severe fault.

        Materialize the result before reusing it so that the XML is parsed only once.
        """
        document = F.col("document")
        malformed = FaultType.MALFORMED.when(
            document.isNull(), f"no well-formed XML with the root {self.layout.tag}"
        )
        finding = F.coalesce(
            malformed,
            *self.structure_faults(document),
            *faults.check_max_lengths([FILE_NAME], limits),
        )
        documents_df = self.documents(
            files_df.withColumn("digest", file_digest(files_df))
        )
        flattened_df = self.flatten(documents_df.withColumn("finding", finding))
        length_faults = [
            F.when(
                F.col(holds(table)),
                F.coalesce(*faults.check_max_lengths(table.payload, limits)),
            )
            for table in self.tables
        ]
        return flattened_df.withColumn(
            "finding", F.least("finding", *length_faults)
        ).selectExpr(
            *(
                "delivery_id",
                "row_no",
                "file_name",
                "finding",
                *map(holds, self.tables),
            ),
            "IF(row_no = 1, digest, NULL) AS digest",
            (
                "n_sole_keys"
                if "n_sole_keys" in flattened_df.columns
                else "int(NULL) AS n_sole_keys"
            ),
            *(name for table in self.tables for name in names(table.payload)),
        )

    def landed(self, staged_df: DataFrame) -> LandedFrames:
        """Split the staged rows by landing table, including rows from files that failed validation."""
        staged_columns = set(staged_df.columns)
        return {
            table: staged_df.where(holds(table)).selectExpr(
                *(name for name in table.columns if name in staged_columns)
            )
            for table in self.tables
        }

    def findings(
        self, staged_df: DataFrame, up_to: FaultType = FaultType.CONFLICT
    ) -> list[DataFrame]:
        """Return the validation findings and file statistics used to accept or reject each staged file."""
        finding_dfs = [
            staged_df.groupBy("delivery_id", "finding", "digest")
            .agg(
                F.expr("max(IF(row_no = 1, file_timestamp, NULL)) AS file_tms"),
                F.expr("max(IF(row_no = 1, n_sole_keys, NULL)) AS n_keys"),
                *(
                    F.count_if(holds(table)).alias(faults.row_count_column_name(table))
                    for table in self.tables
                ),
            )
            .withColumn("feed", F.lit(self.name))
        ]
        if up_to >= FaultType.CONFLICT:
            for table, table_df in self.landed(
                staged_df.where("n_sole_keys IS NULL")
            ).items():
                finding_dfs.extend(faults.check_key_conflicts(table, table_df))
        return finding_dfs


def cast_columns(
    df: DataFrame,
    table: LandingTable,
    columns: Collection[str] = (),
    **overrides: Conversion,
) -> DataFrame:
    """Cast `columns` (default: all) from strings to their types in `table`, recording faults in `finding`.

    `overrides` supplies custom conversions for columns that do not use their type's standard format.
    """
    fields = [field for field in table.payload if not columns or field.name in columns]
    fields_to_cast = [field for field in fields if field.type != STRING]
    cast_exprs = {
        f.name: overrides.get(f.name, _CONVERSIONS[f.type])(F.col(f.name)).cast(f.type)
        for f in fields_to_cast
    }
    required_columns = [name for name in table.required if name in names(fields)]
    checks_by_severity = [
        *faults.check_missing_values(required_columns, prefix="sent_"),
        # Invalid dates are loaded as null rather than reported as faults.
        *(
            faults.check_unparseable_value(field, prefix="sent_")
            for field in fields_to_cast
            if field.type != DATE
        ),
        *faults.check_integer_codes(
            name for name in table.code_columns if name in names(fields)
        ),
    ]
    raw_columns = {
        f"sent_{name}": F.col(name) for name in (*required_columns, *cast_exprs)
    }
    finding = F.least(
        "finding", F.when(F.col(holds(table)), F.coalesce(*checks_by_severity))
    )
    return (
        df.withColumns(raw_columns | cast_exprs)
        .withColumn("finding", finding)
        .drop(*raw_columns)
    )


def undated_root(document: Column) -> list[Column]:
    """Check that the root element has a valid timestamp, even if the file has no records."""
    raw_timestamp = document["file_timestamp"]
    return [
        FaultType.MISSING.when(raw_timestamp.isNull(), "the root has no timestamp"),
        FaultType.BAD_VALUE.when(
            as_time(raw_timestamp).isNull(), "the root's timestamp is no time"
        ),
    ]


def explode_with_row_numbers(
    documents_df: DataFrame, items: Column, *shared_cols: Column | str
) -> DataFrame:
    """Explode to one row per `item`, numbered from 1 in document order. A file with no items gets one null item."""
    # Project the shared columns first. Selecting them alongside the generator would copy the document into every row.
    projected_df = documents_df.select(
        *FILE_COLUMNS, *shared_cols, items.alias("items")
    )
    exploded_df = projected_df.selectExpr(
        "* EXCEPT (items)", "posexplode_outer(items) AS (place, item)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (place)", "coalesce(place, 0) + 1 AS row_no"
    )
