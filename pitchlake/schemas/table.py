"""Data types and classes for declaring table schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

STRING = "string"
INTEGER = "int"
LONG = "bigint"
DECIMAL = "decimal(18,6)"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP_NTZ = "timestamp_ntz"
TIMESTAMP_LTZ = "timestamp_ltz"
BINARY = "binary"

# The default key range, for rows not assigned to a narrower one. It is also the prefix of every range name.
WHOLE_RANGE = "x"


@dataclass(frozen=True)
class Field:
    """A column definition. `limit` is a string's maximum length and `parent` is a foreign key's referenced table."""

    name: str
    type: str = STRING
    limit: int | None = None
    parent: str | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    A table with a `key` has upsert semantics: it holds one row per key, and the last write wins.
    A table without one is append-only. `surrogate` names the surrogate key column, if any.
    If `remembers_deletes` is set, tombstones are retained during compaction.
    `folders_by` lists the partition columns. `searched_by` lists the columns that batches use
    as lookup keys.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    remembers_deletes: bool = False
    folders_by: tuple[str, ...] = ()
    searched_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return names(self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def parquet_options(self) -> dict[str, object]:
        """Writer options for small row groups with Bloom filters on any lookup keys, enabling row group skipping."""
        options = {
            "parquet.block.size": 8 << 20,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        for column in self.searched_by:
            bloom_options = {"enabled": True, "fpp": 1e-5, "candidates.number": 10}
            options |= {
                f"parquet.bloom.filter.{name}#{column}": value
                for name, value in bloom_options.items()
            }
        return options if self.searched_by else {}

    @property
    def ranged_by(self) -> list[str]:
        return [
            column
            for column in self.searched_by
            if range_column(column) in self.folders_by
        ]

    def with_key_ranges(self) -> Table:
        """Return a copy of the table, range-partitioned by its lookup keys. See `operators/key_ranges.py`."""
        range_columns = tuple(map(range_column, self.searched_by))
        return replace(
            self,
            fields=(*self.fields, *make_fields(STRING, *range_columns)),
            folders_by=range_columns,
        )

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast `df` to this table's schema, filling missing columns with null, and append `extra_exprs`."""
        column_exprs = {name: f"`{name}`" for name in df.columns}
        for name in map(range_column, self.ranged_by):
            column_exprs[name] = (
                f"coalesce({column_exprs.get(name, 'NULL')}, '{WHOLE_RANGE}')"
            )
        return df.selectExpr(
            *(
                f"CAST({column_exprs.get(f.name, 'NULL')} AS {f.type}) AS `{f.name}`"
                for f in self.fields
            ),
            *extra_exprs,
        )

    def empty(self, spark: SparkSession, *extra_exprs: str) -> DataFrame:
        """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
        return self.conform(spark.sql("SELECT 1 WHERE false"), *extra_exprs)


def names(fields: Iterable[Field]) -> list[str]:
    return [field.name for field in fields]


def range_column(column: str) -> str:
    return f"{column}_range"


def make_fields(
    data_type: str, *columns: str, limit: int | None = None
) -> tuple[Field, ...]:
    """Create one field per column name, all with the same data type."""
    return tuple(Field(column, data_type, limit) for column in columns)
