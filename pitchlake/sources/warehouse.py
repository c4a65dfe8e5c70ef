"""A set of Parquet tables with atomic multi-table commits.

A load appends its changed rows with Spark's writer, to a new directory per table, and then commits a
small manifest that lists the directories of all tables. Readers use the latest manifest, so they see all
of a load or none of it. A commit reads and rewrites no data; `plans/maintenance.py` handles compaction.

    <location>/_commits/<version>.json
    <location>/<table>/<part>/*.parquet

Only one writer at a time is supported. A concurrent writer fails at commit time.
"""

from __future__ import annotations

import copy
import json
import logging
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import TypedDict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators.changes import DELETED, newest, apply_changes
from pitchlake.operators.key_ranges import pruned_semi_join, get_large_table_bytes
from pitchlake.schemas.table import Table
from pitchlake.session import configure_listing_parallelism, get_checkpoint_dir
from pitchlake.sources.filesystem import ManagedDirectory, Path

_log = logging.getLogger(__name__)

# Suffixed with a table name, this config key holds the warehouse location behind the temp view of that name.
_VIEW_SETTING_PREFIX = "spark.pitchlake.view."


class TablePart(TypedDict):
    path: str
    bytes: int
    write_no: int


class TableState(TypedDict):
    parts: list[TablePart]
    highest: dict[str, int]


class Manifest(TypedDict):
    tables: dict[str, TableState]
    batches: dict[str, int]


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. Nothing was changed, so the load is safe to retry."""


class Snapshot:
    """A read-only view of all tables as of one commit."""

    def __init__(
        self, spark: SparkSession, location: str, version: int, manifest: Manifest
    ):
        self.spark = spark
        self.location = location
        self.version = version
        self._manifest = manifest
        self._listed: dict[tuple[Table, tuple[str, ...]], DataFrame] = {}

    def exists(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    def is_blank(self, table: Table) -> bool:
        """Return whether the manifest alone shows that the table is empty."""
        return not self.parts(table)

    def is_large(self, table: Table) -> bool:
        return sum(part["bytes"] for part in self.parts(table)) > get_large_table_bytes(
            self.spark
        )

    def highest_key(self, table: Table, among: Iterable[Table] | None = None) -> int:
        """Return the highest surrogate key of `table` ever stored or referenced by any table, or by those in `among`."""
        states = dict(self._manifest["tables"])
        table_names = (
            states.keys()
            if among is None
            else states.keys() & {candidate.name for candidate in among}
        )
        return max(
            (states[name]["highest"].get(table.name, 0) for name in table_names),
            default=0,
        )

    def last_batch(self, stream_id: str) -> int:
        """Return the stream's last micro-batch ID included in this snapshot, or -1 if there is none."""
        return self._manifest["batches"].get(stream_id, -1)

    def read(
        self, table: Table, near: DataFrame | None = None, with_deleted: bool = False
    ) -> DataFrame:
        """Return the table's current rows. A table that was never written is empty.

        `near` is a pruning hint that keeps a small batch from scanning or shuffling a large table. It holds
        the values to look up, in columns that are immutable per key. Non-matching rows may still be returned.
        """
        parts = self.parts(table)
        has_changes = table.key and len(parts) > 1
        if near is not None and self.is_large(table):
            df = pruned_semi_join(self.scan(table, parts), near)
            df = newest(df, table.key) if has_changes else df
        elif has_changes:
            # The first part is by far the largest, so it is only filtered and not sorted.
            changes_df = self.scan(table, parts[1:])
            df = apply_changes(
                self.scan(table, parts[:1]),
                newest(changes_df, table.key) if parts[2:] else changes_df,
                table.key,
            )
        else:
            df = self.scan(table, parts)
        df = df.drop("write_no")
        return df if with_deleted else df.where(f"{DELETED} IS NOT TRUE").drop(DELETED)

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register the tables as temp views. Commits made by this session refresh them."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)
            self.spark.conf.set(_VIEW_SETTING_PREFIX + table.name, self.location)

    def parts(self, table: Table) -> list[TablePart]:
        """Return the table's non-empty parts, oldest first."""
        state = self._manifest["tables"].get(table.name)
        return [part for part in state["parts"] if part["bytes"]] if state else []

    def scan(self, table: Table, parts: list[TablePart]) -> DataFrame:
        """Return all rows in the given parts, including superseded and deleted rows."""
        if not parts:
            return table.empty(self.spark, f"false AS {DELETED}", "0L AS write_no")
        paths = [
            part["path"] if ":" in part["path"] else f"{self.location}/{part['path']}"
            for part in parts
        ]
        if not table.folders_by:
            return self._open(table, paths)
        # Parts are immutable, so cache the listing of their many partition directories.
        if (cache_key := (table, tuple(paths))) not in self._listed:
            configure_listing_parallelism(self.spark)
            self._listed[cache_key] = self._open(table, paths)
        # Restore the column order, since Spark moves partition columns to the end.
        return self._listed[cache_key].select(*table.columns, DELETED, "write_no")

    def _open(self, table: Table, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{table.ddl}, {DELETED} boolean, write_no bigint"
        )
        return reader.option("ignoreInvalidPartitionPaths", True).parquet(*paths)


class Transaction(Snapshot):
    """A snapshot plus uncommitted writes, which are visible to the transaction's own reads.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(
            base.spark, base.location, base.version + 1, copy.deepcopy(base._manifest)
        )
        self.base = base
        self._folders: list[ManagedDirectory] = []
        self._scratch: list[ManagedDirectory] = []
        self._last_write: dict[Table, tuple[list[TablePart], int]] = {}

    def write(self, table: Table, rows: DataFrame) -> None:
        """Append `rows`, each of which upserts or deletes the row with its key. Keys must be unique within `rows`."""
        if new_parts := self._write_part(table, rows):
            self._state(table)["parts"] = self.parts(table) + new_parts

    def replace(
        self, table: Table, rows: DataFrame, retained_parts: Iterable[TablePart] = ()
    ) -> None:
        """Overwrite the table with `rows`, keeping only `retained_parts` of the existing data."""
        self._state(table)["parts"] = [
            *retained_parts,
            *self._write_part(table, rows, keep_empty=True),
        ]

    def adopt(self, table: Table, path: str) -> None:
        """Initialize the table from existing Parquet data, which is never modified."""
        data_path = Path(self.spark, path)
        root_prefix = Path(self.spark, self.location).qualified() + "/"
        self._state(table)["parts"] = [
            TablePart(
                path=data_path.qualified().removeprefix(root_prefix),
                bytes=data_path.size(),
                write_no=0,
            )
        ]

    def written(self, table: Table) -> DataFrame:
        """Read back the non-deleted rows of this transaction's last write to the table."""
        parts, _ = self._last_write.get(table, ([], 0))
        return self.scan(table, parts).where(f"NOT {DELETED}").drop(DELETED, "write_no")

    def n_written(self, table: Table) -> int:
        """Return the number of rows inserted, updated or deleted by this transaction's last write to the table."""
        return self._last_write.get(table, ([], 0))[1]

    def with_new_keys(self, table: Table, rows: DataFrame) -> DataFrame:
        """Assign a unique surrogate key, higher than all earlier keys, to each row that lacks one.

        Each task numbers its rows within a separate range, so no shuffle is needed and keys increase
        in the order of `rows`, with gaps. Keys are nondeterministic until written: take them from
        `written` or `read`, never from the DataFrame returned here.
        """
        new_key_expr = f"{self.highest_key(table) + 1}L + monotonically_increasing_id()"
        key_expr = (
            f"coalesce({table.surrogate}, {new_key_expr})"
            if table.surrogate in rows.columns
            else new_key_expr
        )
        return rows.withColumn(table.surrogate, F.expr(key_expr))

    def reserve_key(self, table: Table) -> int:
        """Reserve the next surrogate key for a row that will be written later in this transaction."""
        key = self._state(table)["highest"][table.name] = self.highest_key(table) + 1
        return key

    def scratch_folder(self) -> str:
        """Return a new temporary directory for intermediate data, which is deleted when the transaction ends."""
        directory = ManagedDirectory(self.spark, get_checkpoint_dir(self.spark))
        self._scratch.append(directory)
        return directory.path

    def mark_batch(self, stream_id: str, batch_id: int) -> None:
        self._manifest["batches"][stream_id] = batch_id

    def _state(self, table: Table) -> TableState:
        return self._manifest["tables"].setdefault(
            table.name, {"parts": [], "highest": {}}
        )

    def _write_part(
        self, table: Table, rows: DataFrame, keep_empty: bool = False
    ) -> list[TablePart]:
        write_no = 1 + max((part["write_no"] for part in self.parts(table)), default=0)
        deleted_expr = f"{DELETED} IS TRUE" if DELETED in rows.columns else "false"
        rows = table.conform(
            rows, f"{deleted_expr} AS {DELETED}", f"{write_no}L AS write_no"
        )

        # Include foreign keys in the high-water marks, so that a dangling reference never resolves to a new row.
        table_by_key_column = {
            field.name: field.parent for field in table.fields if field.parent
        }
        if table.surrogate:
            table_by_key_column[table.surrogate] = table.name
        metric_exprs = [
            "count(1) AS n_rows",
            *(f"max({column}) AS {column}" for column in table_by_key_column),
        ]
        observation = Observation()
        directory = ManagedDirectory(self.spark, f"{self.location}/{table.name}")
        self._folders.append(directory)
        writer = rows.observe(observation, *map(F.expr, metric_exprs)).write.options(
            **table.parquet_options
        )
        writer.parquet(directory.path, partitionBy=list(table.folders_by))

        metrics = observation.get
        for column, table_name in table_by_key_column.items():
            if metrics[column] is not None:
                max_keys = self._state(table)["highest"]
                max_keys[table_name] = max(max_keys.get(table_name, 0), metrics[column])
        size = Path(self.spark, directory.path).size() if metrics["n_rows"] else 0
        new_parts = (
            [
                TablePart(
                    path=f"{table.name}/{directory.name}", bytes=size, write_no=write_no
                )
            ]
            if size or keep_empty
            else []
        )
        if not new_parts:
            directory.remove()
        self._last_write[table] = (new_parts, metrics["n_rows"])
        return new_parts

    def _discard(self) -> None:
        for directory in self._folders:
            directory.remove()


class Warehouse:
    """The tables at one location, which need not exist yet. `touched` tracks the tables written through this instance."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.touched: set[Table] = set()

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. It stays readable and unchanged while later loads commit."""
        version = self._newest_version()
        manifest = (
            json.loads(self._commit_file(version).read_text())
            if version
            else {"tables": {}, "batches": {}}
        )
        return Snapshot(self.spark, self.location, version, manifest)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or roll them back if the block raises."""
        transaction = Transaction(self.snapshot())
        try:
            yield transaction
        except BaseException:
            transaction._discard()
            raise
        finally:
            for directory in transaction._scratch:
                directory.remove()
        if transaction._manifest != transaction.base._manifest:
            self._publish(transaction)

    def _publish(self, transaction: Transaction) -> None:
        if not self._commit_file(transaction.version).publish_text(
            json.dumps(transaction._manifest)
        ):
            transaction._discard()
            raise ConcurrentWriteError(
                f"another job wrote version {transaction.version} of {self.location}"
            )
        self.touched.update(transaction._last_write)
        view_locations = {
            table: self.spark.conf.get(_VIEW_SETTING_PREFIX + table.name, None)
            for table in transaction._last_write
        }
        transaction.register_views(
            table
            for table, location in view_locations.items()
            if location == self.location
        )
        row_counts = {
            table.name: n_rows for table, (_, n_rows) in transaction._last_write.items()
        }
        _log.info(
            "committed version %d of %s, rows written: %s",
            transaction.version,
            self.location,
            row_counts,
        )

    def _commit_file(self, version: int) -> Path:
        return Path(self.spark, f"{self.location}/_commits/{version:012}.json")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so the commit log need not be listed."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda v: not self._commit_file(v).exists()
        )
