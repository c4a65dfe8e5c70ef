"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.schemas.table import LONG, Table, make_fields
from pitchlake.session import is_local, scratch_folder

# Rows per JDBC insert batch.
JDBC_BATCH_SIZE = 2500

# Maximum keys per IN list. Some databases reject longer lists.
LISTED_KEYS = 1000

# The upsert key column of a keyed table, at most 64 characters long.
ROW_KEY = "row_key"

# Session config key for the JDBC URL, and the key prefix for additional JDBC options.
URL_SETTING = "spark.pitchlake.export.url"
OPTION_SETTING_PREFIX = "spark.pitchlake.export.option."

_PARTITION = "sent_partition"
_ATTEMPT = "sent_attempt"


@dataclass(frozen=True)
class _StagingTransaction:
    """An open transaction with dialect-quoted identifiers. `chosen` is a predicate that deduplicates staged rows."""

    connection: JavaObject
    target: str
    source: str
    columns: str
    chosen: str

    def run(self, statement: str) -> None:
        self.connection.createStatement().executeUpdate(statement)

    def insert_where(self, predicate: str) -> None:
        select_sql = f"SELECT {self.columns} FROM {self.source} WHERE ({self.chosen}) AND {predicate}"
        self.run(f"INSERT INTO {self.target} ({self.columns}) {select_sql}")


@dataclass(frozen=True)
class Database:
    """A database at a JDBC URL. `options` holds additional Spark JDBC options, such as `user` and `password`.

    `connections` limits the number of tasks that connect concurrently, per table.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Connect to `url` or URL_SETTING with the session's JDBC options, falling back to an embedded database."""
        url = url or spark.conf.get(URL_SETTING, None)
        settings = {
            name: value
            for name, value in spark.conf.getAll.items()
            if name.startswith(OPTION_SETTING_PREFIX)
        }
        options = {
            name.removeprefix(OPTION_SETTING_PREFIX): value
            for name, value in settings.items()
        }
        return cls(url, options) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in the driver JVM, for testing. Other processes cannot access it."""
        if not is_local(spark):
            raise RuntimeError(
                "executors cannot reach an embedded database; give a JDBC address"
            )
        db_dir = urlparse(scratch_folder(spark, "database")).path
        os.makedirs(db_dir)
        # Derby would otherwise write its log into the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_dir}/derby.log"
        )
        return cls(f"jdbc:derby:{db_dir}/landing;create=true")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df`, creating the table from its schema if needed. Task retries can insert duplicate rows."""
        writer = (
            table.conform(df)
            .write.format("jdbc")
            .options(**self._options(df.sparkSession, table))
        )
        if ROW_KEY in table.columns:
            writer = writer.option("createTableColumnTypes", f"{ROW_KEY} VARCHAR(64)")
        writer.options(batchsize=JDBC_BATCH_SIZE, numPartitions=self.connections).mode(
            "append"
        ).save()

    def read(
        self, spark: SparkSession, table: Table, column: str, lower: int, upper: int
    ) -> DataFrame:
        """Read rows whose integer `column` is between `lower` and `upper` inclusive, using a partitioned read."""
        reader = spark.read.format("jdbc").options(**self._options(spark, table))
        return (
            reader.options(
                fetchsize=JDBC_BATCH_SIZE,
                preferTimestampNTZ="true",
                numPartitions=self.connections,
            )
            .options(partitionColumn=column, lowerBound=lower, upperBound=upper)
            .load()
            .where(f"{column} BETWEEN {lower} AND {upper}")
        )

    def create(self, spark: SparkSession, table: Table) -> None:
        """Create the table if it does not exist, with an index on ROW_KEY if it has that column."""
        with self._connection(spark, table) as connection:
            table_name, key, index = (
                self._quoted(spark, name)
                for name in (table.name, ROW_KEY, f"{table.name}_key")
            )
            if not _get_jdbc_package(spark).JdbcUtils.tableExists(
                connection, self._java_options(spark, table)
            ):
                self.append(table, table.empty(spark))
                if ROW_KEY in table.columns:
                    connection.createStatement().executeUpdate(
                        f"CREATE INDEX {index} ON {table_name} ({key})"
                    )

    def insert_once(self, table: Table, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the materialized `df` into an existing table exactly once, in a single transaction."""
        with self._staged(table, df, key) as txn:
            txn.insert_where("1 = 1")

    def replace_rows(
        self, table: Table, changes_df: DataFrame, marker_column: str
    ) -> None:
        """Upsert the materialized `changes_df` by ROW_KEY, treating rows with a null `marker_column` as deletes.

        All changes are applied in a single transaction, so readers never see a partial update.
        """
        key, marker = (
            self._quoted(changes_df.sparkSession, name)
            for name in (ROW_KEY, marker_column)
        )
        with self._staged(table, changes_df, [ROW_KEY]) as txn:
            txn.run(
                f"DELETE FROM {txn.target} WHERE {key} IN (SELECT {key} FROM {txn.source})"
            )
            txn.insert_where(f"{marker} IS NOT NULL")

    def clear(self, spark: SparkSession, table: Table) -> None:
        with self._connection(spark, table) as connection:
            connection.createStatement().executeUpdate(
                f"DELETE FROM {self._quoted(spark, table.name)}"
            )

    def count(self, spark: SparkSession, table: Table) -> int:
        with self._connection(spark, table) as connection:
            return _fetch_int_rows(
                connection, f"SELECT count(*) FROM {self._quoted(spark, table.name)}"
            )[0][0]

    def key_slices(self, spark: SparkSession, table: Table, column: str) -> list[str]:
        """Return `read_where` predicates that split an integer column's range across the connections."""
        key = self._quoted(spark, column)
        table_name = self._quoted(spark, table.name)
        with self._connection(spark, table) as connection:
            ((lower, upper),) = _fetch_int_rows(
                connection, f"SELECT min({key}), max({key}) FROM {table_name}"
            )
        step = (upper - lower) // self.connections + 1
        return [
            f"{key} BETWEEN {start} AND {min(start + step - 1, upper)}"
            for start in range(lower, upper + 1, step)
        ]

    def key_lists(
        self, spark: SparkSession, column: str, keys: Sequence[int | str]
    ) -> list[str]:
        """Return IN-list predicates for `read_where` that cover `keys`, which are integers or hex digests."""
        in_lists = (
            ", ".join(map(_to_sql_literal, keys[i : i + LISTED_KEYS]))
            for i in range(0, len(keys), LISTED_KEYS)
        )
        return [f"{self._quoted(spark, column)} IN ({in_list})" for in_list in in_lists]

    def is_after(self, spark: SparkSession, column: str, timestamp: str | None) -> str:
        """Return a predicate matching values after `timestamp`, or all non-null values if it is None."""
        return f"{self._quoted(spark, column)} " + (
            "IS NOT NULL" if timestamp is None else f"> {{ts '{timestamp}'}}"
        )

    def read_where(
        self, spark: SparkSession, table: Table, predicates: Sequence[str]
    ) -> DataFrame:
        """Read rows matching any of the `predicates`, which must be disjoint and in the database's SQL dialect."""
        options = self._options(spark, table) | {
            "fetchsize": str(JDBC_BATCH_SIZE),
            "preferTimestampNTZ": "true",
        }
        df = spark.read.jdbc(
            self.url,
            options["dbtable"],
            predicates=[*predicates] or ["1 = 0"],
            properties=options,
        )
        return table.conform(df).coalesce(self.connections)

    @contextmanager
    def _staged(
        self, table: Table, df: DataFrame, key: Sequence[str]
    ) -> Iterator[_StagingTransaction]:
        """Write `df` to a temporary staging table and yield a transaction that commits if the block succeeds.

        A task can fail after committing and be retried. Rows are therefore hash-partitioned by `key`, so every attempt
        writes the same rows, and tagged with partition and attempt IDs. Only one attempt per partition is used.
        """

        @F.arrow_udf(LONG)
        def get_task_attempt_id(partition_ids: pa.Array) -> pa.Array:
            return pa.repeat(TaskContext.get().taskAttemptId(), len(partition_ids))

        spark = df.sparkSession
        staging = Table(
            f"staged_{uuid.uuid4().hex[:16]}",
            (*table.fields, *make_fields(LONG, _PARTITION, _ATTEMPT)),
        )
        partitioned_df = df.repartition(self.connections, *key).withColumn(
            _PARTITION, F.spark_partition_id()
        )
        identifiers = table.name, staging.name, _PARTITION, _ATTEMPT, *table.columns
        target, source, partition, attempt, *columns = (
            self._quoted(spark, name) for name in identifiers
        )
        self.create(spark, staging)
        with self._connection(spark, table) as connection:
            connection.setAutoCommit(False)
            try:
                self.append(
                    staging,
                    partitioned_df.withColumn(
                        _ATTEMPT, get_task_attempt_id.asNondeterministic()(_PARTITION)
                    ),
                )
                count_sql = f"SELECT count(*), {partition}, {attempt} FROM {source} GROUP BY {partition}, {attempt}"
                largest_attempts = {
                    row[1]: row
                    for row in sorted(_fetch_int_rows(connection, count_sql))
                }.values()
                if sum(n_rows for n_rows, _, _ in largest_attempts) != df.count():
                    raise RuntimeError(
                        f"not all rows reached the database; {table.name} is unchanged"
                    )
                dedup_predicate = " OR ".join(
                    f"{partition} = {part_id} AND {attempt} = {attempt_id}"
                    for _, part_id, attempt_id in largest_attempts
                )
                yield _StagingTransaction(
                    connection,
                    target,
                    source,
                    ", ".join(columns),
                    dedup_predicate or "1 = 0",
                )
                connection.commit()
            finally:
                connection.rollback()
                connection.createStatement().executeUpdate(f"DROP TABLE {source}")
                connection.commit()

    @contextmanager
    def _connection(self, spark: SparkSession, table: Table) -> Iterator[JavaObject]:
        """Open a connection with Spark's own connection factory, for statements that its JDBC writer cannot run."""
        factory = self._dialect(spark).createConnectionFactory(
            self._java_options(spark, table)
        )
        with closing(factory.apply(-1)) as connection:
            yield connection

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quoted(self, spark: SparkSession, name: str) -> str:
        return self._dialect(spark).quoteIdentifier(name)

    def _options(self, spark: SparkSession, table: Table) -> dict[str, str]:
        return {
            **self.options,
            "url": self.url,
            "dbtable": self._quoted(spark, table.name),
        }

    def _java_options(self, spark: SparkSession, table: Table) -> JavaObject:
        return _get_jdbc_package(spark).JdbcOptionsInWrite(
            spark._jvm.PythonUtils.toScalaMap(self._options(spark, table))
        )


def _to_sql_literal(key: int | str) -> str:
    return f"'{bytes.fromhex(key).hex()}'" if isinstance(key, str) else str(key)


def _fetch_int_rows(connection: JavaObject, query: str) -> list[tuple[int, ...]]:
    """Run a query with a small, integer-only result and return its rows. Nulls are returned as 0."""
    with closing(connection.createStatement()) as statement:
        result_set = statement.executeQuery(query)
        rows = []
        while result_set.next():
            rows.append(
                tuple(
                    result_set.getLong(1 + i)
                    for i in range(result_set.getMetaData().getColumnCount())
                )
            )
        return rows


def _get_jdbc_package(spark: SparkSession) -> JavaObject:
    return spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
