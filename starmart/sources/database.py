"""JDBC source and sink for relational databases.

Executors read and write rows in parallel. The driver handles only DDL and single-row query results.
Replacing multiple tables atomically requires transactional DDL, as supported by PostgreSQL and Derby.
"""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from starmart.scratch import is_local_mode
from starmart.session import map_concurrently

BATCH_SIZE = 5000
MAX_CONNECTIONS = 8
# Prefix of the `url`, `user`, `password` and `connections` Spark config keys.
SETTINGS_PREFIX = "spark.starmart.database."
URL_SETTING = f"{SETTINGS_PREFIX}url"

_DERBY_DATABASE_DROPPED = "08006"


@dataclass(frozen=True)
class Database:
    """A database address. `properties` (user, password) go to every connection, at most `connections` per table."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = MAX_CONNECTIONS

    def write_jdbc(
        self, df: DataFrame, table: str, mode: str, batch_size: int = BATCH_SIZE
    ) -> None:
        """Insert rows in batches, with one transaction per task. Columns are created with quoted identifiers."""
        writer = df.write.options(batchsize=batch_size, numPartitions=self.connections)
        writer.jdbc(self.url, table, mode, dict(self.properties))

    def read_jdbc(self, query: str, partition_column: str | None = None) -> DataFrame:
        """Read a query result, optionally in parallel over disjoint ranges of an integer `partition_column`.

        The first and last ranges are unbounded and the first includes nulls, so every row is read exactly once.
        """
        subquery = f"({query}) answer"
        properties = {"fetchsize": str(BATCH_SIZE), **self.properties}
        if partition_column:
            bounds_query = f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {subquery}'
            lower_bound, upper_bound = self.read_jdbc(bounds_query).first()
            if lower_bound is not None:
                return self.spark.read.jdbc(
                    self.url,
                    subquery,
                    partition_column,
                    lower_bound,
                    upper_bound,
                    self.connections,
                    properties=properties,
                )
        return self.spark.read.jdbc(self.url, subquery, properties=properties)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the given tables atomically.

        Each is loaded into a staging table and validated by row count, because a task retried after its commit
        inserts duplicate rows. A single transaction then swaps in all the staging tables.
        """
        suffix = uuid.uuid4().hex[:12]
        staging_names = {name: f"{name}_{suffix}" for name in tables}
        try:
            map_concurrently(
                self.spark,
                lambda name: self._load_counted(tables[name], staging_names[name]),
                tables,
            )
            with self._transaction() as connection:
                for name in tables:
                    self._drop_if_present(connection, name)
                    _execute(
                        connection, self._rename_statement(staging_names[name], name)
                    )
        except Exception:
            with self._transaction() as connection:
                for name in staging_names.values():
                    self._drop_if_present(connection, name)
            raise

    def indexed_columns(self, table: str) -> set[str]:
        """Return the leading column of each index on the table."""
        columns = set()
        with self._transaction() as connection:
            result_set = connection.getMetaData().getIndexInfo(
                None,
                connection.getSchema(),
                _normalize_table_name(connection, table),
                False,
                True,
            )
            while result_set.next():
                if result_set.getInt("ORDINAL_POSITION") == 1:
                    columns.add(result_set.getString("COLUMN_NAME"))
        return columns

    def create_indexes(self, table: str, columns: Sequence[str]) -> None:
        """Create a single-column index on each given column that is not already indexed."""
        indexed_columns = self.indexed_columns(table)
        with self._transaction() as connection:
            for column in columns:
                if column not in indexed_columns:
                    _execute(
                        connection,
                        f'CREATE INDEX {table}_by_{column} ON {table} ("{column}")',
                    )

    def _load_counted(self, df: DataFrame, table: str, max_attempts: int = 3) -> None:
        expected_count = df.count()
        for _ in range(max_attempts):
            self.write_jdbc(df, table, "overwrite")
            actual_count = self.read_jdbc(
                f"SELECT COUNT(*) AS stored_rows FROM {table}"
            ).first()[0]
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows instead of {expected_count} after {max_attempts} attempts"
        )

    def _rename_statement(self, old_name: str, new_name: str) -> str:
        if self.url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    @staticmethod
    def _drop_if_present(connection, table: str) -> None:
        normalized_name = _normalize_table_name(connection, table)
        result_set = connection.getMetaData().getTables(
            None, connection.getSchema(), normalized_name, None
        )
        names = []
        while result_set.next():
            names.append(result_set.getString("TABLE_NAME"))
        if normalized_name in names:
            _execute(connection, f"DROP TABLE {table}")

    def _connect(self, url: str):
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return self.spark._jvm.java.sql.DriverManager.getConnection(url, properties)

    @contextmanager
    def _transaction(self):
        connection = self._connect(self.url)
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@contextmanager
def open_database(
    spark: SparkSession,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    connections: int | None = None,
) -> Iterator[Database]:
    """Yield a `Database` for `url`. Omitted arguments default to the Spark config under `SETTINGS_PREFIX`.

    If no URL is passed or configured, local mode uses a new in-memory Derby database that is dropped on exit.
    It needs no server but is visible only to this process, so it cannot be used on a cluster.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    credentials = {
        name: spark.conf.get(SETTINGS_PREFIX + name, None)
        for name in ("user", "password")
    }
    properties = {
        name: value for name, value in credentials.items() if value is not None
    } | dict(properties or {})
    connections = connections or int(
        spark.conf.get(f"{SETTINGS_PREFIX}connections", str(MAX_CONNECTIONS))
    )
    if url:
        yield Database(spark, url, properties, connections)
        return
    if not is_local_mode(spark):
        raise ValueError(
            f"Pass a database address or set {URL_SETTING}; executors cannot reach an embedded one."
        )

    # Derby would otherwise write its log into the working directory.
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", os.devnull
    )
    derby_url = f"jdbc:derby:memory:starmart_{uuid.uuid4().hex}"
    database = Database(spark, derby_url, properties, connections)
    database._connect(f"{derby_url};create=true").close()
    try:
        yield database
    finally:
        try:
            database._connect(f"{derby_url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _DERBY_DATABASE_DROPPED:
                raise


def _normalize_table_name(connection, table: str) -> str:
    return (
        table.upper()
        if connection.getMetaData().storesUpperCaseIdentifiers()
        else table
    )


def _execute(connection, sql: str) -> None:
    statement = connection.createStatement()
    try:
        statement.execute(sql)
    finally:
        statement.close()
