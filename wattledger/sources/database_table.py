"""A keyed table in a relational database, accessed over JDBC.

Executors write rows to a staging table in parallel. A single transaction then merges them into the
target table, so the upsert is atomic and leaves all other rows unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType

from wattledger.concurrency import WaitFn
from wattledger.operators.run_dates import dates_in, filter_run_dates
from wattledger.schema import RUN_DATE, TableSpec
from wattledger.sources.dialects import get_dialect, identifier
from wattledger.sources.keyed_table import KeyedTable


class DatabaseTable(KeyedTable):
    """The table defined by ``spec`` in the database at ``url``.

    ``properties`` holds JDBC connection properties such as the user and password. At most
    ``max_connections`` tasks access the database concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        spec: TableSpec,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        super().__init__(spark, spec)
        self._url = url
        self.dialect = get_dialect(url, spec)
        self._properties = {"driver": self.dialect.jdbc_class, **(properties or {})}
        self._max_connections = max_connections

    def create(self) -> None:
        """Create the table with its constraints if it does not exist."""
        with self._connect() as connection:
            if not _table_exists(connection, self.spec.name):
                _execute(connection, self.dialect.create_table(self.spec.name))

    def replace_view(self, name: str, query: str) -> None:
        """Ensure the table exists, then create or replace a view in a single transaction."""
        self.create()
        with self._transaction() as connection:
            if _table_exists(connection, name):
                _execute(connection, f"DROP VIEW {identifier(name)}")
            _execute(connection, f"CREATE VIEW {identifier(name)} AS {query}")

    def read_view(self, name: str) -> DataFrame:
        """Read a small view from the table's database."""
        return self.spark.read.jdbc(
            self._url, identifier(name), properties=self._properties
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given run dates (default: all). Even a single date is read in parallel over all connections."""
        self.create()
        bucket_expr = f"ABS(MOD({self.dialect.key_number()}, {self._max_connections}))"
        predicates = [
            f"{bucket_expr} = {bucket}" for bucket in range(self._max_connections)
        ]
        has_timestamp_ntz = any(
            isinstance(field.dataType, TimestampNTZType) for field in self.spec.schema
        )
        reader = self.spark.read.options(
            fetchsize=10_000, preferTimestampNTZ=has_timestamp_ntz
        )
        rows = reader.jdbc(
            self._url,
            identifier(self.spec.name),
            predicates=predicates,
            properties=self._properties,
        )
        rows = rows.select(*self.spec.schema.names)
        return (
            filter_run_dates(rows, dates)
            if dates is not None and self.spec.is_dated
            else rows
        )

    def restore(self, export: DataFrame, dates: Iterable[date] = ()) -> None:
        delete_sql = f"DELETE FROM {identifier(self.spec.name)}"
        if not self.spec.is_dated:
            self._merge_after([delete_sql], export, self.spec.values)
        elif date_literals := ", ".join(
            f"'{day.isoformat()}'" for day in sorted({*dates, *dates_in(export)})
        ):
            self._merge_after(
                [f"{delete_sql} WHERE {identifier(RUN_DATE)} IN ({date_literals})"],
                export,
                self.spec.values,
            )

    def _merge(
        self,
        rows: DataFrame,
        dates: Collection[date],
        columns: Sequence[str],
        wait: WaitFn,
    ) -> None:
        wait()
        self._merge_after([], rows, columns)

    def _merge_after(
        self, pre_statements: Sequence[str], rows: DataFrame, columns: Sequence[str]
    ) -> None:
        self.create()
        with self._work_table() as staging_table, self._work_table() as dedup_table:
            writer = rows.repartition(
                self._max_connections, *self.spec.keys
            ).write.option("batchsize", 10_000)
            writer.jdbc(
                self._url, identifier(staging_table), properties=self._properties
            )
            with self._transaction() as connection:
                for statement in (
                    *pre_statements,
                    *self.dialect.merge(
                        self.spec.name, staging_table, dedup_table, columns
                    ),
                ):
                    _execute(connection, statement)

    def _connect(self):
        # DriverManager only finds a JDBC driver added with --jars after Spark has registered it.
        registry = (
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
        )
        registry.register(self._properties["driver"])
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self._url, properties))

    @contextmanager
    def _transaction(self):
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    @contextmanager
    def _work_table(self) -> Iterator[str]:
        """Yield a unique staging table name, and drop the table on exit if it was created."""
        name = f"upsert_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            with self._connect() as connection:
                if _table_exists(connection, name):
                    _execute(connection, f"DROP TABLE {identifier(name)}")


def _table_exists(connection, table: str) -> bool:
    with closing(
        connection.getMetaData().getTables(None, connection.getSchema(), table, None)
    ) as tables:
        while tables.next():
            if tables.getString("TABLE_NAME") == table:
                return True
    return False


def _execute(connection, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.executeUpdate(sql)
