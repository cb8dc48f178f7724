"""SQL dialects that generate DDL and upsert statements for each supported database."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql.types import DataType, DecimalType, StringType

from wattledger.schema import TableSpec

# Mapping from Spark type names to standard SQL types.
_STANDARD_TYPES = {
    "boolean": "BOOLEAN",
    "tinyint": "SMALLINT",
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def identifier(name: str) -> str:
    """Quote ``name`` as a standard SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def _format_identifiers(names: Iterable[str], qualifier: str = "") -> str:
    return ", ".join(qualifier + identifier(name) for name in names)


class Dialect(ABC):
    """Base class for generating database-specific SQL for a table."""

    jdbc_class: str
    units_per_character = 1
    own_types: Mapping[str, str]

    def __init__(self, spec: TableSpec):
        self.spec = spec
        self.keys = list(spec.keys)
        self.types = {
            field.name: self._sql_type(field.dataType) for field in spec.schema
        }

    def _sql_type(self, data_type: DataType) -> str:
        if isinstance(data_type, DecimalType):
            return f"NUMERIC({data_type.precision}, {data_type.scale})"
        if isinstance(data_type, StringType) and self.spec.max_text_length is not None:
            return f"VARCHAR({self.units_per_character * self.spec.max_text_length})"
        type_mapping = {**_STANDARD_TYPES, **self.own_types}
        if data_type.simpleString() not in type_mapping:
            raise ValueError(
                f"A database table cannot hold a column of type {data_type.simpleString()}."
            )
        return type_mapping[data_type.simpleString()]

    @abstractmethod
    def by_code_point(self, name: str) -> str:
        """Return an expression that sorts a string column by code point, regardless of the database collation."""

    @abstractmethod
    def key_number(self) -> str:
        """Return an integer expression derived from the full key, used to partition JDBC reads."""

    def create_table(self, table: str) -> str:
        """Return the CREATE TABLE statement, including constraints."""
        columns = ", ".join(
            f"{identifier(name)} {sql_type}{' NOT NULL' if name in self.keys else ''}"
            for name, sql_type in self.types.items()
        )
        return f"CREATE TABLE {identifier(table)} ({columns}, UNIQUE ({_format_identifiers(self.keys)}))"

    @abstractmethod
    def merge(
        self, table: str, staging_table: str, dedup_table: str, columns: Sequence[str]
    ) -> list[str]:
        """Return the statements that upsert ``staging_table`` into ``table``.

        A retried task may have written its rows twice, so they must be deduplicated. ``dedup_table`` is an
        unused name for a second staging table, if the dialect needs one.
        """


class PostgresDialect(Dialect):
    """SQL dialect for PostgreSQL."""

    jdbc_class = "org.postgresql.Driver"
    own_types = {"string": "TEXT", "timestamp": "TIMESTAMP WITH TIME ZONE"}

    def by_code_point(self, name: str) -> str:
        return f'{identifier(name)} COLLATE "C"'

    def key_number(self) -> str:
        return f"HASHTEXT(CONCAT({_format_identifiers(self.keys)}))"

    def merge(
        self, table: str, staging_table: str, dedup_table: str, columns: Sequence[str]
    ) -> list[str]:
        names = _format_identifiers([*self.keys, *columns])
        assignments = ", ".join(
            f"{name} = EXCLUDED.{name}" for name in map(identifier, columns)
        )
        return [
            f"INSERT INTO {identifier(table)} ({names}) SELECT DISTINCT {names} FROM {identifier(staging_table)} "
            f"ON CONFLICT ({_format_identifiers(self.keys)}) DO UPDATE SET {assignments}"
        ]


class DerbyDialect(Dialect):
    """SQL dialect for Apache Derby, which ships with Spark.

    Derby ignores trailing spaces in string comparisons, so the length of each string key column is added
    to the key. It also measures length in UTF-16 code units, and one character may need two.
    """

    jdbc_class = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    units_per_character = 2
    own_types = {"string": "VARCHAR(32672)", "timestamp": "TIMESTAMP"}

    def __init__(self, spec: TableSpec):
        super().__init__(spec)
        self._lengths = {
            f"{key}_length": key
            for key in spec.keys
            if spec.schema[key].dataType == StringType()
        }
        self.keys += self._lengths
        self.types |= dict.fromkeys(self._lengths, "INTEGER")

    def by_code_point(self, name: str) -> str:
        # The NUL terminator prevents Derby from padding the shorter string with spaces.
        return f"{identifier(name)} || '\0'"

    def key_number(self) -> str:
        templates = {
            "DATE": "DAY({})",
            "SMALLINT": "{}",
            "INTEGER": "MOD({}, 9973)",
            "BIGINT": "MOD({}, 9973)",
        }
        return " + ".join(
            templates.get(self.types[key], "0").format(identifier(key))
            for key in self.keys
        )

    def merge(
        self, table: str, staging_table: str, dedup_table: str, columns: Sequence[str]
    ) -> list[str]:
        exprs = {
            name: f"CAST({identifier(name)} AS {self.types[name]})"
            for name in (*self.spec.keys, *columns)
        }
        exprs |= {
            name: f"LENGTH({identifier(key)})" for name, key in self._lengths.items()
        }

        def format_equalities(names: Iterable[str], separator: str) -> str:
            return separator.join(
                f"stored.{name} = sent.{name}" for name in map(identifier, names)
            )

        return [
            self.create_table(dedup_table),
            f"INSERT INTO {identifier(dedup_table)} ({_format_identifiers(exprs)}) "
            f"SELECT DISTINCT {', '.join(exprs.values())} FROM {identifier(staging_table)}",
            f"MERGE INTO {identifier(table)} stored USING {identifier(dedup_table)} sent ON {format_equalities(self.keys, ' AND ')} "
            f"WHEN MATCHED THEN UPDATE SET {format_equalities(columns, ', ')} "
            f"WHEN NOT MATCHED THEN INSERT ({_format_identifiers(exprs)}) VALUES ({_format_identifiers(exprs, 'sent.')})",
        ]


def get_dialect(url: str, spec: TableSpec) -> Dialect:
    """Return the dialect for a JDBC URL."""
    dialects = {"postgresql": PostgresDialect, "derby": DerbyDialect}
    subprotocol = url.removeprefix("jdbc:").partition(":")[0]
    if subprotocol not in dialects:
        raise ValueError(
            f"Cannot upsert into {subprotocol!r}; the supported databases are {sorted(dialects)}."
        )
    return dialects[subprotocol](spec)
