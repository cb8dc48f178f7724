"""Warehouse objects: a KPI table keyed by date and category, a daily summary table, and a top consumers view."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from wattledger.functions.columns import quoted
from wattledger.schema import (
    CATEGORY_TABLE,
    RUN_DATE,
    STORED_CATEGORY,
    SUMMARY_TABLE,
    TableSpec,
)
from wattledger.sources.database_table import DatabaseTable
from wattledger.sources.dialects import identifier
from wattledger.sources.keyed_table import KeyedTable
from wattledger.sources.parquet_table import ParquetTable
from wattledger.sources.storage import Folder

TOP_CONSUMERS_VIEW = "latest_top_consumers"

# Spark turns the subquery into a partition filter, so only the latest date's KPIs are read.
_TOP_CONSUMERS_SQL = """
    SELECT "activity_category", "avg_consumption_m2", "nb_declarations", "total_consumption"
    FROM {table}
    WHERE "date_execution" = (SELECT MAX("date_execution") FROM {table})
    ORDER BY "avg_consumption_m2" DESC NULLS FIRST, {label_order}
"""


@dataclass(frozen=True)
class ObjectNames:
    """Database names of the two tables and the view."""

    category: str = CATEGORY_TABLE.name
    summary: str = SUMMARY_TABLE.name
    view: str = TOP_CONSUMERS_VIEW


@dataclass(frozen=True)
class Warehouse:
    """The two target tables, backed by Parquet or a database.

    With ``wide``, counts are 64-bit and decimals have 30 digits of precision. The default types reject
    a date with more than 2^31 declarations or 10^13 kWh.
    """

    category: KeyedTable
    summary: KeyedTable

    @classmethod
    def on_parquet(
        cls,
        spark: SparkSession,
        path: str,
        namespace: str | None = None,
        wide: bool = False,
    ) -> Warehouse:
        """Open the Parquet warehouse at ``path``. Pass its ``namespace`` to make loads visible in the catalog."""
        folder = Folder(spark, path)
        return cls(
            *(
                ParquetTable(
                    spark,
                    (folder / spec.name).path,
                    spec,
                    namespace and catalog_name(namespace, spec.name),
                )
                for spec in _get_table_specs(wide)
            )
        )

    @classmethod
    def in_database(
        cls,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        wide: bool = False,
        names: ObjectNames = ObjectNames(),
    ) -> Warehouse:
        """Open the database warehouse at a JDBC URL."""
        specs = (
            replace(spec, name=name)
            for spec, name in zip(
                _get_table_specs(wide), (names.category, names.summary)
            )
        )
        return cls(*(DatabaseTable(spark, url, spec, properties) for spec in specs))


def init_warehouse(
    spark: SparkSession, path: str, namespace: str, wide: bool = False
) -> Warehouse:
    """Register a Parquet warehouse in the catalog, creating missing tables and replacing the view.

    This is idempotent and preserves existing data. The view returns the five most energy-intensive
    categories for the latest run date at query time.
    """
    # The catalog would resolve a relative location against its own directory.
    path = Folder(spark, path).absolute()
    warehouse = Warehouse.on_parquet(spark, path, namespace, wide)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {catalog_name(namespace)} LOCATION :path",
        args={"path": path},
    )
    for table in (warehouse.category, warehouse.summary):
        Folder(spark, table.path).create()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table.catalog_name} ({table.spec.schema.toDDL()}) "
            f"USING parquet PARTITIONED BY ({RUN_DATE}) LOCATION :path",
            args={"path": table.path},
        )
        table.sync_catalog()
    spark_sql_template = _TOP_CONSUMERS_SQL.replace('"', "`")
    ranking_sql = spark_sql_template.format(
        table=warehouse.category.catalog_name, label_order=STORED_CATEGORY
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {catalog_name(namespace, TOP_CONSUMERS_VIEW)} AS {ranking_sql} LIMIT 5"
    )
    return warehouse


def init_database_warehouse(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    wide: bool = False,
    names: ObjectNames = ObjectNames(),
) -> Warehouse:
    """Initialize the warehouse in a database, creating missing tables and replacing the view."""
    warehouse = Warehouse.in_database(spark, url, properties, wide, names)
    warehouse.summary.create()
    label_order = warehouse.category.dialect.by_code_point(STORED_CATEGORY)
    ranking_sql = _TOP_CONSUMERS_SQL.format(
        table=identifier(names.category), label_order=label_order
    )
    warehouse.category.replace_view(
        names.view, f"{ranking_sql} FETCH FIRST 5 ROWS ONLY"
    )
    return warehouse


def catalog_name(namespace: str, *name_parts: str) -> str:
    """Return the quoted identifier of a namespace (optionally catalog-qualified) or of an object in it."""
    return ".".join(map(quoted, [*namespace.split("."), *name_parts]))


def _get_table_specs(wide: bool) -> list[TableSpec]:
    return [
        spec.widened() if wide else spec for spec in (CATEGORY_TABLE, SUMMARY_TABLE)
    ]
