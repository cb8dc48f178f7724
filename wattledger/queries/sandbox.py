"""Isolated copies of the data stores, so jobs can run against a data directory without modifying it."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import Any, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.concurrency import map_concurrently
from wattledger.schema import CATEGORY_TABLE, SUMMARY_TABLE, TableSpec
from wattledger.sources import tables
from wattledger.sources.dialects import identifier
from wattledger.sources.lake import Lake
from wattledger.sources.landing import LandingZone
from wattledger.sources.parquet_table import ParquetTable
from wattledger.sources.scratch import new_scratch_path
from wattledger.sources.storage import configure_file_stream
from wattledger.sources.warehouse import TOP_CONSUMERS_VIEW, Warehouse

Result = TypeVar("Result")

_N_MICRO_BATCHES = 2


def split_into_micro_batches(df: DataFrame) -> list[DataFrame]:
    """Split a stored table round-robin into micro-batches, so that dates and duplicate rows span batches."""
    return [
        df.filter(F.monotonically_increasing_id() % _N_MICRO_BATCHES == i)
        for i in range(_N_MICRO_BATCHES)
    ]


class Sandbox:
    """Data stores in the shared scratch directory, each seeded with an unmodified table from the data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._root = new_scratch_path(spark, "sandbox")

    def path(self, name: str) -> str:
        """Return a path in the sandbox for a job's output."""
        return f"{self._root}/{name}"

    def together(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run independent steps, such as seeding stores, concurrently and return their results in order."""
        return map_concurrently(self._spark, lambda step: step(), steps)

    def landing_zone(self, archive: DataFrame | None = None) -> LandingZone:
        """Return a landing zone with one file per download in ``archive`` (default: ``source_files``)."""
        landing = LandingZone(self._spark, self.path("landing"))
        landing.restore(
            tables.source_files(self._spark, self._data_dir)
            if archive is None
            else archive
        )
        return landing

    def empty_lake(self) -> Lake:
        """Return a lake without seeding any snapshots."""
        return Lake(self._spark, self.path("lake"))

    def lake(self) -> Lake:
        """Create a lake with one snapshot of the declarations per run date."""
        lake = self.empty_lake()
        lake.write(tables.declarations(self._spark, self._data_dir))
        return lake

    def category_table(self, spec: TableSpec = CATEGORY_TABLE) -> ParquetTable:
        """Create the category table, seeded with historical data."""
        return self._table(spec, tables.category_history(self._spark, self._data_dir))

    def summary_table(self) -> ParquetTable:
        """Create the summary table, seeded with historical data."""
        return self._table(
            SUMMARY_TABLE, tables.summary_history(self._spark, self._data_dir)
        )

    def warehouse(self) -> Warehouse:
        """Create a warehouse with both tables seeded with historical data."""
        return Warehouse(*self.together(self.category_table, self.summary_table))

    def outdated_database_warehouse(self, url: str) -> Warehouse:
        """Create a database warehouse with historical data in both tables and an outdated view with no date filter."""
        warehouse = Warehouse.in_database(self._spark, url)
        warehouse.category.restore(tables.category_history(self._spark, self._data_dir))
        warehouse.summary.restore(tables.summary_history(self._spark, self._data_dir))
        warehouse.category.replace_view(
            TOP_CONSUMERS_VIEW, f"SELECT * FROM {identifier(CATEGORY_TABLE.name)}"
        )
        return warehouse

    def replay(self, df: DataFrame, job: Callable[[DataFrame], Result]) -> Result:
        """Stream ``df`` in micro-batches, restarting ``job`` after writing each one, and return its last result."""
        input_dir = self.path("arrivals")
        for batch_df in split_into_micro_batches(df):
            batch_df.write.mode("append").parquet(input_dir)
            result = job(
                configure_file_stream(self._spark.readStream.schema(df.schema)).parquet(
                    input_dir
                )
            )
        return result

    @contextmanager
    def embedded_database(self) -> Iterator[str]:
        """Yield the JDBC URL of a new in-memory Derby database, visible only to this process."""
        java = self._spark._jvm.java
        java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = f"jdbc:derby:memory:sandbox_{uuid.uuid4().hex}"
        java.sql.DriverManager.getConnection(f"{url};create=true").close()
        try:
            yield url
        finally:
            # Derby reports a successful drop with an exception.
            with suppress(Py4JJavaError):
                java.sql.DriverManager.getConnection(f"{url};drop=true")

    def _table(self, spec: TableSpec, seed_df: DataFrame) -> ParquetTable:
        table = ParquetTable(self._spark, self.path(f"warehouse/{spec.name}"), spec)
        table.restore(seed_df)
        return table
