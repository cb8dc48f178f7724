"""Storage-independent interface to the warehouse tables used by the jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.concurrency import WaitFn, no_wait
from wattledger.operators.constraints import (
    cast_to_table_schema,
    validate_constraints,
    affected_dates,
)
from wattledger.schema import TableSpec
from wattledger.sources.scratch import materialize_and_measure


class KeyedTable(ABC):
    """A table with the schema and constraints of ``spec``. If not keyed by run date, it is read and restored in full."""

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given run dates (default: all)."""

    @abstractmethod
    def restore(self, export: DataFrame, dates: Iterable[date] = ()) -> None:
        """Overwrite the run dates present in ``export`` with its rows, and clear any other dates in ``dates``."""

    def upsert(self, rows: DataFrame, columns: Sequence[str] | None = None) -> None:
        """Insert new keys and update ``columns`` (default: all) for matching keys. Other rows are unchanged.

        ``rows`` is evaluated twice, first to validate the table's constraints. Nothing is written if any is violated.
        """
        self.upsert_checked(
            rows, validate_constraints(rows, self.spec, columns), columns
        )

    def upsert_valid(
        self, rows: DataFrame, columns: Sequence[str] | None = None
    ) -> None:
        """Like :meth:`upsert`, for rows that satisfy the constraints by construction. Evaluates ``rows`` only once."""
        materialized, metrics = materialize_and_measure(
            rows, dates=affected_dates(self.spec)
        )
        self.upsert_checked(materialized, metrics["dates"], columns)

    def upsert_checked(
        self,
        rows: DataFrame,
        dates: Collection[date],
        columns: Sequence[str] | None = None,
        wait: WaitFn = no_wait,
    ) -> None:
        """Like :meth:`upsert`, for already validated rows whose run dates are exactly ``dates``.

        The write is committed only after ``wait`` returns, and is aborted if it raises.
        """
        if dates or not self.spec.is_dated:
            self._merge(
                cast_to_table_schema(rows, self.spec, columns),
                dates,
                columns or self.spec.values,
                wait,
            )

    @abstractmethod
    def _merge(
        self,
        rows: DataFrame,
        dates: Collection[date],
        columns: Sequence[str],
        wait: WaitFn,
    ) -> None:
        """Upsert rows that are already cast to the table's schema."""
