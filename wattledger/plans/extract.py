"""Extract each date's current CSV delivery into a typed Parquet snapshot."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattledger.concurrency import map_concurrently
from wattledger.functions.values import PARSERS
from wattledger.operators.csv_structure import IS_LONG, inspect_files, read_fields
from wattledger.operators.csv_types import DECLARED_TYPES
from wattledger.operators.ordering import top_rows
from wattledger.operators.run_dates import filter_run_dates
from wattledger.schema import CONTENT_COLUMNS, CRITICAL_COLUMNS, RUN_DATE
from wattledger.sources.lake import Lake
from wattledger.sources.landing import LandingZone
from wattledger.sources.literals import create_literal_df
from wattledger.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

# Reject deliveries with more distinct columns than this. Each file without a real header adds its own column names.
MAX_COLUMNS = 999

REPORT_SCHEMA = (
    "date_execution date, delivery_no int, n_files bigint, problems array<string>, rows_extracted bigint, "
    "missing_critical array<string>, extra_columns array<string>"
)


@dataclass(frozen=True)
class Extraction:
    """The result of extracting one date's delivery.

    The date is rejected if ``problems`` has any entry: ``no_delivery``, ``too_many_columns``, or the status of
    an invalid file. ``missing_critical`` lists the critical columns missing from at least one file.
    """

    date_execution: date
    delivery_no: int | None
    n_files: int
    problems: tuple[str, ...]
    rows_extracted: int = 0
    missing_critical: tuple[str, ...] = ()
    extra_columns: tuple[str, ...] = ()

    @property
    def accepted(self) -> bool:
        """Whether the date's snapshot was written."""
        return not self.problems


def extract_dates(
    landing: LandingZone,
    lake: Lake,
    dates: Iterable[date] | None = None,
    critical_columns: Sequence[str] = CRITICAL_COLUMNS,
    after: Mapping[date, int] | None = None,
) -> list[Extraction]:
    """Extract the given dates, defaulting to all dates in the landing zone.

    Each date's columns are determined from the file headers. Records are then parsed once into a staging
    directory, and only valid dates are published. An accepted date fully overwrites its snapshot, even if
    the new one is empty. A rejected date leaves the lake unchanged, and dates do not affect each other.

    A snapshot contains the union of its files' columns. Known columns have the same types on every
    date, so that all snapshots can be read together; extra columns are kept as strings.

    Dates in ``after`` are loaded incrementally: only files modified after the given time are extracted,
    reported and appended to the snapshot.
    """
    dates = sorted(set(landing.dates() if dates is None else dates))
    delivery_numbers = landing.current_deliveries(dates)
    with scratch_scope(landing.spark):
        files = landing.read(delivery_numbers, after)
        deliveries = _inspect_deliveries(files, headers_only=True)
        dates_by_schema: dict[tuple[str, ...], list[date]] = defaultdict(list)
        for day, delivery in deliveries.items():
            dates_by_schema[() if delivery.problems else delivery.columns].append(day)

        def process_schema_group(columns: tuple[str, ...]) -> None:
            group_files = filter_run_dates(files, dates_by_schema[columns])
            if columns:
                _stage_and_publish(
                    group_files,
                    columns,
                    {day: deliveries[day] for day in dates_by_schema[columns]},
                    lake,
                    after or (),
                )
            else:
                deliveries.update(_inspect_deliveries(group_files, headers_only=False))

        map_concurrently(landing.spark, process_schema_group, dates_by_schema)
    return [
        _build_extraction(
            day,
            delivery_numbers.get(day),
            deliveries.get(day, _DeliveryStats()),
            critical_columns,
        )
        for day in dates
    ]


def extraction_table(
    spark: SparkSession, extractions: Iterable[Extraction]
) -> DataFrame:
    """Return the extraction results as a DataFrame with one row per date."""
    return create_literal_df(spark, map(asdict, extractions), REPORT_SCHEMA)


@dataclass
class _DeliveryStats:
    """File counts by status and by column, plus parsing results, for one date's delivery."""

    files_by_status: Counter[str] = field(default_factory=Counter)
    files_by_column: Counter[str] = field(default_factory=Counter)
    has_long_record: bool = False
    n_rows: int = 0

    @property
    def problems(self) -> tuple[str, ...]:
        problem_flags = {
            "no_delivery": not self.files_by_status,
            "too_many_columns": len(self.files_by_column) > MAX_COLUMNS,
            "long_record": self.has_long_record,
        }
        return tuple(
            sorted(
                {*self.files_by_status, *filter(problem_flags.get, problem_flags)}
                - {"ok"}
            )
        )

    @property
    def extra_columns(self) -> tuple[str, ...]:
        return tuple(sorted(set(self.files_by_column) - set(CONTENT_COLUMNS)))

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            *(name for name in CONTENT_COLUMNS if name in self.files_by_column),
            *self.extra_columns,
        )


def _inspect_deliveries(
    files: DataFrame, headers_only: bool
) -> dict[date, _DeliveryStats]:
    """Count each date's files by status and by column.

    Collects at most ``MAX_COLUMNS + 1`` column names and five statuses per date to the driver, regardless of
    the number of files.
    """
    file_metadata = inspect_files(files, headers_only).select(
        RUN_DATE,
        F.posexplode(F.array_prepend("column_names", F.col("status"))).alias(
            "position", "fact"
        ),
    )
    counts = file_metadata.groupBy(
        RUN_DATE, (F.col("position") == 0).alias("is_status"), "fact"
    ).count()
    deliveries: dict[date, _DeliveryStats] = defaultdict(_DeliveryStats)
    for row in top_rows(
        counts, [RUN_DATE, "is_status"], ["fact"], MAX_COLUMNS + 1
    ).collect():
        delivery = deliveries[row[RUN_DATE]]
        (delivery.files_by_status if row.is_status else delivery.files_by_column)[
            row.fact
        ] = row["count"]
    return dict(deliveries)


def _stage_and_publish(
    files: DataFrame,
    columns: Sequence[str],
    deliveries: dict[date, _DeliveryStats],
    lake: Lake,
    append_dates: Collection[date],
) -> None:
    """Stage all dates that share a schema in one job, and publish those without a long record."""
    records, raw_fields = read_fields(files, columns, unchecked=True)
    parsers = {name: PARSERS[DECLARED_TYPES.get(name, "string")] for name in columns}
    typed_columns = (
        parse(raw_fields[name]).alias(_escape_partition_column(name, columns))
        for name, parse in parsers.items()
    )
    # A literal date lets Spark skip sorting each task's rows by partition before writing.
    partition_column = (
        F.lit(min(deliveries)) if len(deliveries) == 1 else F.col(RUN_DATE)
    )
    observation = Observation()
    observed = records.observe(
        observation,
        F.collect_set(F.when(F.col(IS_LONG), F.col(RUN_DATE))).alias("faulty"),
    )
    with lake.staging(
        observed.select(partition_column.alias(RUN_DATE), *typed_columns)
    ) as staged:
        row_counts = dict(staged.read().groupBy(RUN_DATE).count().collect())
        for run_date, delivery in deliveries.items():
            delivery.has_long_record, delivery.n_rows = run_date in observation.get[
                "faulty"
            ], row_counts.get(run_date, 0)
        valid_dates = {
            run_date
            for run_date, delivery in deliveries.items()
            if not delivery.problems
        }
        lake.publish(staged, valid_dates.difference(append_dates))
        lake.adopt(staged, valid_dates.intersection(append_dates))


def _build_extraction(
    day: date,
    delivery_no: str | None,
    delivery: _DeliveryStats,
    critical_columns: Sequence[str],
) -> Extraction:
    n_files = delivery.files_by_status.total()
    common_fields = (
        day,
        None if delivery_no is None else int(delivery_no),
        n_files,
        delivery.problems,
    )
    if delivery.problems:
        logger.warning(
            "Rejected the delivery for %s: %s.", day, ", ".join(delivery.problems)
        )
        return Extraction(*common_fields)
    logger.info("Extracted %d rows for %s.", delivery.n_rows, day)
    missing_critical = tuple(
        name for name in critical_columns if delivery.files_by_column[name] < n_files
    )
    return Extraction(
        *common_fields, delivery.n_rows, missing_critical, delivery.extra_columns
    )


def _escape_partition_column(name: str, columns: Sequence[str]) -> str:
    """If a source column name collides with the partition column, append underscores until it is unique."""
    escaped_name = name
    while name == RUN_DATE and escaped_name in columns:
        escaped_name += "_"
    return escaped_name
