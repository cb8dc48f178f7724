"""Builders for small test inputs. All rows, labels and files are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.schema import CONTENT_COLUMNS, DECLARATIONS_SCHEMA
from wattledger.sources.landing import LandingZone

DAY_1, DAY_2, DAY_3, DAY_4, DAY_5, DAY_6 = (date(2025, 3, n) for n in range(1, 7))
NAN, INF = float("nan"), float("inf")
HEADER = ",".join(CONTENT_COLUMNS)


def make_declaration(
    day=DAY_1,
    year=2020,
    group="Tertiaire",
    category="Bureaux",
    subcategory="Standard",
    count=1.0,
    surface=100.0,
    kwh=1000.0,
    read_on="2020-01-15",
    site=1,
    comment=None,
) -> tuple:
    """Build a declaration row. The defaults produce a valid, usable record."""
    return (
        day,
        year,
        group,
        category,
        subcategory,
        count,
        surface,
        kwh,
        read_on,
        site,
        comment,
    )


def make_distinct_declarations(n_rows: int, start: int = 0, **overrides) -> list[tuple]:
    """Build declaration rows with distinct site and consumption values."""
    return [
        make_declaration(**{"site": i, "kwh": 1000.0 + i, **overrides})
        for i in range(start, start + n_rows)
    ]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: StructType | str = DECLARATIONS_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from the rows."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def write_table(
    path: Path, rows: Iterable[Sequence], schema: StructType | str = DECLARATIONS_SCHEMA
) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ),
        path,
    )


def to_csv_text(rows: Iterable[Sequence]) -> str:
    """Serialize declaration rows to CSV text. Values that require quoting are not supported."""
    records = (
        ",".join("" if value is None else str(value) for value in row[1:])
        for row in rows
    )
    return "\n".join([HEADER, *records]) + "\n"


def write_delivery(
    landing: LandingZone,
    day: date,
    files: Mapping[str, str | bytes],
    number: int | str = 1,
) -> None:
    """Write files to a delivery directory in the landing zone."""
    delivery_dir = Path(landing.delivery_path(day, number))
    delivery_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (delivery_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


def get_parquet_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a directory, to detect whether a job rewrote it."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


# Twelve rows whose expected results are calculated by hand in the tests.
WORKED_EXAMPLE = [
    make_declaration(subcategory="Standard", count=2, surface=100, kwh=10000, site=1),
    make_declaration(
        subcategory="Flex",
        count=3,
        surface=300,
        kwh=50000,
        read_on="2020-02-15",
        site=2,
    ),
    make_declaration(category="Commerce", surface=50, kwh=7500, site=3),
    make_declaration(
        category="Commerce", surface=50, kwh=7500, read_on="2020-03-20", site=4
    ),
    make_declaration(category="École", count=4, surface=100000, kwh=13496, site=5),
    make_declaration(
        category="Santé", count=None, surface=200, kwh=0, read_on="2020-02-29", site=6
    ),
    make_declaration(category=None, count=5, surface=10, kwh=1000, site=7),
    make_declaration(subcategory="Vide", surface=0, kwh=999, site=8),
    make_declaration(subcategory="Erreur", surface=20, kwh=-5, site=9),
    make_declaration(category="Hôtel", surface=None, kwh=400, site=10),
    make_declaration(category="Hôtel", surface=40, kwh=NAN, read_on=None, site=11),
    make_declaration(
        year=2021,
        category="Logistique",
        count=-1,
        surface=200,
        kwh=203,
        read_on="2021-02-29",
        site=12,
    ),
]
