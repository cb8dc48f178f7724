"""Column names and table schemas shared across the library."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RUN_DATE = "date_execution"
DELIVERY = "delivery_no"
STORED_CATEGORY = "activity_category"

# Columns of the published declarations dataset, with their original French names.
YEAR = "annee_consommation"
GROUP = "meta_categorie_activite"
CATEGORY = "categorie_activite"
SUBCATEGORY = "sous_categorie_activite"
COUNT = "nombre_declaration"
SURFACE = "surface_declaree"
CONSUMPTION = "consommation_declaree"
READING_DATE = "date_releve"
SITE = "site_id"
COMMENT = "commentaire"

ACTIVITY_COLUMNS = (GROUP, CATEGORY, SUBCATEGORY)
MEASURE_COLUMNS = (COUNT, SURFACE, CONSUMPTION)
CRITICAL_COLUMNS = (YEAR, *ACTIVITY_COLUMNS, *MEASURE_COLUMNS)

# Stages of a daily run, in execution order.
STAGES = ("extract", "validate", "kpi", "load", "report")


def build_schema(columns: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping from case-sensitive column name to data type."""
    return {field.name: field.dataType for field in schema}


DECLARATIONS_SCHEMA = build_schema(
    {
        RUN_DATE: DateType(),
        YEAR: LongType(),
        **dict.fromkeys(ACTIVITY_COLUMNS, StringType()),
        **dict.fromkeys(MEASURE_COLUMNS, DoubleType()),
        READING_DATE: StringType(),
        SITE: LongType(),
        COMMENT: StringType(),
    }
)

# Data columns of a declaration, excluding the snapshot's partition column.
CONTENT_COLUMNS = tuple(name for name in DECLARATIONS_SCHEMA.names if name != RUN_DATE)


@dataclass(frozen=True)
class TableSpec:
    """Definition of a keyed table: key columns are non-null and jointly unique, and values fit their column types."""

    name: str
    schema: StructType
    keys: tuple[str, ...]
    max_text_length: int | None = 255

    @property
    def values(self) -> tuple[str, ...]:
        """Names of the non-key columns."""
        return tuple(name for name in self.schema.names if name not in self.keys)

    @property
    def is_dated(self) -> bool:
        """Whether the key includes the run date, so the table can be partitioned and read by date."""
        return RUN_DATE in self.keys

    def widened(self) -> TableSpec:
        """Return a copy with 64-bit integers and 30-digit decimals, for totals that overflow the default types."""

        def widen(data_type: DataType) -> DataType:
            if isinstance(data_type, DecimalType):
                return DecimalType(30, data_type.scale)
            return LongType() if isinstance(data_type, IntegerType) else data_type

        return replace(
            self,
            schema=build_schema(
                {field.name: widen(field.dataType) for field in self.schema}
            ),
        )


CATEGORY_TABLE = TableSpec(
    name="category_history",
    schema=build_schema(
        {
            RUN_DATE: DateType(),
            STORED_CATEGORY: StringType(),
            "nb_declarations": IntegerType(),
            "total_surface_m2": DecimalType(15, 2),
            "total_consumption": DecimalType(15, 2),
            "avg_consumption": DecimalType(15, 2),
            "avg_consumption_m2": DecimalType(15, 4),
        }
    ),
    keys=(RUN_DATE, STORED_CATEGORY),
)

SUMMARY_TABLE = TableSpec(
    name="summary_history",
    schema=build_schema(
        {
            RUN_DATE: DateType(),
            "total_declarations": IntegerType(),
            "total_consumption_kwh": DecimalType(15, 2),
            "avg_consumption_kwh": DecimalType(15, 2),
            "top_category": StringType(),
            "rows_processed": IntegerType(),
            "quality_ratio": DecimalType(5, 4),
            "run_duration_s": IntegerType(),
        }
    ),
    keys=(RUN_DATE,),
)

SOURCE_FILES_SCHEMA = build_schema(
    {
        "file_id": LongType(),
        RUN_DATE: DateType(),
        DELIVERY: IntegerType(),
        "landed_at": TimestampNTZType(),
        "csv_text": StringType(),
    }
)

CATEGORY_UPDATES_SCHEMA = build_schema(
    {
        "update_id": LongType(),
        "batch_id": LongType(),
        "sent_at": TimestampNTZType(),
        RUN_DATE: DateType(),
        STORED_CATEGORY: StringType(),
        **dict.fromkeys(CATEGORY_TABLE.values, DoubleType()),
    }
)

STAGE_LOG_SCHEMA = build_schema(
    {
        "task_id": LongType(),
        "try_number": IntegerType(),
        RUN_DATE: DateType(),
        "stage": StringType(),
        "try_state": StringType(),
        "started_at": TimestampNTZType(),
        "ended_at": TimestampNTZType(),
        "n_rows": LongType(),
        "error_text": StringType(),
    }
)

QUALITY_SPECS_SCHEMA = build_schema(
    {
        "spec_name": StringType(),
        "critical_columns": ArrayType(StringType()),
        "numeric_columns": ArrayType(StringType()),
        "date_columns": ArrayType(StringType()),
        "threshold": DoubleType(),
    }
)
