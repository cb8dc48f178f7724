"""Helpers for small DataFrames built on the driver, such as one status row per run date."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession,
    rows: Iterable[Mapping[str, Any]],
    schema_or_ddl: StructType | str,
) -> DataFrame:
    """Create a DataFrame from local rows. Using Arrow embeds them in the query plan and avoids Python tasks."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_to_literal_df(df: DataFrame) -> DataFrame:
    """Collect ``df`` and embed its rows in the query plan. It must be size-checked or have one row per run date."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)
