"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattledger import schema
from wattledger.sources.splits import (
    LOG_SPLIT_LIMITS,
    SNAPSHOT_SPLIT_LIMITS,
    read_with_split_limits,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str, layout: StructType | None = None
) -> DataFrame:
    """Read an input table. Passing a schema as ``layout`` avoids a schema inference job."""
    reader = spark.read if layout is None else spark.read.schema(layout)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated declarations, which hold a full snapshot of the source for each run date."""
    path = f"{data_dir}/declarations.parquet"
    return read_with_split_limits(
        spark,
        SNAPSHOT_SPLIT_LIMITS,
        lambda reader: reader.schema(schema.DECLARATIONS_SCHEMA).parquet(path),
    )


def source_files(
    spark: SparkSession, data_dir: str, name: str = "source_files"
) -> DataFrame:
    """Read an archive of downloaded CSV files, with one row per file.

    CSV text compresses well and is expensive to parse, so a small archive is repartitioned across all cores.
    The shuffle is skipped if there are already enough partitions.
    """
    files_df = read_table(spark, data_dir, name, schema.SOURCE_FILES_SCHEMA)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        files_df
        if files_df.rdd.getNumPartitions() >= parallelism
        else files_df.repartition(parallelism, "file_id")
    )


def source_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of later downloads, which were delivered unsplit and may have extra columns."""
    return source_files(spark, data_dir, "source_downloads")


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export of the warehouse's category table."""
    return read_table(spark, data_dir, "category_history", schema.CATEGORY_TABLE.schema)


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export of the warehouse's daily summary table."""
    return read_table(spark, data_dir, "summary_history", schema.SUMMARY_TABLE.schema)


def category_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batches of category KPI updates from reruns, not yet validated or loaded."""
    return read_table(
        spark, data_dir, "category_updates", schema.CATEGORY_UPDATES_SCHEMA
    )


def stage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of task attempts from previous runs, which may contain duplicates."""
    return read_stage_log(spark, f"{data_dir}/stage_log.parquet")


def read_stage_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the stage log at ``path`` with a bounded split size."""
    return read_with_split_limits(
        spark,
        LOG_SPLIT_LIMITS,
        lambda reader: reader.schema(schema.STAGE_LOG_SCHEMA).parquet(path),
    )


def quality_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the named quality gate configurations."""
    return read_table(spark, data_dir, "quality_specs", schema.QUALITY_SPECS_SCHEMA)
