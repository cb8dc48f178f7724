"""Data quality queries on the declarations."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import labels, quality_reports, reading_dates, site_years
from wattledger.operators.quality import (
    DECLARATION_RULES,
    QualitySpec,
    explained_verdicts,
    flag_rows,
    quality_verdicts,
)
from wattledger.operators.quality_specs import verdicts_by_spec
from wattledger.plans.extract import extract_dates
from wattledger.plans.screening import ScreenedTables, check_snapshots, check_table
from wattledger.queries.sandbox import Sandbox
from wattledger.schema import (
    CATEGORY,
    CRITICAL_COLUMNS,
    MEASURE_COLUMNS,
    READING_DATE,
    RUN_DATE,
    YEAR,
)
from wattledger.sources import tables
from wattledger.sources.scratch import new_scratch_path

# Quality rules for the event and sales tables in the data directory.
OTHER_TABLE_RULES = {
    "events": QualitySpec(
        critical=("user_id", "ts", "event_type"), numeric=("value",), dates=("ts",)
    ),
    "orders": QualitySpec(
        critical=("o_custkey", "o_orderdate"),
        numeric=("o_totalprice",),
        dates=("o_orderdate",),
    ),
    "lineitem": QualitySpec(
        critical=("l_orderkey", "l_linenumber"),
        numeric=("l_quantity", "l_extendedprice"),
        dates=("l_shipdate",),
    ),
}

# Quality rules for snapshots. Only some snapshots have the zone code and filing date columns.
SNAPSHOT_RULES = QualitySpec(
    critical=CRITICAL_COLUMNS,
    numeric=(*MEASURE_COLUMNS, "code_zone"),
    dates=(READING_DATE, "date_depot"),
)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether at least 95% of each snapshot's rows pass the null, sign and duplicate rules."""
    return quality_verdicts(
        tables.declarations(spark, data_dir), DECLARATION_RULES, [RUN_DATE]
    )


def quality_gate_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored quality spec against every snapshot."""
    return verdicts_by_spec(
        tables.declarations(spark, data_dir),
        tables.quality_specs(spark, data_dir),
        [RUN_DATE],
    )


def quality_gate_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on three tables with different schemas and count the failing rows per rule."""
    results = (
        explained_verdicts(tables.read_table(spark, data_dir, name), spec).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, spec in OTHER_TABLE_RULES.items()
    )
    return reduce(DataFrame.unionByName, results)


def check_stored_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the deliveries and validate each calendar day's snapshot on the columns present in its schema."""
    sandbox = Sandbox(spark, data_dir)
    lake = sandbox.empty_lake()
    landing = sandbox.landing_zone()
    run_dates = [
        extraction.date_execution for extraction in extract_dates(landing, lake)
    ]
    days = (
        [
            run_dates[0] + timedelta(n)
            for n in range((run_dates[-1] - run_dates[0]).days + 1)
        ]
        if run_dates
        else []
    )
    return check_table(spark, check_snapshots(lake, days, SNAPSHOT_RULES))


def row_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each declaration with its results for all four rules, applying the date rule to the reading date."""
    spec = replace(DECLARATION_RULES, dates=(READING_DATE,))
    return flag_rows(tables.declarations(spark, data_dir), spec, [RUN_DATE])


def quality_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's failing rows per rule and column."""
    return quality_reports.rule_failures(tables.declarations(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of rows that fail the duplicate rule."""
    return quality_reports.duplicate_groups(tables.declarations(spark, data_dir))


def conflicting_site_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with conflicting declarations for the same year, which cause double counting."""
    return quality_reports.conflicting_site_years(tables.declarations(spark, data_dir))


def resolve_site_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one declaration per site and year, and report the overcounted consumption."""
    return site_years.resolve_site_years(tables.declarations(spark, data_dir))


def quality_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality by category and consumption year to find the groups that lower a snapshot's quality ratio."""
    return quality_reports.quality_by(
        tables.declarations(spark, data_dir), [CATEGORY, YEAR]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and ranges per snapshot and column to help define quality rules."""
    return quality_reports.profile_columns(tables.declarations(spark, data_dir))


def invalid_reading_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's reading dates that fail the date rule, with the failure reason."""
    return reading_dates.invalid_dates(
        tables.declarations(spark, data_dir), READING_DATE, [RUN_DATE]
    )


def date_rule_guessed_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each snapshot's most common reading date format and apply the date rule using that format."""
    return reading_dates.guess_date_format(
        tables.declarations(spark, data_dir), READING_DATE, [RUN_DATE]
    )


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the snapshots into clean and quarantine tables, and count the stored rows by failure reasons."""
    screened_tables = ScreenedTables(spark, new_scratch_path(spark, "screened"))
    screened_tables.split(tables.declarations(spark, data_dir))
    return screened_tables.counts()


def category_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map category labels that differ only in case, accents or whitespace to their canonical label."""
    return labels.label_variants(tables.declarations(spark, data_dir))


def category_label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster category labels by transitive fuzzy matching and map each to its cluster's canonical label."""
    return labels.label_clusters(tables.declarations(spark, data_dir))


def activity_hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that map to more than one activity group within a snapshot."""
    return labels.hierarchy_conflicts(tables.declarations(spark, data_dir))
