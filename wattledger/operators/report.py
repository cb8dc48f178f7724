"""Build the daily run report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.operators.run_dates import join_per_date
from wattledger.schema import RUN_DATE

JOB_NAME = "daily_kpi"

# Report metrics in output order, with the default used when a date has no value.
FIGURE_DEFAULTS = {
    "rows_extracted": 0,
    "rows_processed": 0,
    "nb_categories": 0,
    "total_consumption_kwh": 0.0,
    "avg_consumption_kwh": 0.0,
    "top_energy_category": "N/A",
}

REPORT_FIELDS = ("job", "execution_date", "status", *FIGURE_DEFAULTS)


def figures_or_defaults() -> list[Column]:
    """Return the report metric columns, with nulls replaced by their defaults."""
    return [
        F.coalesce(name, F.lit(default)).alias(name)
        for name, default in FIGURE_DEFAULTS.items()
    ]


def daily_reports(
    runs_df: DataFrame, summaries_df: DataFrame, job_name: str = JOB_NAME
) -> DataFrame:
    """Return the run date and the nine report fields for each row of ``runs_df``, which supplies ``rows_extracted``."""
    return join_per_date(runs_df, summaries_df, "left").select(
        RUN_DATE,
        F.lit(job_name).alias("job"),
        F.col(RUN_DATE).cast("string").alias("execution_date"),
        F.lit("SUCCESS").alias("status"),
        *figures_or_defaults(),
    )


def report_json(pretty: bool = False) -> Column:
    """Serialize a report as a JSON object, preserving field order and leaving non-ASCII text unescaped."""
    return F.to_json(F.struct(*REPORT_FIELDS), {"pretty": str(pretty).lower()})
