"""Monthly and yearly consumption trends per category within a snapshot.

Window functions run over monthly or yearly aggregates, never over raw declarations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattledger.functions.dates import parse_iso_day
from wattledger.functions.numbers import intensity
from wattledger.operators.kpi import sum_measures, pooled_intensity, filter_usable_rows
from wattledger.schema import CATEGORY, READING_DATE, RUN_DATE, SITE, YEAR


def monthly_evolution(
    declarations: DataFrame, date_column: str = READING_DATE
) -> DataFrame:
    """Compute monthly consumption and month-over-month change per category from a string date column.

    Rows without a valid date are dropped. The change is null if the previous calendar month has no rows.
    """
    month = F.col("month_start")
    parsed_date = parse_iso_day(F.col(date_column))
    dated_df = filter_usable_rows(declarations, CATEGORY).withColumn(
        "month_start", F.trunc(parsed_date, "month")
    )
    window = Window.partitionBy(RUN_DATE, CATEGORY).orderBy(month)
    prev_total = F.when(
        F.add_months(F.lag(month).over(window), 1) == month,
        F.lag("total_consumption").over(window),
    )
    total = F.col("total_consumption")
    # Filter out the null month last so that Spark does not parse every date a second time for the filter.
    return (
        sum_measures(dated_df, [RUN_DATE, CATEGORY, month])
        .select(
            RUN_DATE,
            CATEGORY,
            month,
            "n_rows",
            total,
            (total / F.col("n_rows")).alias("avg_consumption"),
            (total - prev_total).alias("change_kwh"),
            F.try_divide(total - prev_total, prev_total).alias("change_ratio"),
        )
        .filter(month.isNotNull())
    )


def yearly_intensities(declarations: DataFrame) -> DataFrame:
    """Aggregate surface, consumption and intensity per date, category and consumption year."""
    return sum_measures(
        filter_usable_rows(declarations, CATEGORY, YEAR), [RUN_DATE, CATEGORY, YEAR]
    ).select(
        RUN_DATE,
        CATEGORY,
        YEAR,
        "total_surface_m2",
        "total_consumption",
        pooled_intensity().alias("intensity"),
    )


def yearly_evolution(declarations: DataFrame) -> DataFrame:
    """Return :func:`yearly_intensities` with the year-over-year change and an index (first year = 100)."""
    window = Window.partitionBy(RUN_DATE, CATEGORY).orderBy(YEAR)
    return yearly_intensities(declarations).withColumns(
        {
            "change_ratio": F.try_divide(
                "intensity", _previous_year_value("intensity", window)
            )
            - 1,
            "intensity_index": F.try_divide(
                100 * F.col("intensity"), F.first("intensity").over(window)
            ),
        }
    )


def like_for_like_change(declarations: DataFrame) -> DataFrame:
    """Compare each category's intensity year over year, using only sites that declared in both years."""
    site_window = Window.partitionBy(RUN_DATE, CATEGORY, SITE).orderBy(YEAR)
    yearly_df = sum_measures(
        filter_usable_rows(declarations, CATEGORY, YEAR, SITE),
        [RUN_DATE, CATEGORY, SITE, YEAR],
    )
    matched_df = yearly_df.withColumns(
        {
            "previous_surface": _previous_year_value("total_surface_m2", site_window),
            "previous_consumption": _previous_year_value(
                "total_consumption", site_window
            ),
        }
    ).filter(F.col("previous_surface").isNotNull())
    current_intensity = intensity(F.sum("total_consumption"), F.sum("total_surface_m2"))
    prev_intensity = intensity(F.sum("previous_consumption"), F.sum("previous_surface"))
    return matched_df.groupBy(RUN_DATE, CATEGORY, YEAR).agg(
        F.count("*").alias("n_sites"),
        current_intensity.alias("intensity"),
        prev_intensity.alias("previous_intensity"),
        F.try_divide(current_intensity, prev_intensity).alias("intensity_ratio"),
        F.count_if(F.col("total_consumption") < F.col("previous_consumption")).alias(
            "sites_reducing"
        ),
    )


def _previous_year_value(col_name: str, window: WindowSpec) -> Column:
    return F.when(
        F.lag(YEAR).over(window) + 1 == F.col(YEAR), F.lag(col_name).over(window)
    )
