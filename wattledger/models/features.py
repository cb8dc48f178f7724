"""Training data selection and log-scale feature transforms for the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import nan_safe_cols
from wattledger.functions.numbers import clamp, is_finite
from wattledger.operators.joins import lookup
from wattledger.operators.run_dates import dates_in
from wattledger.schema import (
    CONSUMPTION,
    CRITICAL_COLUMNS,
    RUN_DATE,
    SITE,
    SURFACE,
    YEAR,
)


def current_declarations(declarations: DataFrame) -> DataFrame:
    """Return each site-year's rows from the latest snapshot that contains it, with NaN replaced by null.

    Most site-years are in the latest snapshot overall, so only those missing from it need a join.
    """
    with_keys = declarations.filter(F.col(SITE).isNotNull() & F.col(YEAR).isNotNull())
    rows = with_keys.select(
        RUN_DATE, *nan_safe_cols(declarations, [SITE, *CRITICAL_COLUMNS])
    )
    is_latest = F.col(RUN_DATE).isin(dates_in(declarations)[-1:])
    missing_keys = (
        with_keys.groupBy(SITE, YEAR)
        .agg(F.max(RUN_DATE).alias(RUN_DATE))
        .filter(~is_latest)
    )
    last_seen = lookup(
        rows.filter(~is_latest), missing_keys, [SITE, YEAR, RUN_DATE], "left_semi"
    )
    return rows.filter(is_latest).unionByName(last_seen).drop(RUN_DATE)


def safe_log(name: str) -> Column:
    """Return the natural logarithm of a column, or null unless the value is positive and finite."""
    return F.when(is_finite(name), F.log(name))


def log_intensity() -> Column:
    """Return ``log(consumption / surface)``, or null unless both measures are positive and finite."""
    return safe_log(CONSUMPTION) - safe_log(SURFACE)


def safe_exp(value: Column) -> Column:
    """Return the exponential, clamping the input so that the result is a positive, finite double."""
    return F.exp(clamp(value, -700.0, 700.0))
