"""Arithmetic on doubles: missing values, energy intensity and the two rounding methods for published metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Check whether the value is neither NaN nor infinite."""
    return F.abs(value) < math.inf


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def array_sum(values: Column | str) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def intensity(consumption: Column | str, floor_area: Column | str) -> Column:
    """Return energy intensity in kWh per square metre, or null if the floor area is null or zero."""
    return F.try_divide(consumption, floor_area)


def round_scaled(value: Column, digits: int) -> Column:
    """Scale by a power of ten, round half to even and scale back, all in double precision.

    This matches NumPy. Spark's ``round`` and ``bround`` use the double's decimal string
    representation instead, so they round 1.015 to 1.02 whereas this returns 1.01.
    """
    scale = float(10**digits)
    return F.rint(value * scale) / scale


def round_exact(value: Column, digits: int) -> Column:
    """Round half to even using the double's exact binary value, matching Python's ``round``."""
    formatted = F.call_function("format_number", value, F.lit("0." + "0" * digits))
    return F.when(is_finite(value), formatted.cast("double")).otherwise(value)
