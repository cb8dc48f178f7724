"""Parsers that convert CSV fields to typed values.

Spark's casts are too lenient for type inference (they parse ``1d`` as 1.0), so each parser
validates the format before casting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values, matching the defaults of pandas' CSV reader.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_BOOLEAN = r"\A(?i:true|false)\z"


def is_missing_marker(text: Column) -> Column:
    """Check whether the text exactly matches a missing-value marker (case-sensitive)."""
    return text.isin(*MISSING_MARKERS)


def parse_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is a missing-value marker."""
    return F.when(~is_missing_marker(text), text)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a 64-bit integer, or return null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a number of any size, with an optional decimal point and exponent, as a double, or return null."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean, or return null."""
    return F.when(text.rlike(_BOOLEAN), text.try_cast("boolean"))


# Parsers for the supported column types, ordered from narrowest to most general.
PARSERS: dict[str, Callable[[Column], Column]] = {
    "integer": parse_integer,
    "double": parse_number,
    "boolean": parse_boolean,
    "string": parse_text,
}
