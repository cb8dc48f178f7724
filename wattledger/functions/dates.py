"""Strict date parsing, and durations that are independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_FORMAT = rf"\A{_ISO_DAY}(?:[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?\z"
_ISO_WITH_VALID_TIME = (
    rf"\A(?!0000){_ISO_DAY}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)


def matches_iso_format(text: Column) -> Column:
    """Check whether the text matches ``yyyy-MM-dd``, optionally followed by a space or T and ``HH:mm:ss``."""
    return text.rlike(_ISO_FORMAT)


def parse_iso_day(text: Column) -> Column:
    """Parse an ISO string as a date, returning null if its format, date or time is invalid."""
    return F.when(text.rlike(_ISO_WITH_VALID_TIME), text.try_cast("date"))


def parse_day(text: Column, date_format: str) -> Column:
    """Parse a date with a Spark datetime pattern, returning null on failure.

    Spark's parser throws and catches an exception for every invalid value, so all-numeric
    patterns get a cheap regex pre-check.
    """
    parsed_date = F.try_to_timestamp(text, F.lit(date_format)).cast("date")
    if not re.fullmatch(r"(?:yyyy|MM?(?!M)|dd?|HH|mm|ss|'T'|[-/.: ])+", date_format):
        return parsed_date
    format_regex = re.sub(
        r"[yMdHms]+", "[0-9]+", re.escape(date_format.replace("'", ""))
    )
    return F.when(text.rlike(rf"\A{format_regex}\z"), parsed_date)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds from ``start`` to ``end``, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")
