"""CSV record and field parsing with native Spark expressions.

Records are delimited by LF or CRLF and fields by commas. A field that starts with a double quote extends
to its closing quote and may contain commas, line breaks and doubled quotes. Any other quote is literal.

Spark's CSV reader is not sufficient for the input files: it applies one header to all files, and cannot
detect a file that ends inside a quoted field or a record with an extra empty field.
All repeated groups below are possessive, so matching takes linear time and does not grow the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_UNQUOTED_TEXT = r'[^"\r\n]+|(?<=[^,\n])"|\r(?!\n)'
_CLOSED_FIELD = rf'{_OPENING_QUOTE}{_QUOTED_TEXT}"'
_CLOSED_RECORD = rf"(?:{_UNQUOTED_TEXT}|{_CLOSED_FIELD})++"
_RECORD = rf"(?:{_UNQUOTED_TEXT}|{_CLOSED_FIELD}?)++"
_SURROUNDING_SPACE = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte-order mark, if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_records(text: Column) -> Column:
    """Split text into records, dropping line terminators and empty lines. An unclosed quote consumes the rest."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def header_record(text: Column) -> Column:
    """Return the first record (see :func:`split_records`) without parsing the rest, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def leading_record(text: Column) -> Column:
    """Return the text through the first record's line terminator, or null if no record is terminated."""
    return F.regexp_substr(text, F.lit(rf"\A(?:\r?\n)*+{_CLOSED_RECORD}\r?\n"))


def complete_records_length(text: Column) -> Column:
    """Return the length of the text up to and including the last record terminator."""
    return F.length(F.regexp_extract(text, rf"\A(?:(?:{_CLOSED_RECORD})?+\r?\n)*+", 0))


def ends_inside_quote(text: Column) -> Column:
    """Check whether the text ends inside a quoted field. The text must start at a record boundary."""
    return ~text.rlike(rf'\A(?:[^"]+|(?<=[^,\n])"|{_CLOSED_FIELD})*+\z')


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf',((?:"{_QUOTED_TEXT}")?+[^,]*)'), 1
    )
    return F.when(record.contains('"'), quote_aware).otherwise(F.split(record, ","))


def count_fields(record: Column) -> Column:
    """Count the fields in a record without materializing them."""
    unquoted = F.when(
        record.contains('"'), F.regexp_replace(record, _CLOSED_FIELD, "")
    ).otherwise(record)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes, keeping any text after the closing quote."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a column name, and replace each space with an underscore."""
    return F.replace(
        F.lower(F.regexp_replace(name, _SURROUNDING_SPACE, "")), F.lit(" "), F.lit("_")
    )
