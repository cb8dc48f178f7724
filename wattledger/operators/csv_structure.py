"""Parse CSV headers and records, and detect structural errors.

Every function takes a DataFrame with the text of one file per row in ``csv_text`` and passes the
other columns through. Each file is parsed using its own header, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import csv_text
from wattledger.functions.columns import first_matching_label
from wattledger.schema import CRITICAL_COLUMNS

TEXT = "csv_text"
IS_LONG = "_is_long"

# In order of precedence: a file with several errors gets the first matching status.
STATUSES = ("bad_encoding", "unclosed_quote", "bad_header", "long_record", "ok")


def parse_files(files: DataFrame) -> DataFrame:
    """Replace the text with normalised ``column_names``, ``records``, their field counts (``widths``) and a ``status``.

    The status is the first match among ``unclosed_quote``, ``bad_header`` (no header, or a blank or
    duplicate column name), ``long_record`` (more fields than the header) and ``ok``.
    """
    lines = F.col("_lines")
    checks = {
        "unclosed_quote": csv_text.ends_inside_quote(
            F.try_element_at(lines, F.lit(-1))
        ),
        "bad_header": _has_bad_header(),
        "long_record": F.array_max("widths") > F.size("column_names"),
    }
    return (
        files.withColumn(
            "_lines",
            csv_text.split_records(csv_text.strip_byte_order_mark(F.col(TEXT))),
        )
        .withColumn("column_names", _column_names(F.get(lines, 0)))
        .withColumn("records", F.slice(lines, 2, F.size(lines)))
        .withColumn("widths", F.transform("records", csv_text.count_fields))
        .withColumn("status", first_matching_label(checks, otherwise="ok"))
        .drop(TEXT, "_lines")
    )


def inspect_files(chunks: DataFrame, headers_only: bool = False) -> DataFrame:
    """Return each file's ``status`` and ``column_names``, whether it is a single row or split into chunks.

    The other columns must identify the file. With ``headers_only``, the text is not split into records,
    so records with extra fields are not detected.
    """
    checked = chunks.withColumn("_is_utf8", F.is_valid_utf8(TEXT))
    if headers_only:
        text = csv_text.strip_byte_order_mark(F.col(TEXT))
        checks = {
            "unclosed_quote": csv_text.ends_inside_quote(text),
            "bad_header": _has_bad_header(),
        }
        checked = _with_column_names(checked).withColumn(
            "status", first_matching_label(checks, otherwise="ok")
        )
    else:
        checked = parse_files(checked)
    precedence = F.lit(list(STATUSES))
    rank = (
        F.when(F.col("_is_utf8"), F.array_position(precedence, F.col("status")))
        .otherwise(1)
        .cast("int")
    )
    file_status = checked.groupBy(*_non_text_columns(chunks)).agg(
        F.min(F.struct(rank.alias("rank"), "column_names")).alias("_")
    )
    return file_status.select(
        *_non_text_columns(chunks),
        F.element_at(precedence, F.col("_.rank")).alias("status"),
        "_.column_names",
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, column count, and total, short and long record counts.

    The counts are null for a file with an unclosed quote, where they would be meaningless.
    """
    n_columns = F.size("column_names")
    counts = {
        "n_columns": n_columns,
        "n_records": F.size("records").cast("bigint"),
        "short_records": F.size(
            F.filter("widths", lambda width: width < n_columns)
        ).cast("bigint"),
        "long_records": F.size(
            F.filter("widths", lambda width: width > n_columns)
        ).cast("bigint"),
    }
    is_countable = F.col("status") != "unclosed_quote"
    return parse_files(files).select(
        *_non_text_columns(files),
        "status",
        *(F.when(is_countable, count).alias(name) for name, count in counts.items()),
    )


def find_malformed_records(files: DataFrame) -> DataFrame:
    """Return the raw records with too few fields (``short``), too many (``long``) or an ``unclosed_quote``.

    ``record_no`` is 1-based and excludes the header.
    """
    n_fields = F.col("n_fields")
    n_columns = F.col("n_columns")
    checks = {
        "unclosed_quote": csv_text.ends_inside_quote(F.col("record")),
        "long": n_fields > n_columns,
        "short": n_fields < n_columns,
    }
    return (
        parse_files(files)
        .withColumn("n_columns", F.size("column_names"))
        .select(
            *_non_text_columns(files),
            n_columns,
            F.posexplode_outer("records").alias("position", "record"),
        )
        .withColumn("n_fields", csv_text.count_fields(F.col("record")))
        .withColumns(
            {"record_no": F.col("position") + 1, "fault": first_matching_label(checks)}
        )
        .filter(F.col("fault").isNotNull())
        .select(*_non_text_columns(files), "record_no", "fault", "record")
    )


def raw_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the records of well-formed files, with ``columns`` as unquoted but otherwise unmodified strings."""
    records, fields = read_fields(files, columns)
    return records.select(
        *_non_text_columns(files), *(fields[name].alias(name) for name in columns)
    )


def check_headers(
    files: DataFrame, critical_cols: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """Return each file's normalised column names, duplicate names and missing critical columns."""
    names = F.col("column_names")
    duplicates = F.filter(
        names, lambda name, position: F.array_position(names, name) <= position
    )
    return _with_column_names(files).select(
        *_non_text_columns(files),
        names,
        F.sort_array(F.array_distinct(duplicates)).alias("colliding_names"),
        missing_header_columns(critical_cols).alias("missing_critical"),
    )


def missing_header_columns(required_cols: Sequence[str]) -> Column:
    """Return the ``required_cols`` missing from a parsed file's header, in the order given."""
    return F.array_except(
        F.lit(list(required_cols)).cast("array<string>"), "column_names"
    )


def read_fields(
    files: DataFrame, columns: Sequence[str], unchecked: bool = False
) -> tuple[DataFrame, dict[str, Column]]:
    """Return one row per record, and a mapping from each column name to an expression for its unquoted text.

    The text is null if a file lacks the column or a record is too short. Malformed files are skipped
    unless ``unchecked`` is set, in which case ``IS_LONG`` flags records with more fields than their header.
    """
    passthrough_cols = _non_text_columns(files)
    indices = range(len(columns))
    positions = [
        F.array_position("column_names", name).cast("int") - 1 for name in columns
    ]
    records = (
        parse_files(files)
        .select(
            *passthrough_cols,
            *(positions[i].alias(f"_position_{i}") for i in indices),
            F.size("column_names").alias("_n_columns"),
            "records" if unchecked else _null_unless_ok("records"),
        )
        .withColumn("_record", F.explode_outer("records"))
        .filter(F.col("_record").isNotNull())
        .withColumn("_fields", csv_text.split_fields(F.col("_record")))
        .select(
            *passthrough_cols,
            (F.size("_fields") > F.col("_n_columns")).alias(IS_LONG),
            *(
                csv_text.unquote(F.get("_fields", f"_position_{i}")).alias(f"_text_{i}")
                for i in indices
            ),
        )
    )
    return records, {name: F.col(f"_text_{i}") for i, name in enumerate(columns)}


def explode_fields(files: DataFrame) -> DataFrame:
    """Return one row per record and header column, with ``position``, ``column_name`` and the unquoted ``text``.

    The text is null if the record is too short. A header-only file produces one row per column
    with ``has_record`` false, and a malformed file produces one row with a null column name.
    """
    return (
        parse_files(files)
        .select(
            *_non_text_columns(files),
            _null_unless_ok("column_names"),
            _null_unless_ok("records"),
        )
        .withColumn("_record", F.explode_outer("records"))
        .withColumn("_fields", csv_text.split_fields(F.col("_record")))
        .select(
            "*", F.posexplode_outer("column_names").alias("position", "column_name")
        )
        .select(
            *_non_text_columns(files),
            "position",
            "column_name",
            csv_text.unquote(F.get("_fields", "position")).alias("text"),
            F.col("_fields").isNotNull().alias("has_record"),
        )
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise any DataFrame's column names like CSV headers. Raise ``ValueError`` on blank or duplicate names."""
    names = ["_".join(name.strip().lower().split(" ")) for name in df.columns]
    invalid_names = sorted(
        {name for name in names if not name or names.count(name) > 1}
    )
    if invalid_names:
        raise ValueError(
            f"Column names are blank or collide once normalised: {invalid_names}"
        )
    return df.toDF(*names)


def _with_column_names(files: DataFrame) -> DataFrame:
    headers = files.withColumn(
        "_header", csv_text.header_record(csv_text.strip_byte_order_mark(F.col(TEXT)))
    )
    return headers.withColumn("column_names", _column_names(F.col("_header")))


def _has_bad_header() -> Column:
    names = F.col("column_names")
    return (
        (F.size(names) == 0)
        | F.array_contains(names, "")
        | (F.array_distinct(names) != names)
    )


def _column_names(header: Column) -> Column:
    """Return a header's normalised column names, or an empty array if it is missing or has an unclosed quote."""
    names = F.transform(
        csv_text.split_fields(header),
        lambda name: csv_text.normalize_name(csv_text.unquote(name)),
    )
    return F.when(~csv_text.ends_inside_quote(header), names).otherwise(F.array())


def _null_unless_ok(name: str) -> Column:
    """Return the named column if the parsed file's status is ``ok``, otherwise null.

    Exploding this is cheaper than filtering on the status, because predicate pushdown would move the
    filter below the parsing step and reparse each file for every reference to the result.
    """
    return F.when(F.col("status") == "ok", F.col(name)).alias(name)


def _non_text_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != TEXT]
