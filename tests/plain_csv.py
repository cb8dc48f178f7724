"""Pure-Python, character-by-character CSV parser used as a reference for the Spark expressions."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow.parquet as pq

from wattledger.functions.values import MISSING_MARKERS
from wattledger.schema import CONTENT_COLUMNS, MEASURE_COLUMNS, SITE, YEAR


@dataclass
class ReferenceCsvFile:
    names: list[str]
    records: list[list[str]]
    status: str

    def cells(self) -> list[tuple[str, str]]:
        """Return a (column name, value) pair for each field, or an empty list if the file is malformed."""
        return (
            [cell for record in self.records for cell in zip(self.names, record)]
            if self.status == "ok"
            else []
        )

    def declarations(self) -> list[tuple]:
        """Return the records cast to the snapshot schema."""
        converters = {
            YEAR: as_integer,
            SITE: as_integer,
            **dict.fromkeys(MEASURE_COLUMNS, as_number),
        }
        row_dicts = [
            {n: v for n, v in zip(self.names, record) if v not in MISSING_MARKERS}
            for record in self.records
        ]
        return [
            tuple(
                converters.get(n, str)(row[n]) if n in row else None
                for n in CONTENT_COLUMNS
            )
            for row in row_dicts
        ]


def parse_reference_csv(text: str) -> ReferenceCsvFile:
    text = text.removeprefix("\ufeff")
    rows, fields, state, position, is_blank = [], [""], "start", 0, True
    while position < len(text):
        character = text[position]
        pair = text[position : position + 2]
        if state == "quoted":
            if pair == '""':
                fields[-1] += '"'
                position += 1
            elif character == '"':
                state = "plain"
            else:
                fields[-1] += character
        elif character == "\n" or pair == "\r\n":
            rows += [] if is_blank else [fields]
            fields, state, is_blank = [""], "start", True
        elif character == ",":
            fields = [*fields, ""]
            state = "start"
            is_blank = False
        elif character == '"' and state == "start":
            state, is_blank = "quoted", False
        else:
            fields[-1] += character
            state, is_blank = "plain", False
        position += 1
    if not is_blank and state != "quoted":
        rows.append(fields)

    column_names = (
        [re.sub(" ", "_", name.lower().strip()) for name in rows[0]] if rows else []
    )
    if state == "quoted":
        status = "unclosed_quote"
    elif (
        not column_names
        or "" in column_names
        or len(set(column_names)) < len(column_names)
    ):
        status = "bad_header"
    else:
        status = (
            "long_record" if any(len(row) > len(column_names) for row in rows) else "ok"
        )
    return ReferenceCsvFile(column_names, rows[1:], status)


def as_integer(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def as_number(text: str) -> float | None:
    try:
        return float(text) if set(text) <= set("0123456789+-.eE ") else None
    except ValueError:
        return None


def infer_narrowest_type(values: list[str], n_records: int) -> str:
    if not values:
        return "double" if n_records else "string"
    for type_name, convert in (("integer", as_integer), ("double", as_number)):
        if all(convert(value) is not None for value in values):
            return type_name
    return (
        "boolean"
        if all(value.lower() in ("true", "false") for value in values)
        else "string"
    )


def read_archive(data_dir, table_name="source_files"):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [(row, parse_reference_csv(row["csv_text"])) for row in rows]


def read_deliveries(data_dir, table_name="source_files"):
    files_by_delivery = defaultdict(list)
    for row, file in read_archive(data_dir, table_name):
        files_by_delivery[row["date_execution"], row["delivery_no"]].append(file)
    return dict(sorted(files_by_delivery.items()))


def get_accepted_files_by_date(data_dir, table_name="source_files"):
    latest_files_by_date = {
        day: files for (day, _), files in read_deliveries(data_dir, table_name).items()
    }
    return {
        day: files
        for day, files in latest_files_by_date.items()
        if all(file.status == "ok" for file in files)
    }
