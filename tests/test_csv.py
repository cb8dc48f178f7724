"""Tests for CSV parsing and ingestion. The malformed files in these tests are synthetic."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import table
from tests.comparison import assert_same_rows
from tests.plain_csv import (
    get_accepted_files_by_date,
    read_archive,
    as_integer,
    as_number,
    read_deliveries,
    infer_narrowest_type,
    parse_reference_csv,
)
from wattledger.functions import csv_text
from wattledger.functions.values import MISSING_MARKERS, parse_integer, parse_number
from wattledger.operators.csv_structure import (
    inspect_files,
    normalize_columns,
    parse_files,
)
from wattledger.operators.csv_types import DECLARED_TYPES
from wattledger.queries import ingestion
from wattledger.schema import CONTENT_COLUMNS, CRITICAL_COLUMNS
from wattledger.sources.csv_files import CsvFiles, MalformedCsvError, read_csv


def collect_parsed_files(files_df):
    fields = F.transform(
        "records",
        lambda record: F.transform(csv_text.split_fields(record), csv_text.unquote),
    )
    return parse_files(files_df).withColumn("records", fields).collect()


def reference_column_profiles(files):
    valid_files = [file for file in files if file.status == "ok"]
    values_by_column = {name: [] for file in valid_files for name in file.names}
    for name, text in (
        cell
        for file in valid_files
        for cell in file.cells()
        if cell[1] not in MISSING_MARKERS
    ):
        values_by_column[name].append(text)
    n_records = sum(len(file.records) for file in valid_files)
    return {
        name: (
            infer_narrowest_type(values, n_records),
            len(values),
            n_records - len(values),
        )
        for name, values in values_by_column.items()
    }


def test_parser_matches_reference_on_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\r\n', repeat=length)
    ]
    rng = random.Random(1)
    tokens = [
        "a",
        "B",
        " ",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "#",
        "\ufeff",
        "É",
        "\U0001f3e0",
        "\u2028",
        "\0",
    ]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(3000)]
    for row in collect_parsed_files(
        table(spark, zip(texts, texts), "original string, csv_text string")
    ):
        expected = parse_reference_csv(row.original)
        assert (row.status, row.column_names) == (
            expected.status,
            expected.names,
        ), repr(row.original)
        if row.status != "unclosed_quote":
            assert (row.records, row.widths) == (
                expected.records,
                list(map(len, expected.records)),
            ), repr(row.original)


def test_large_fields_do_not_cause_stack_overflow(spark):
    value = 'x",\n' * 200_000
    text = 'a,b\n"' + value.replace('"', '""') + '",' + 'y"\r' * 100_000 + "z"
    (row,) = collect_parsed_files(table(spark, [(text,)], "csv_text string"))
    assert (row.status, row.records) == ("ok", [[value, 'y"\r' * 100_000 + "z"]])


def test_numeric_parsers_accept_only_valid_literals(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("01+-.e ", repeat=length)
    ]
    texts += [
        "1d",
        "1f",
        "0x1F",
        "12,5",
        "1 000",
        "inf",
        "Infinity",
        "NaN",
        "\t1",
        "1\n",
        "١",
        "1_0",
        "1E400",
    ]
    texts += [str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 30 + "7", "9" * 400]
    text_col = F.col("text")
    actual_df = table(spark, zip(texts), "text string").select(
        text_col, parse_integer(text_col), parse_number(text_col)
    )
    assert_same_rows(actual_df, [(t, as_integer(t), as_number(t)) for t in texts])


@pytest.mark.parametrize("lines_per_piece", [1, 2, 5])
def test_splitting_large_files_into_chunks_preserves_records(
    spark, tmp_path, settings, lines_per_piece
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2048",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(lines_per_piece)
    fields = [
        "a",
        "",
        'x"y',
        '"1\n2"',
        '"\n\n\n,""\r\n"',
        '","',
        '"\n"',
        "\ufeff",
        '"a\n"b"',
        "\r",
    ]

    def make_valid_csv(n_records):
        records = (
            ",".join(rng.choices(fields, k=rng.randint(1, 3))) for _ in range(n_records)
        )
        return (
            rng.choice(["", "\ufeff", "\ufeff\n\n\n"])
            + '"h\n1",h2,h3\n'
            + "".join(r + "\r\n" for r in records)
        )

    texts = [make_valid_csv(rng.randrange(12)) for _ in range(60)] + [
        make_valid_csv(1500),
        make_valid_csv(40) + '"open\n' + "x\n" * 40,
        "\n\n",
    ]
    texts += ["".join(rng.choices('a,"\n\n', k=25)) for _ in range(150)] + [
        "a,b\n1,2\r"
    ]
    texts += [
        "",
        "\ufeff",
        make_valid_csv(9) + '1,2,3,4\n"open\n' + "x\n" * 9,
        "a,a\n1,2,3\n" * 9,
    ]
    for file_index, text in enumerate(texts):
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())

    chunks_df = CsvFiles(
        spark, [str(tmp_path)], whole_file_bytes=1, lines_per_piece=lines_per_piece
    ).texts()
    statuses = {
        int(Path(file.path).stem): file.status
        for file in inspect_files(chunks_df).collect()
    }
    chunks_by_file = defaultdict(list)
    for chunk in collect_parsed_files(chunks_df):
        chunks_by_file[int(Path(chunk.path).stem)].append(chunk)
    assert len(chunks_by_file[60]) > 300
    for file_index, text in enumerate(texts):
        expected = parse_reference_csv(text)
        assert statuses[file_index] == expected.status, repr(text)
        if expected.status == "ok":
            assert all(
                chunk.column_names == expected.names
                for chunk in chunks_by_file[file_index]
            )
            assert sorted(
                r for chunk in chunks_by_file[file_index] for r in chunk.records
            ) == sorted(expected.records), repr(text)


def test_read_csv_infers_types_from_all_values(spark, tmp_path):
    header = "\N{BYTE ORDER MARK} Whole ,Année-N.1,Mixed,Day,Flag,Gap\n"
    (tmp_path / "a.csv").write_text(
        header + '1,1,1,2024-01-01,TRUE\n\nNA,2.5,"1d",,false,', encoding="utf-8"
    )
    df = read_csv(spark, str(tmp_path / "a.csv"))
    assert df.schema.simpleString() == (
        "struct<whole:bigint,année-n.1:double,mixed:string,day:string,flag:boolean,gap:double>"
    )
    assert_same_rows(
        df,
        [(1, 1.0, "1", "2024-01-01", True, None), (None, 2.5, "1d", None, False, None)],
    )


def test_read_csv_raises_on_malformed_or_missing_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2,\n")
    (tmp_path / "empty.csv").touch()
    with pytest.raises(MalformedCsvError, match="long_record"):
        read_csv(spark, str(tmp_path / "a.csv"))
    with pytest.raises(MalformedCsvError, match="bad_header"):
        read_csv(spark, str(tmp_path / "empty.csv"))
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent.csv"))


def test_normalize_columns(spark):
    assert normalize_columns(spark.range(1).toDF(" Contrôlé  N-1.a ")).columns == [
        "contrôlé__n-1.a"
    ]
    with pytest.raises(ValueError, match="a_b"):
        normalize_columns(spark.range(1).select("id", "id").toDF("A b", "a_b"))


def test_file_audit(spark, data_dir):
    def get_expected_counts(file):
        n_columns = len(file.names)
        field_counts = list(map(len, file.records))
        counts = (
            n_columns,
            len(field_counts),
            sum(n < n_columns for n in field_counts),
            sum(n > n_columns for n in field_counts),
        )
        return [None] * 4 if file.status == "unclosed_quote" else counts

    expected = [
        (row["file_id"], file.status, *get_expected_counts(file))
        for row, file in read_archive(data_dir)
    ]
    assert_same_rows(ingestion.csv_file_audit(spark, data_dir), expected)


def test_raw_records(spark, data_dir):
    expected = [
        (
            row["file_id"],
            row["date_execution"],
            row["delivery_no"],
            *map(dict(zip(file.names, record)).get, CONTENT_COLUMNS),
        )
        for row, file in read_archive(data_dir)
        for record in file.records
        if file.status == "ok"
    ]
    assert_same_rows(ingestion.csv_scan(spark, data_dir), expected)


def test_malformed_records(spark, data_dir):
    expected = []
    for row, file in read_archive(data_dir):
        for record_no, record in enumerate(file.records, 1):
            if len(record) != len(file.names):
                expected.append(
                    (
                        row["file_id"],
                        record_no,
                        "long" if len(record) > len(file.names) else "short",
                    )
                )
        if file.status == "unclosed_quote" and file.names:
            expected.append((row["file_id"], len(file.records) + 1, "unclosed_quote"))
    actual_df = ingestion.csv_misshapen_records(spark, data_dir)
    assert_same_rows(actual_df.drop("record"), expected)
    files_by_id = {
        row["file_id"]: (row["csv_text"], file) for row, file in read_archive(data_dir)
    }
    for file_id, record_no, error_type, record in actual_df.collect():
        text, file = files_by_id[file_id]
        if error_type == "unclosed_quote":
            assert text.endswith(record)
        else:
            assert record in text and parse_reference_csv(
                f"header\n{record}"
            ).records == [file.records[record_no - 1]]


def test_header_check(spark, data_dir):
    expected = [
        (
            row["file_id"],
            file.names,
            sorted(name for name, n in Counter(file.names).items() if n > 1),
            [name for name in CRITICAL_COLUMNS if name not in file.names],
        )
        for row, file in read_archive(data_dir)
    ]
    assert_same_rows(ingestion.csv_header_check(spark, data_dir), expected)


def test_missing_markers(spark, data_dir):
    cells = (
        (*key, *cell)
        for key, files in read_deliveries(data_dir).items()
        for file in files
        for cell in file.cells()
    )
    expected = Counter(cell for cell in cells if cell[-1] in MISSING_MARKERS)
    assert_same_rows(
        ingestion.csv_missing_markers(spark, data_dir),
        [(*key, n) for key, n in expected.items()],
    )


def test_inferred_types(spark, data_dir):
    expected = [
        (*key, name, *profile)
        for key, files in read_deliveries(data_dir).items()
        for name, profile in reference_column_profiles(files).items()
    ]
    assert_same_rows(ingestion.csv_infer_types(spark, data_dir), expected)


def test_type_errors(spark, data_dir):
    converters = {"integer": ("integer", as_integer), "double": ("number", as_number)}
    expected = Counter()
    for row, file in read_archive(data_dir):
        for name, text in file.cells():
            expected_type, convert = converters.get(
                DECLARED_TYPES.get(name), ("text", str)
            )
            if text not in MISSING_MARKERS and convert(text) is None:
                expected[row["file_id"], name, text, expected_type] += 1
    assert expected
    assert_same_rows(
        ingestion.csv_type_errors(spark, data_dir),
        [(*key, n) for key, n in expected.items()],
    )


def test_schema_drift(spark, data_dir):
    schemas = {
        day: {
            name: profile[0]
            for name, profile in reference_column_profiles(files).items()
        }
        for day, files in get_accepted_files_by_date(data_dir).items()
        if any(file.records for file in files)
    }
    change_types = {
        (False, True): "added",
        (True, False): "removed",
        (True, True): "retyped",
    }
    expected = [
        (
            day,
            name,
            previous_day,
            change_types[name in old, name in new],
            old.get(name),
            new.get(name),
        )
        for (previous_day, old), (day, new) in itertools.pairwise(schemas.items())
        for name in {*old, *new}
        if old.get(name) != new.get(name)
    ]
    assert_same_rows(ingestion.csv_schema_drift(spark, data_dir), expected)


def test_extracted_snapshots(spark, data_dir):
    accepted_files = get_accepted_files_by_date(data_dir)
    expected = [
        (day, *row)
        for day, files in accepted_files.items()
        for file in files
        for row in file.declarations()
    ]
    assert_same_rows(ingestion.extract_snapshots(spark, data_dir), expected)


def test_extraction_report(spark, data_dir):
    def build_report_row(day, delivery_no, files):
        errors = sorted({file.status for file in files} - {"ok"})
        return (
            day,
            delivery_no,
            len(files),
            errors,
            0 if errors else sum(len(file.records) for file in files),
        )

    expected = {
        day: build_report_row(day, delivery_no, files)
        for (day, delivery_no), files in read_deliveries(data_dir).items()
    }
    actual_df = ingestion.extraction_report(spark, data_dir).drop(
        "missing_critical", "extra_columns"
    )
    assert_same_rows(actual_df, expected.values())


def test_snapshot_rerun(spark, data_dir):
    existing_snapshots = (
        pq.read_table(f"{data_dir}/declarations.parquet")
        .to_pandas()
        .groupby("date_execution")
    )
    expected = {
        day: (day, "kept", len(rows), float(rows.consommation_declaree.sum()))
        for day, rows in existing_snapshots
    }
    for day, files in get_accepted_files_by_date(data_dir).items():
        kwh = [row[6] or 0.0 for file in files for row in file.declarations()]
        expected[day] = (
            day,
            "replaced" if day in expected else "added",
            len(kwh),
            sum(kwh, 0.0),
        )
    assert_same_rows(ingestion.snapshot_rerun(spark, data_dir), expected.values())


def test_snapshot_calendar(spark, data_dir):
    row_counts = Counter(
        pq.read_table(f"{data_dir}/declarations.parquet")["date_execution"].to_pylist()
    )
    latest_deliveries = {
        day: delivery_no for day, delivery_no in read_deliveries(data_dir)
    }
    latest_files = [
        row
        for row, _ in read_archive(data_dir)
        if row["delivery_no"] == latest_deliveries[row["date_execution"]]
    ]
    start_date = min({*row_counts, *latest_deliveries})
    end_date = max({*row_counts, *latest_deliveries})
    expected = []
    for day in (
        start_date + timedelta(n) for n in range((end_date - start_date).days + 1)
    ):
        files = [row for row in latest_files if row["date_execution"] == day]
        earlier_dates = [
            snapshot_date for snapshot_date in row_counts if snapshot_date < day
        ]
        row_count_delta = (
            row_counts[day] - row_counts[max(earlier_dates)]
            if day in row_counts and earlier_dates
            else None
        )
        deadline = datetime.combine(day + timedelta(1), time(6))
        delay_seconds = max(
            ((row["landed_at"] - deadline) // timedelta(seconds=1) for row in files),
            default=None,
        )
        n_bytes = sum(len(row["csv_text"].encode()) for row in files)
        expected.append(
            (
                day,
                day in row_counts,
                row_counts[day],
                row_count_delta,
                len(files),
                n_bytes,
                delay_seconds,
            )
        )
    assert_same_rows(ingestion.snapshot_calendar(spark, data_dir), expected)
