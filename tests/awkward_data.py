"""Synthetic edge-case tables with nulls, duplicates, ties, boundary values and skew from one heavily repeated row."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.builders import (
    HEADER,
    INF,
    NAN,
    to_csv_text,
    make_declaration,
    make_distinct_declarations,
    write_table,
)
from wattledger import schema

SCHEMAS = {
    "declarations": schema.DECLARATIONS_SCHEMA,
    "source_files": schema.SOURCE_FILES_SCHEMA,
    "category_history": schema.CATEGORY_TABLE.schema,
    "summary_history": schema.SUMMARY_TABLE.schema,
    "source_downloads": schema.SOURCE_FILES_SCHEMA,
    "category_updates": schema.CATEGORY_UPDATES_SCHEMA,
    "stage_log": schema.STAGE_LOG_SCHEMA,
    "quality_specs": schema.QUALITY_SPECS_SCHEMA,
    "events": "user_id bigint, ts timestamp_ntz, event_type string, value double",
    "orders": "o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double",
    "lineitem": (
        "l_orderkey bigint, l_linenumber int, l_quantity double, l_extendedprice double, l_shipdate timestamp_ntz"
    ),
}

_DAYS = [date(2025, 3, n) for n in (1, 2, 4, 5, 6, 7, 8, 9)]
_LABELS = [
    "a",
    "a ",
    "A",
    "Z",
    "École",
    "E\u0301cole",
    "ecole\u00a0",
    "",
    " ",
    "\uff21",
    "\U0001f3e0" * 255,
    "x" * 255,
]
_READING_DATES = [
    *(f"2020-{month:02}-15" for month in (1, 2, 3, 5, 12)),
    *(
        "2021-01-01T23:59:59",
        "2021-01-01 24:00:00",
        "2021-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
    ),
    *("2020-01-15\n", " 2020-01-15", "15/01/2020", "2020-1-5", "", None),
]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write every table to Parquet with edge-case rows."""
    rng = random.Random(7)
    timestamp = datetime(2025, 3, 9, 2, 30)
    rows_by_table = {
        "declarations": _make_declarations(rng),
        "source_files": _make_source_files(),
        "source_downloads": _make_source_files(),
        "category_history": _make_category_history(rng),
        "summary_history": [
            (
                day,
                rng.choice([1, None]),
                Decimal("10.00"),
                None,
                rng.choice(["a", None]),
                3,
                Decimal("0.5"),
                7,
            )
            for day in (date(2025, 2, 20), *_DAYS[:6])
        ],
        "category_updates": _make_category_updates(rng),
        "stage_log": _make_stage_log(rng),
        "quality_specs": [
            (
                "standard",
                list(schema.CRITICAL_COLUMNS),
                list(schema.MEASURE_COLUMNS),
                None,
                None,
            )
        ],
        "events": [
            tuple(
                map(
                    rng.choice,
                    (
                        [*range(40), None],
                        [timestamp, timestamp, None],
                        ["view"],
                        [1, -1, NAN, None],
                    ),
                )
            )
            for _ in range(60)
        ],
        "orders": [(n, timestamp, 0.0) for n in range(20)],
        "lineitem": [],
    }
    for name, table_schema in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", rows_by_table[name], table_schema)


def write_empty_tables(data_dir: Path) -> None:
    """Write every table to Parquet with its schema and no rows."""
    for name, table_schema in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", [], table_schema)


def _make_declarations(rng: random.Random) -> list[tuple]:
    def sample_measure(*typical_values: float) -> float | None:
        return (
            rng.choice([None, NAN, 0.0, -0.0, -4.0])
            if rng.random() < 0.15
            else rng.choice(typical_values)
        )

    rows = [
        make_declaration(
            day=rng.choice(_DAYS[:3]),
            year=rng.choice(
                [2019, 2020, 2020, 2021, 2023, 2024, 202, -(2**63), 2**63 - 1, None]
            ),
            group=rng.choice(["g", "g", "G", "", None]),
            category=rng.choice([*_LABELS, "a", "a", "a", "Z", None]),
            subcategory=rng.choice(["s", "t", None]),
            count=sample_measure(1, 2, 2.5),
            surface=sample_measure(16, 32, 64, 128),
            kwh=sample_measure(*range(800, 6401, 200), 10**6),
            read_on=rng.choice(_READING_DATES),
            site=rng.choice([*range(12), -1, None]),
            comment=rng.choice([None, None, None, "", "long " * 500]),
        )
        for _ in range(1500)
    ]
    rows += [(_DAYS[2], *row[1:]) for row in rows[:300]] + rows[:50]
    rows += [make_declaration(day=_DAYS[1], category="Z")] * 1000
    rows += make_distinct_declarations(19, day=_DAYS[3], category="a ") + [
        make_declaration(day=_DAYS[3], count=-1.5)
    ]
    rows += make_distinct_declarations(30, day=_DAYS[4]) + [
        make_declaration(day=_DAYS[4], category="x" * 256, kwh=1)
    ]
    rows += make_distinct_declarations(30, day=_DAYS[5], surface=0)
    rows += [
        make_declaration(day=_DAYS[6], category=name, count=2.0**30)
        for name in ("a", "b")
    ]
    rows += [make_declaration(day=_DAYS[7], surface=None, site=None)]
    rng.shuffle(rows)
    return rows


def _make_source_files() -> list[tuple]:
    valid_csv = to_csv_text(make_distinct_declarations(25))
    files = [
        (0, 1, valid_csv),
        (
            0,
            1,
            '\ufeff\r\n" Site Id ",Commentaire,Zone.1\r\n 07 ,"a ""b"",\r\nc",TRUE\r\n\r\n1d,"NA"\r\n""\n,x\r',
        ),
        (1, 1, 'a,b\n1,"open'),
        (1, 2, valid_csv),
        (1, 2, HEADER),
        (2, 1, valid_csv),
        (2, 2, valid_csv + "2020,g,c,s,1,1,1,2020-01-01,1,,\n"),
        (3, 1, HEADER + ",extra\n"),
        (4, 1, "A b,a_b,\n1,2,3\n"),
        (4, 1, ""),
        (5, 1, to_csv_text(make_distinct_declarations(25, surface=0))),
        (6, 1, to_csv_text(make_distinct_declarations(25, count="1e9", surface=".5"))),
        (
            7,
            1,
            to_csv_text(
                make_distinct_declarations(25)
                + make_distinct_declarations(2, count="Na", year=2**63)
            ),
        ),
    ]
    return [
        (
            file_id,
            _DAYS[day_index],
            delivery_number,
            datetime(2025, 3, 4, 6, 0, file_id, 500),
            text,
        )
        for file_id, (day_index, delivery_number, text) in enumerate(files)
    ]


def _make_category_history(rng: random.Random) -> list[tuple]:
    def sample_metric() -> Decimal | None:
        return rng.choice(
            [
                None,
                *map(
                    Decimal,
                    ("0", "8", "8", "8", "10", "10", "-3", "10.01", "99999999999.99"),
                ),
            ]
        )

    days = [date(2025, 2, 24) + timedelta(n) for n in (0, 1, 2, 3, 5, 6, 9, 10, 11)]
    keys = [(day, label) for day in days for label in _LABELS if rng.random() < 0.85]
    return [
        (
            *key,
            rng.choice([None, 3]),
            sample_metric(),
            sample_metric(),
            sample_metric(),
            sample_metric(),
        )
        for key in keys
    ]


def _make_category_updates(rng: random.Random) -> list[tuple]:
    edge_values = [
        NAN,
        INF,
        -INF,
        2.0**31,
        2.0**31 - 0.5,
        -(2.0**31) - 0.5,
        1e13,
        9999999999999.994,
        99999999999.99995,
    ]

    def sample_metric() -> float | None:
        return rng.choice(
            edge_values
            if rng.random() < 0.03
            else [None, 1.005, -2.675, 0.00005, 7.9, -0.9, 1e-7]
        )

    rows = [
        (
            n,
            n // 3,
            datetime(2025, 3, 10, rng.randrange(3)),
            rng.choice([*_DAYS * 4, None]),
            rng.choice([*_LABELS * 3, "x" * 256, None]),
            *(sample_metric() for _ in range(5)),
        )
        for n in range(400)
    ]
    rows += rows[::9] + [(1000 + n, *row[1:]) for n, row in enumerate(rows[::50])]
    rng.shuffle(rows)
    return rows


def _make_stage_log(rng: random.Random) -> list[tuple]:
    rows = []
    for task_id in range(200):
        day = rng.choice([date(2025, 2, 20), *_DAYS[:6]])
        stage = rng.choice(schema.STAGES)
        for attempt in range(rng.choice([1, 1, 1, 2]), rng.choice([2, 3, 5])):
            start = datetime(2025, 3, 9, 1, 55) + timedelta(
                seconds=rng.choice([0, 299.999999, 300, 4000])
            )
            end = rng.choice(
                [None, start + timedelta(seconds=rng.choice([-5000, 0, 1.5, 3600]))]
            )
            state = rng.choice(["success"] * 6 + ["failed"] * 3 + ["running"])
            n_rows = rng.choice([None, 0, 9])
            error = rng.choice([None, "a", "Z"])
            rows.append(
                (task_id, attempt, day, stage, state, start, end, n_rows, error)
            )
    rows += rows[::4]
    rng.shuffle(rows)
    return rows
