"""Synthetic test data. All people, agencies and amounts are fictional, and the data quality issues are intentional."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart import schema
from starmart.star import FOLDER_NAMES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(38,2)": pa.decimal128(38, 2),
}
SCHEMAS = {
    "payroll_raw": schema.RAW_SCHEMA,
    "payroll_feed": schema.FEED_SCHEMA,
    "export_lines": schema.LINE_ARCHIVE_SCHEMA,
    "wh_changes": schema.CHANGES_SCHEMA,
    "wh_fact": schema.to_ddl(schema.FACT_BASE_COLUMNS),
    **{
        FOLDER_NAMES[dimension.table]: schema.to_ddl(dimension.columns)
        for dimension in schema.DIMENSIONS
    },
}

LONG_TEXT = "note on the façade, " * 200
NAMES = [
    "ASH",
    "Ash",
    "ASH ",
    "BIRCH",
    "ÉLM",
    "Zed",
    "😀",
    "ｚ",
    "Unknown",
    'O"AK, JR',
    " ",
    LONG_TEXT,
]
AGENCIES = [
    "PARKS",
    "Parks ",
    " parks",
    "PARKS\t",
    "FIRE",
    "WATER",
    "Écoles",
    "  ",
    *(f"BOARD {n}" for n in range(9)),
]
TITLES = [
    "CLERK",
    "Clerk",
    "AIDE",
    "CHIEF",
    "Unknown",
    LONG_TEXT,
    *(f"GRADE {n}" for n in range(12)),
]
BOROUGHS = ["NORTH", "north ", "SOUTH", "Unknown", "ÎLE"]
PAY_BASES = [
    "per Annum",
    "per Annum",
    " per annum",
    "per Annum\t",
    "per Hour",
    "per Day",
    "per Term",
    None,
]
STATUSES = ["ACTIVE", "ACTIVE", "Active ", "CEASED", "ON LEAVE", None]
NULL_MARKERS = [None, "", "N/A", "NULL", "nan", "-1.#IND"]
MONEY_STRINGS = [
    "$1,234.50",
    "1234.5",
    "$50,000.00",
    " $ 7\t",
    "1e3",
    "$0.995",
    "$0.994",
    "-$5",
    "$-5",
    "(5)",
    "1d",
    "$",
    "0",
]
HOURS = ["1820", " 8 ", "0", "-0", "-2.5", "1e2", "1,040", "inf", "1e17"]
DATES = [
    "07/04/2011",
    "7/4/2011",
    " 2011-07-04 ",
    "02/29/2016",
    "02/30/2015",
    "12/31/9999",
    "7/4/11",
    "12/30/2011",
]
YEARS = [
    "2016",
    "2017",
    "2017",
    " 2017 ",
    "+2018",
    "2018",
    "2020",
    "999",
    "-4",
    "FY18",
    "2018\t",
]


def make_arrow_table(ddl: str, rows: list) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in (field.split() for field in ddl.split(", "))
    )
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def make_dataframe(spark: SparkSession, ddl: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_file(path: Path, table: str, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), path)


def write_folder(path: Path, **tables: list) -> str:
    for name in SCHEMAS:
        write_file(path / f"{name}.parquet", name, tables.get(name, []))
    return str(path)


def raw_row(**overrides: str | None) -> dict:
    defaults = "2017|ASH|KIM|A|07/04/2011|PARKS|NORTH|CLERK|ACTIVE|$50,000.00|per Annum|1800|$48,000.00|0|$0.00|$0.00"
    return dict(zip(schema.RAW_COLUMNS, defaults.split("|"))) | overrides


def feed_row(**overrides) -> dict:
    return {
        "delivery_id": 1,
        "received_at": datetime(2023, 7, 1),
        "issued_at": datetime(2023, 7, 1),
    } | raw_row(**overrides)


def fact_row(payroll_id: int, **overrides) -> dict:
    row = dict.fromkeys(schema.FACT_KEYS, 1) | dict.fromkeys(schema.MEASURES, 0)
    row |= {
        "payroll_id": payroll_id,
        "base_salary": 100,
        "pay_basis": "per Annum",
        "leave_status": "ACTIVE",
    } | overrides
    return row | {
        name: Decimal(row[name])
        for name in schema.MONEY_COLUMNS
        if row[name] is not None
    }


def change_row(change_id: int, day_offset: int, payroll_id: int, **values) -> dict:
    """Build an upsert record from the given values, or a delete record if there are none."""
    change = {
        "change_id": change_id,
        "changed_at": datetime(2018, 1, 1) + timedelta(day_offset),
        "payroll_id": payroll_id,
    }
    if not values:
        return change | {"change_type": "delete"}
    return change | {"change_type": "upsert"} | fact_row(payroll_id, **values)


def csv_line(fields: list, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
        lineterminator="",
    ).writerow(fields)
    return buffer.getvalue()


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate small versions of all ten tables with nulls, duplicates, ties, orphans, skewed keys and extreme values."""
    rng = random.Random(seed)
    return _generate_deliveries(rng) | _generate_warehouse(rng)


def _generate_raw_rows(rng: random.Random, count: int) -> list[dict]:
    pools = dict.fromkeys(schema.MONEY_COLUMNS, MONEY_STRINGS) | dict.fromkeys(
        schema.HOUR_COLUMNS, HOURS
    )
    pools |= {
        "fiscal_year": YEARS,
        "last_name": NAMES,
        "first_name": NAMES[:3],
        "mid_init": ["A", "7"],
    }
    pools |= {
        "agency_start_date": DATES,
        "agency_name": AGENCIES,
        "borough": BOROUGHS,
        "title_description": TITLES,
    }
    pools |= {
        "leave_status": STATUSES,
        "pay_basis": PAY_BASES,
        "base_salary": [*MONEY_STRINGS, "9" * 13, "9" * 17],
    }
    rows = [
        {
            column: rng.choice(NULL_MARKERS if rng.random() < 0.08 else pools[column])
            for column in schema.RAW_COLUMNS
        }
        for _ in range(count)
    ]
    rows += rng.choices(rows, k=count // 5) + [
        row | {"mid_init": "Z"} for row in rng.choices(rows, k=count // 5)
    ]
    return rows + [raw_row()] * (count // 2)


def _generate_deliveries(rng: random.Random) -> dict[str, list]:
    feed = []
    for row in _generate_raw_rows(rng, 120):
        delivery_id = rng.randrange(9)
        received_at = datetime(2023, 7, 1) + timedelta(
            days=delivery_id * 10 + 1, microseconds=-1
        )
        delay = rng.choice(
            [
                timedelta(1),
                timedelta(1, microseconds=1),
                timedelta(-2),
                timedelta(40),
                None,
            ]
        )
        feed.append(
            row
            | {
                "delivery_id": delivery_id,
                "received_at": received_at,
                "issued_at": delay and received_at - delay,
            }
        )

    lines = []
    for file_id in (-3, 0, 7, 8, 2**40):
        columns = rng.sample([*schema.RAW_COLUMNS, "note"], k=17)[
            : 17 if file_id else 15
        ]
        file_lines = [
            csv_line(
                [schema.HEADERS.get(column, "Desk Note") for column in columns],
                quote_all=file_id == 7,
            )
        ]
        if file_id != 8:
            body = [
                csv_line([row.get(column) for column in columns], file_id == 7)
                for row in _generate_raw_rows(rng, 25)
            ]
            body += [
                "",
                "  ",
                ",",
                '""',
                file_lines[0],
                body[0] + ",extra",
                "2017,SHORT",
                'a"b',
                '"open',
                '"a"b',
                ' "a"',
            ]
            file_lines += rng.sample(body, k=len(body))
        lines += [
            (file_id, line_no, text) for line_no, text in enumerate(file_lines, start=1)
        ]
    return {
        "payroll_raw": _generate_raw_rows(rng, 300),
        "payroll_feed": feed,
        "export_lines": rng.sample(lines, len(lines)),
    }


def _generate_warehouse(rng: random.Random) -> dict[str, list]:
    def assign_surrogate_keys(rows: list[tuple]) -> list[tuple]:
        ids = rng.sample([*range(-3, 3 * len(rows)), 2**40], k=len(rows))
        return [(member_id, *row) for member_id, row in zip(ids, rows)]

    start_dates = [
        None,
        date(2011, 7, 4),
        date(2014, 6, 30),
        date(2014, 7, 1),
        date(2012, 6, 30),
        date(2016, 2, 29),
    ]
    employees = [
        (rng.choice(NAMES), rng.choice(NAMES[:3]), rng.choice(start_dates))
        for _ in range(150)
    ]
    tables = {
        "wh_employee": assign_surrogate_keys(
            [
                *employees,
                ("Unknown", "Unknown", None),
                ("UNKNOWN", "Unknown", date(2030, 1, 1)),
            ]
        ),
        "wh_agency": assign_surrogate_keys(
            [(name,) for name in [*AGENCIES[:-1], None, "FIRE", LONG_TEXT]]
        ),
        "wh_title": assign_surrogate_keys(
            [(name,) for name in [*TITLES[:-1], "CLERK"]]
        ),
        "wh_location": assign_surrogate_keys(
            [(name,) for name in [*BOROUGHS[:-1], "SOUTH", "EAST" + " " * 200]]
        ),
        "wh_time": assign_surrogate_keys(
            [(year,) for year in (2015, 2012, 2014, 2016, 2017, 2017, None)]
        ),
    }
    dimension_ids = {
        key: [row[0] for row in tables[f"wh_{key[:-3]}"]] for key in schema.FACT_KEYS
    }
    amounts = [
        "0",
        "0",
        "-0.30",
        "-1500",
        "999.99",
        "1000",
        "1000",
        "2500",
        "48000.10",
        "1500000",
    ]

    def generate_fact_values() -> dict:
        foreign_keys = {
            key: rng.choices(
                [valid_ids[0], rng.choice(valid_ids[:-1]), None, 9999], [30, 62, 4, 4]
            )[0]
            for key, valid_ids in dimension_ids.items()
        }
        return foreign_keys | {
            "time_id": rng.choice([*dimension_ids["time_id"], foreign_keys["time_id"]]),
            "base_salary": rng.choice(
                ["50000"] * 12
                + ["50000.01", "52000", "0", "-1", "13.16", "999999999999.99"]
            ),
            "regular_gross_paid": rng.choice(amounts),
            "total_ot_paid": rng.choice(amounts),
            "total_other_pay": rng.choice(amounts),
            "regular_hours": rng.choice([0.0, 1820.0]),
            "ot_hours": rng.choice([0.0, -1.0, 0.25, 40.0]),
            "pay_basis": rng.choice(PAY_BASES),
            "leave_status": rng.choice(STATUSES),
        }

    fact = [
        fact_row(payroll_id, **generate_fact_values())
        for payroll_id in range(-5, 1400, 2)
    ]
    fact += rng.choices(fact, k=60) + [fact[0] | {"payroll_id": 2**41}]
    changes = []
    for change_id in range(200):
        upsert = (
            generate_fact_values() | rng.choice([{}, {}, {"total_ot_paid": None}])
            if rng.random() < 0.7
            else {}
        )
        changes.append(
            change_row(
                change_id,
                rng.randrange(6),
                rng.choice([7, *rng.choices(range(60), k=2)]),
                **upsert,
            )
        )
    return tables | {
        "wh_fact": fact,
        "wh_changes": changes + rng.choices(changes, k=20),
    }
