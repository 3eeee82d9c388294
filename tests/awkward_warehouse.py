"""A tiny warehouse of edge cases. All names, addresses and corrupt lines are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starledger.sources import schemas

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

SKEWED_CUSTOMER_KEY = 2**33

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "null",
        " NULL",
        "0",
        "00",
        "Unknown",
        "plain",
        " padded ",
    ),
    *('a, "b"', "back\\slash\\", "two\nlines", "cr\r\nlf", "#hash", "é", "～", "😀"),
]
INTEGERS = [
    None,
    "NULL",
    "",
    "0",
    "-0",
    " 2 ",
    "+3",
    "-1",
    "2.0",
    "\t1",
    "tbd",
    "9" * 19,
    "007",
]
NUMBERS = [
    None,
    "NULL",
    "",
    "12,50",
    " 1.5 ",
    "-.5",
    "7.",
    "1e3",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
]
DATES = [
    *(
        None,
        "NULL",
        "",
        "1980-02-29",
        "1981-02-29",
        " 1990-01-05 ",
        "1990-01-05T08:00",
        "1990",
    ),
    *(
        "1990-01-05 whenever\nyou like",
        "1990-1-5",
        "05/01/1990",
        "1990-01-051",
        "0000-01-01",
    ),
]
COUNTRIES = [
    *("United Kingdom", "France", "Germany", "United States", "Canada", "Australia"),
    *("france", "Germany ", "0", "NULL", "", None),
]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    1.005,
    -1.005,
    2.675,
    0.004,
    0.1 + 0.2,
    450.0,
    50.0,
    1e-9,
    1000.0,
]

_HEADER = (
    "sales_order_number,sales_order_line_number,product_key,customer_key,order_date_key,"
    "order_date,order_quantity,sales_amount,carrier_tracking_number,customer_po_number"
)
_RECORDS = [
    "S1,1,2,3,20240101,2024-01-01,1,10.005,T,NULL",
    "S1,1,2,3,20240101,2024-01-01,1,10.005,T,NULL\r",
    '"S2","1","","3","","2024-02-29","-1","-7","a,b","say ""hi"""\r',
    ",,,,,,,,,",
    'S3,1,2,3,4,2024-01-01,1,5,"' + 'long ""x"", ' * 5000 + '", padded ',
    "S4,999999999999999999,2147483648,-2147483648,0004,2024-01-01,1,5,,",
    "S5,9999999999999999999,2,3,4,2024-01-01,1,5,,",
    "S6,1,2,3,4,2023-02-29,1,5,,",
    "S7, 1,2,3,4,2024-01-01,1,5,,",
    "S8,1,2,3,4,2024-01-01,1.5,5.,,",
    "S9,+1,2,3,4,2024-01-01,1,1e3,,",
    "S10,1,2,3,4,2024-01-01,1,NULL,,",
    "S11,١,2,3,4,2024-01-01,1,5,,",
    "S12,1,2,3,4,2024-01-01,1,5,",
    "S13,1,2,3,4,2024-01-01,1,5,,,",
    'S14,1,2,3,4,2024-01-01,1,5,,"left open',
    'S15,1,2,3,4,2024-01-01,1,5,stray"quote,',
    'S16,1,2,3,4,2024-01-01,1,5,"closed"early,',
    *("", "\r", " ", _HEADER),
]


def _cycle(values: Sequence, index: int):
    return values[index % len(values)]


def _with_duplicates(rows: list) -> list:
    return rows + rows[::7] + rows[:2]


def _make_products() -> list:
    subcategories = [str(1 + key % 6) for key in range(20)] + INTEGERS
    return _with_duplicates(
        [
            (key, subcategory, *(_cycle(TEXTS, key + offset) for offset in range(3)))
            + tuple(_cycle(NUMBERS, key + offset) for offset in range(4))
            + (_cycle([None, 0, 8], key), 4, _cycle([None, datetime(2020, 7, 1)], key))
            for key, subcategory in enumerate(subcategories)
        ]
    )


def _customers() -> list:
    return _with_duplicates(
        [
            (
                key,
                _cycle([*range(1, 20), None, 0, 99], i),
                _cycle(TEXTS, i),
                None,
                "Made-Up",
            )
            + (_cycle(DATES, i), _cycle(["M", "S", "NULL"], i))
            + (
                _cycle(["M", "F", "X", "m", "F ", "Male", None], i),
                "someone@mail.example",
            )
            + (_cycle([10_000, 0, None, 50_000, 90_000], i), _cycle(TEXTS, i))
            + (
                _cycle(["Clerk", "Unknown", None, "null"], i),
                _cycle(TEXTS, i + 5),
                "x" * i,
            )
            + (None, _cycle(DATES, i + 3))
            for i, key in enumerate([SKEWED_CUSTOMER_KEY, *range(60), -5])
        ]
    )


def _make_geographies() -> list:
    return _with_duplicates(
        [
            (
                key,
                _cycle(TEXTS, key),
                _cycle(TEXTS, key // 2),
                _cycle(["GB", "0", "fr"], key),
            )
            + (
                _cycle(COUNTRIES, key),
                _cycle([1, 0, None, 2], key),
                datetime(2020, 7, 1 + key),
            )
            for key in range(20)
        ]
    )


def _sales() -> list:
    """Build skewed sales: one customer has a third of the lines, and one line has 100 duplicates."""
    rng = random.Random(1)
    rows = []
    for i in range(450):
        loaded_at = datetime(2023, 9, 1, 2, 30) + timedelta(
            days=rng.choice([0, 191, 430, 457, 490])
        )
        loaded_at += timedelta(microseconds=i)
        customer_key = (
            rng.choice([*range(56), None, -5, 777]) if i % 3 else SKEWED_CUSTOMER_KEY
        )
        amount = (
            rng.choice(AMOUNTS) if i % 4 == 0 else rng.randint(-9_000, 120_000) / 100
        )
        order_date = rng.choice(
            [None, date(2023, 8, 31), date(2024, 2, 29), loaded_at.date()]
        )
        keys = (_cycle(["S", "s", "S "], i) + str(i // 6), i % 2)
        keys += (
            rng.choice([*range(34), None]),
            customer_key,
            rng.choice([0, 1, 2, 3, 4, 5, 9, None]),
        )
        attributes = (rng.choice(TEXTS), rng.choice(TEXTS), rng.choice([1, 2, None]))
        rows.append(
            (
                *keys,
                order_date,
                rng.choice([1, -1, None]),
                amount,
                *attributes,
                loaded_at,
            )
        )
        if i % 15 == 0:
            rows.append(
                (*keys, None, None, 5.0, *attributes, loaded_at + timedelta(days=i + 1))
            )
    boundary_rows = [
        ("EDGE", i, 1, 57 + i, 1, None, 1, 1.0, None, None, 1, cutoff)
        for i, cutoff in enumerate([datetime(2024, 1, 1), datetime(2024, 12, 1)])
    ]
    rows = _with_duplicates(rows) + rows[10:11] * 100 + boundary_rows
    rng.shuffle(rows)
    return rows


def _make_csv_lines() -> list:
    files = {f"one_{i}.csv": [_HEADER, record] for i, record in enumerate(_RECORDS)}
    files["ALL.csv"] = ["﻿" + _HEADER + "\r", *_RECORDS]
    files["all.csv"] = [_RECORDS[0], *_RECORDS[:7]]
    files["mixed.csv"] = [_HEADER, _RECORDS[0], "2024-01-01,1.5,2024-01-01,3,4,5,1,5,,"]
    files["header_only.csv"] = [_HEADER]
    lines = [
        (name, *line)
        for name, texts in files.items()
        for line in enumerate(texts, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def make_edge_case_tables() -> dict[str, list]:
    """Return the edge-case rows for every table, keyed by table name."""
    return {
        schemas.SALES: _sales(),
        schemas.PRODUCT: _make_products(),
        schemas.SUBCATEGORY: [
            *[
                (0, 0, "None", 1),
                (1, 11, "Saws", 1),
                (2, 12, "Saws", 2),
                (3, None, None, 0),
            ],
            *[(4, 14, "NULL", None), (5, 15, "", 9), (7, 17, "Pens", 3)],
        ],
        schemas.CATEGORY: [
            (0, "None"),
            (1, "Tools, large"),
            (2, "NULL"),
            (3, ""),
            (4, "Unused"),
        ],
        schemas.CUSTOMER: _customers(),
        schemas.GEOGRAPHY: _make_geographies(),
        schemas.DATE: [
            (0, date(1970, 1, 1), 1970, 1, 1, 4),
            (1, date(2023, 8, 31), 2023, 3, 8, 4),
            (2, date(2024, 2, 28), 2024, 1, 2, 3),
            (3, date(2024, 3, 1), 2024, 1, 3, 5),
            (4, None, 2024, None, None, None),
            (5, None, None, 1, 2, None),
        ],
        schemas.DELIVERED_LINES: _make_csv_lines(),
    }


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write the rows of a warehouse table to a single Parquet file."""
    types = schemas.COLUMN_TYPES[table]
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in types.items()]
    )
    records = [dict(zip(types, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(warehouse_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as Parquet and return the warehouse directory."""
    for table, rows in tables.items():
        write_table(warehouse_dir / f"{table}.parquet", table, rows)
    return str(warehouse_dir)
