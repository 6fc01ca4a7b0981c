"""Builders for synthetic test rows and data directories, including malformed data."""

import csv
import io
import math
import os
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyport.schema import (
    DELIVERY_SCHEMA,
    LINES_SCHEMA,
    LISTING_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    REGISTER_SCHEMA,
)

HEADER = ",".join(RECORD_COLUMNS)
_SCHEMAS = {
    "export_records": RECORD_SCHEMA,
    "drop_records": DELIVERY_SCHEMA,
    "drop_lines": LINES_SCHEMA,
    "landing_files": LISTING_SCHEMA,
    "country_register": REGISTER_SCHEMA,
}


def record(record_id: int | None = 1, **changes) -> dict:
    """Return a valid default record with optional column overrides."""
    return {
        "record_id": record_id,
        "country": "Quelmara",
        "region": "North",
        "year": 2024,
        "product_category": "Machinery",
        "export_value_usd": 100.0,
        "quantity": "10",
        "growth_rate_pct": 1.0,
        "description": "pumps",
    } | changes


def drop(file_name: str, arrived_at: str, records: Iterable[dict]) -> list[dict]:
    """Add the lineage columns and line numbers of one delivered file to the records."""
    lineage = {
        "source_file": file_name,
        "arrived_at": datetime.fromisoformat(arrived_at),
    }
    return [
        lineage | {"line_no": line_no} | row
        for line_no, row in enumerate(records, start=2)
    ]


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def records(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of raw records."""
    return create_df(spark, rows, RECORD_SCHEMA)


def create_deliveries_df(spark: SparkSession, *drops: list[dict]) -> DataFrame:
    """Create a DataFrame from the combined rows of the given file drops."""
    return create_df(spark, [row for rows in drops for row in rows], DELIVERY_SCHEMA)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(_SCHEMAS[table_name])), path
    )


def write_data_dir(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all tables to a data directory; omitted tables are written empty."""
    for name in _SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def format_csv_line(values: Iterable) -> str:
    """Format values as a CSV line, with nulls as empty fields."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        "NaN" if isinstance(value, float) and math.isnan(value) else value
        for value in values
    )
    return buffer.getvalue()


def write_landing_file(
    path: Path, lines: Iterable[str | dict], arrived_at: str | None = None
) -> str:
    """Write raw lines and records as CSV, setting the mtime to ``arrived_at`` (UTC) if given."""
    csv_lines = [
        line if isinstance(line, str) else format_csv_line(line.values())
        for line in lines
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{text}\n" for text in csv_lines), encoding="utf-8", newline=""
    )
    if arrived_at:
        timestamp = datetime.fromisoformat(arrived_at).replace(tzinfo=UTC).timestamp()
        os.utime(path, (timestamp, timestamp))
    return str(path)


_EDGE_CASE_VALUES = {
    "record_id": [None] * 12 + [-5, 0, 2**63 - 1, -(2**63), *range(1, 150)],
    "country": ["Quelmara"] * 6
    + [
        None,
        "",
        "  ",
        " quelmara ",
        "QUELMARA",
        "Quelmara\t",
        "\xa0Quelmara",
        "Quelmra",
        "UFV",
    ]
    + [
        "ufw",
        "U",
        "éSKAROND",
        "Eskarond",
        "st. orveth  and pell",
        "Ostrel-Vanneth",
        "unknown",
    ]
    + ["Tavrolia", "Tavrosia", "𝒜land", "Hallowen, Republic of"],
    "region": ["North", "North", "north ", "South", "", None],
    "year": [None, 1900, 2025, 2030, *range(2018, 2025), *range(2021, 2025)],
    "product_category": ["Machinery"] * 3
    + [
        None,
        None,
        "",
        " ",
        " Machinery",
        "MACHINERY",
        "Ores",
        "Ores ",
        "Fruit, Nuts",
        "a.b`c",
    ],
    "export_value_usd": [None, math.nan, 0.0, -0.0, 0.01, 1000.0, -1000.0, 1e9, -12.5]
    + [7.25 * step for step in range(1, 12)],
    "quantity": ["20"] * 4
    + [
        None,
        "",
        " ",
        "20 units",
        "20units",
        "20 Units",
        "2,000 units",
        "5 units units",
        "-20",
    ]
    + [
        "2e1",
        "0",
        "n/a",
        " 7 ",
        "7\t",
        "12d",
        "0x10",
        "NaN",
        "Infinity",
        ".5",
        "5.",
        "+3",
        "٣",
    ],
    "growth_rate_pct": [None, math.nan, 0.0, -0.0, 900.0]
    + [step / 4 for step in range(-12, 20)],
    "description": [
        None,
        "",
        "pumps",
        " pumps ",
        'marked "fragile", w\\o box',
        "二等",
        "\\",
        '"',
    ]
    + ["x" * 5000],
}

_EDGE_CASE_FILES = [
    ("trade_raw_31_12_2025.csv", "2026-01-01 10:00:00", HEADER),
    ("trade_raw_01_01_2026.csv", "2026-01-02 12:00:00", HEADER),
    ("trade_raw_02_01_2026.csv", "2026-01-03 12:00:01", HEADER),
    ("trade_raw_05_01_2026.csv", "2026-01-06 12:00:01", None),
    ("trade_raw_08_01_2026.csv", "2026-01-09 12:00:02", HEADER),
    ("trade_raw_31_01_2026.csv", "2026-02-01 00:00:00", HEADER),
    ("trade_raw_04_01_2026.csv", "2026-03-20 08:00:00", HEADER),
    ("trade_raw_29_02_2026.csv", "2026-03-01 05:00:00", HEADER),
    ("TRADE_RAW_03_03_2026.CSV", "2026-03-04 05:00:00", HEADER),
    ("copy of 100%=trade_raw_01_01_2026.csv", "2026-02-15 05:00:00", HEADER),
]

_EDGE_CASE_TEXT_FILES = [
    ("trade_raw_31_03_2026.csv", "2026-04-01 11:00:00", HEADER),
    (
        "trade_raw_01_04_2026.csv",
        "2026-04-02 05:00:00",
        ",".join(reversed(RECORD_COLUMNS)),
    ),
    (
        "trade_raw_02_04_2026.csv",
        "2026-04-03 05:00:00",
        'year,"country",year,Region," a,b",,x,x',
    ),
    ("trade_raw_03_04_2026.csv", "2026-04-04 05:00:00", f"{HEADER},record_id"),
    ("trade_raw_04_04_2026.csv", "2026-04-05 05:00:00", None),
    ("trade_raw_05_04_2026.csv", "2026-04-06 05:00:00", ""),
    ("trade_raw_31_04_2026.csv", "2026-04-30 05:00:00", HEADER),
]

MALFORMED_LINES = [
    "",
    "   ",
    HEADER,
    ",,,,,,,,",
    '"","","","","","","","",""',
    "7,Quelmara",
    "7" + "," * 25_000,
    "7,Quelmara,North,2024,Ores,1.5,2,3,text,surplus,more",
    '7,Quelmara,North,2024,Ores,1.5,2,3,"left open, to the end',
    '7,"left ""open"", early,2024,Ores,1.5,2,3,text',
    '"7","Quelmara",North,"2024",Ores,"1.5",2,3,"""quoted"""',
    '7,Quelmara,North,FY21,Ores,"$1,250.00",2,3,text',
    "9223372036854775808,Quelmara,North,2147483648,Ores,1e3,2,NaN,text",
    "+7,Quelmara,North,-0002024,Ores,.5,2,5.,ends in a backslash\\",
    " 7,Quelmara,North,2024 ,Ores,12d,2,Infinity,#text",
    "7.0,Quelmara,North,2024,Ores,nan,2, ,text",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables of edge cases: ties, blanks, NaN, boundary values and duplicates."""
    rng = random.Random(seed)

    def generate_record() -> dict:
        return {name: rng.choice(values) for name, values in _EDGE_CASE_VALUES.items()}

    def sample_and_mutate(pool: list[dict]) -> dict:
        changed = rng.sample(RECORD_COLUMNS, rng.choice([0, 0, 1, 2]))
        return rng.choice(pool) | {
            name: rng.choice(_EDGE_CASE_VALUES[name]) for name in changed
        }

    extract = [generate_record() for _ in range(700)]
    for _ in range(300):
        extract.append(sample_and_mutate(extract))
    pool = extract[:15] + [
        generate_record() | {"record_id": 1000 + i % 5} for i in range(15)
    ]
    parsed_rows = [
        row
        for name, arrived_at, _ in _EDGE_CASE_FILES
        for row in drop(
            name,
            arrived_at,
            [sample_and_mutate(pool) for _ in range(rng.randint(5, 40))],
        )
    ]
    unlisted_file = ("trade_raw_09_04_2026.csv", None, HEADER)
    lines = []
    for name, _, header in [*_EDGE_CASE_TEXT_FILES, unlisted_file]:
        columns = next(csv.reader([header or HEADER]))
        csv_lines = [
            format_csv_line(map(sample_and_mutate(extract).get, columns))
            for _ in range(40)
        ]
        if "01_04" not in name:
            csv_lines += MALFORMED_LINES
        lines += [
            {"source_file": name, "line_no": 2 + 3 * i, "line_text": text}
            for i, text in enumerate(csv_lines)
        ]
    listing = [
        {
            "file_name": name,
            "arrived_at": datetime.fromisoformat(arrived_at),
            "header_line": header,
        }
        for name, arrived_at, header in [*_EDGE_CASE_FILES, *_EDGE_CASE_TEXT_FILES]
    ]
    countries = [
        "Quelmara",
        "QUELMARA ",
        "UFV",
        "Éskarond",
        "Tavronia",
        "Tavrolia",
        "Aland",
        "Y",
    ]
    countries += [
        "Ostrel-Vanneth",
        "Hallowen, Republic of",
        "St. Orveth and Pell",
        "Unknown",
    ]
    register = [
        {
            "country_name": name,
            "region": rng.choice(["North", "South", None]),
            "income_group": rng.choice(["low", "high", None]),
        }
        for name in countries
    ]
    return dict(zip(_SCHEMAS, (extract, parsed_rows, lines, listing, register)))


def generate_tables_without_numbers() -> dict[str, list[dict]]:
    """Generate edge-case tables whose records have no valid measure or category to impute from."""
    tables = generate_edge_case_tables()
    for name in ("export_records", "drop_records"):
        for i, row in enumerate(tables[name]):
            missing_value = math.nan if i % 3 else None
            row.update(export_value_usd=missing_value, growth_rate_pct=missing_value)
            row.update(quantity="n/a", product_category=None)
    return tables
