"""Test the CSV readers on real files. All data, including the malformed lines, is synthetic."""

import gzip
import math
from datetime import UTC, date, datetime

from tallyport.drops.queries import drop_arrival_audit
from tallyport.operators.lineage import add_ingestion_metadata
from tallyport.plans.intake import build_data_folder, read_deliveries
from tallyport.runtime import session_settings
from tallyport.schema import RECORD_COLUMNS, RECORD_SCHEMA
from tallyport.sources import datasets
from tallyport.sources.csv_files import infer_schema, read_raw, write_csv
from tallyport.sources.landing import (
    list_landing,
    get_drops_in_range,
    read_dated_drop,
    read_drops,
)
from tallyport.sources.numbered_lines import read_lines
from tests.comparison import assert_same_rows, collect_tuples, values
from tests.made_up import MALFORMED_LINES, HEADER, write_landing_file, record, records


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        " padded ",
        "   ",
        'a "b", c',
        '"',
        "back\\",
        '\\"',
        "二等 𝒜",
        "#x",
        "null",
    ]
    texts.append("very long " * 10_000)
    amounts = [math.nan, math.inf, -0.0, 0.1 + 0.2, 1e-320]
    rows = [record(country=text, description=text) for text in texts]
    rows += [record(2**63 - 1, export_value_usd=amount) for amount in amounts]
    source_df = records(spark, [*rows, *rows, dict.fromkeys(RECORD_COLUMNS)])
    write_csv(source_df, tmp_path / "extract.csv")
    assert_same_rows(
        read_raw(spark, tmp_path / "extract.csv", RECORD_SCHEMA), source_df
    )


def test_multiline_read_preserves_embedded_newlines(spark, tmp_path):
    texts = ["a\rb", "a\r\nb", "a\nb", "\n", "end\r"]
    source_df = records(spark, [record(description=text) for text in texts])
    write_csv(source_df, tmp_path / "extract.csv")
    actual_df = read_raw(spark, tmp_path / "extract.csv", RECORD_SCHEMA, multiline=True)
    assert_same_rows(actual_df, source_df)


def test_resolves_schema_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    path = write_landing_file(
        tmp_path / "x.csv", ["year,net.weight,country", "2024,5,Peru", "FY21,,"]
    )
    raw_df = read_raw(spark, path, RECORD_SCHEMA)
    assert raw_df.columns == [*RECORD_COLUMNS, "net.weight"]
    expected = [("Peru", 2024, None, "5"), (None, None, None, None)]
    assert_same_rows(
        raw_df.select("country", "year", "record_id", "`net.weight`"), expected
    )


def test_infers_string_type_when_one_value_is_non_numeric(spark, tmp_path):
    lines = [
        "id,year,amount,quantity",
        *["1,2024,5,7"] * 500,
        "5000000000,2024,2.5,7 units",
    ]
    assert collect_tuples(
        infer_schema(spark, write_landing_file(tmp_path / "x.csv", lines))
    ) == [
        (1, "id", "bigint"),
        (2, "year", "int"),
        (3, "amount", "double"),
        (4, "quantity", "string"),
    ]


def test_ingestion_metadata_includes_source_file(spark, tmp_path):
    ingested_at = datetime(2026, 1, 1, tzinfo=UTC)
    raw_df = read_raw(spark, write_landing_file(tmp_path / "x.csv", ["id", "1"]))
    assert collect_tuples(add_ingestion_metadata(raw_df, at=ingested_at)) == [
        (1, ingested_at, "x.csv", "bronze")
    ]


def test_listing_includes_arrival_time_and_header(spark, landing):
    write_landing_file(
        landing / "marked.csv",
        ["\N{BYTE ORDER MARK}a,b\r", "1,2\r"],
        "2026-01-02 03:04:05",
    )
    write_landing_file(landing / "empty.csv", [], "2026-01-03")
    write_landing_file(landing / "_upload_in_progress", ["x"])
    assert sorted(collect_tuples(list_landing(spark, landing))) == [
        ("empty.csv", datetime(2026, 1, 3), None),
        ("marked.csv", datetime(2026, 1, 2, 3, 4, 5), "a,b"),
    ]
    assert list_landing(spark, landing / "absent").isEmpty()


def test_reads_headers_from_compressed_parts_without_full_scan(spark, landing):
    lines = "".join(f"{record_id},Peru\n" for record_id in range(200_000))
    for name, header in ("one.csv", "record_id,country"), ("two.csv", "year,region"):
        write_landing_file(landing / name / "part-0.csv", [])
        compressed = gzip.compress(f"{header}\n{lines}".encode(), compresslevel=1)
        # Truncate the file so that reading it to the end would fail.
        (landing / name / "part-1.csv.gz").write_bytes(compressed[:-1000])
    expected = [("one.csv", "record_id,country"), ("two.csv", "year,region")]
    assert_same_rows(list_landing(spark, landing).drop("arrived_at"), expected)


def test_reads_only_previous_days_file_drop(spark, landing):
    write_landing_file(landing / "trade_raw_28_02_2024.csv", [HEADER, record(1)])
    write_landing_file(
        landing / "trade_raw_29_02_2024.csv/part-0.csv", [HEADER, record(2)]
    )
    write_landing_file(
        landing / "trade_raw_29_02_2024.csv/part-1.csv", [HEADER, record(3)]
    )
    actual_df = read_dated_drop(spark, landing, date(2024, 3, 1))
    expected = [
        ("trade_raw_29_02_2024.csv", date(2024, 2, 29), record_id)
        for record_id in (2, 3)
    ]
    assert_same_rows(
        actual_df.select("source_file", "drop_date", "record_id"), expected
    )
    assert read_dated_drop(spark, landing, date(2024, 3, 2)).isEmpty()


def test_malformed_files_parse_identically_with_and_without_line_numbers(
    spark, landing
):
    headers = [
        HEADER,
        ",".join(reversed(RECORD_COLUMNS)),
        'year,"country",year,Region,,x',
    ]
    for day, header in enumerate(headers, start=1):
        write_landing_file(
            landing / f"trade_raw_0{day}_04_2026.csv",
            [header, *MALFORMED_LINES, record()],
        )
    drops_df = read_drops(
        spark, landing, get_drops_in_range(list_landing(spark, landing))
    )
    deliveries_df = read_deliveries(spark, landing)
    assert deliveries_df.count() == len(headers) * (len(MALFORMED_LINES) - 1)
    assert_same_rows(
        drops_df.drop("drop_date"), deliveries_df.drop("line_no", "arrived_at")
    )


def test_line_numbers_are_continuous_across_file_splits(spark, landing):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(2, 400)]
    write_landing_file(landing / "one [1] 100%+.csv", ["header", *lines])
    write_landing_file(landing / "parts.csv/part-0", ["header", *lines[:150]])
    write_landing_file(landing / "parts.csv/part-1", ["header"])
    write_landing_file(landing / "parts.csv/part-2", ["header", *lines[150:]])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_lines(spark, landing)
    file_names = ["one [1] 100%+.csv", "parts.csv"]
    expected = [
        (name, *line) for name in file_names for line in enumerate(lines, start=2)
    ]
    assert_same_rows(lines_df, expected)


def test_read_deliveries_is_empty_without_file_drops(spark, landing):
    write_landing_file(landing / "handover.txt", ["The feed was down", "for four days"])
    assert read_deliveries(spark, landing).isEmpty()


def test_builds_data_folder_from_landing_files(spark, landing, tmp_path):
    write_landing_file(landing / "trade_raw.csv", [HEADER, record(1)])
    write_landing_file(
        landing / "trade_raw_01_01_2026.csv",
        [HEADER, "", record(2)],
        "2026-01-02 08:00",
    )
    write_landing_file(
        landing / "trade_raw_02_01_2026.csv",
        [HEADER, "", record(3)],
        "2026-01-03 00:00",
    )
    register = write_landing_file(
        tmp_path / "register.csv", ["region,country_name", "North,Quelmara"]
    )
    data_dir = str(tmp_path / "tables")
    build_data_folder(
        spark, landing, register, data_dir, unparsed_since=date(2026, 1, 3)
    )

    lineage = ("trade_raw_01_01_2026.csv", 3, datetime(2026, 1, 2, 8))
    assert collect_tuples(datasets.export_records(spark, data_dir)) == [
        (*record(1).values(),)
    ]
    assert collect_tuples(datasets.drop_records(spark, data_dir)) == [
        (*lineage, *record(2).values())
    ]
    assert values(datasets.drop_lines(spark, data_dir), "line_no") == [2, 3]
    assert (
        values(datasets.landing_files(spark, data_dir), "header_line") == [HEADER] * 3
    )
    ready_df = drop_arrival_audit(spark, data_dir).filter("status = 'ready'")
    assert values(ready_df, "row_count") == [1, 2]
    assert collect_tuples(datasets.country_register(spark, data_dir)) == [
        ("Quelmara", "North", None)
    ]
