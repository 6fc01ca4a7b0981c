"""Test each CLI job end to end on real files, using the shared test SparkSession."""

import pytest

from tallyport.cli import main
from tallyport.named_queries import discover_queries
from tallyport.plans.daily import DATED_TABLE
from tallyport.plans.history import RecordHistory
from tallyport.plans.upsert import RecordTable
from tallyport.sources.lake import BRONZE_TABLE
from tests.comparison import collect_tuples, values
from tests.made_up import HEADER, write_landing_file, record


@pytest.fixture(autouse=True)
def delivered(spark, landing):
    """Write an extract, a file drop that corrects it, and a deliberately malformed file drop."""
    write_landing_file(
        landing / "trade_raw.csv", [HEADER, record(1), record(2), record(2)]
    )
    valid_lines = [HEADER, record(1, export_value_usd=50.0), record(3)]
    write_landing_file(
        landing / "trade_raw_01_04_2026.csv", valid_lines, "2026-04-02 11:00"
    )
    write_landing_file(
        landing / "trade_raw_02_04_2026.csv", ["record_id,year", "4,FY21"], "2026-04-05"
    )


@pytest.fixture
def tallyport(capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


@pytest.fixture
def places(lake, landing):
    return "--lake", lake.root, "--landing", landing


def test_refresh_and_downstream_reports(spark, tallyport, lake, landing, table_name):
    lake_args = ("--lake", lake.root)
    report = tallyport(
        "refresh", landing / "trade_raw.csv", *lake_args, "--table", table_name
    )
    assert "bronze: 3 rows" in report and "duplicate_rows=1" in report
    assert values(spark.table(table_name), "total_export_value") == [200.0]
    assert "kpi_top_exporters" in tallyport("kpis", *lake_args)
    dashboard = tallyport("dashboard", table_name, "--country", "Quelmara")
    assert "|country |group_count|" in dashboard and "groups_by_year" in dashboard
    assert "value_by_year" in tallyport("dashboard", f"{table_name}_anew", *lake_args)

    assert "may now be expired" in tallyport(
        "compact", *lake_args, "--partition-by", "year"
    )
    assert "records_represented" in tallyport("reconcile", *lake_args)

    lake.silver.append(lake.silver.read())
    with pytest.raises(SystemExit, match="do not reconcile"):
        tallyport("reconcile", *lake_args)


def test_daily_run_fails_when_file_is_missing(tallyport, places):
    assert "Processed trade_raw_01_04_2026.csv" in tallyport(
        "daily", "2026-04-02", *places
    )
    with pytest.raises(SystemExit, match="other_01_04_2026.csv has not arrived"):
        tallyport("daily", "2026-04-02", *places, "--prefix", "other")


def test_audit_reports_arrival_status_and_schema_drift(tallyport, landing):
    report = tallyport("audit", "2026-04-02", "2026-04-04", "--landing", landing)
    assert all(
        text in report for text in ("|waited", "|late", "|missing|", "country,region,")
    )


@pytest.mark.parametrize(
    ("loader", "ids"), [("backfill", [1, 3, 4]), ("validate", [1, 3]), ("gate", [1, 3])]
)
def test_rebuilds_silver_from_rows_accepted_by_loader(
    tallyport, lake, places, loader, ids
):
    tallyport(loader, *places)
    source = DATED_TABLE if loader == "backfill" else BRONZE_TABLE
    tallyport("rebuild", "--lake", lake.root, "--source", source)
    assert values(lake.silver.read(), "record_id") == ids


def test_merges_file_drops_into_records_history_and_gold(
    tallyport, lake, landing, places
):
    extract_args = ("--extract", landing / "trade_raw.csv")
    tallyport("merge-records", *places, *extract_args, "--last", "2026-04-01")
    actions_df = RecordTable(lake).read().select("record_id", "merge_action")
    assert dict(collect_tuples(actions_df)) == {1: "updated", 2: "kept", 3: "inserted"}
    assert "restored" in tallyport(
        "withdraw", "trade_raw_01_04_2026.csv", "--lake", lake.root
    )
    tallyport("merge-history", *places)
    assert values(RecordHistory(lake).read(), "record_id") == [1, 3, 4]
    tallyport("merge-gold", *places, *extract_args)
    assert values(lake.gold.read(), "total_export_value") == [100.0, 350.0]


def test_current_gold_accounts_for_every_line(spark, tallyport, lake, landing, places):
    report = tallyport("current", landing / "trade_raw.csv", *places, "--format", "orc")
    assert "applied=2, superseded=0, quarantined=1, ignored=0" in report
    assert values(spark.read.orc(lake.gold.path), "total_export_value") == [250.0]


def test_schema_evolution_preserves_values_with_invalid_types(tallyport, places):
    assert "FY21" in tallyport("evolve", *places)


def test_silver_stream_imputes_with_previously_fitted_values(
    tallyport, lake, landing, places
):
    tallyport("refresh", landing / "trade_raw.csv", "--lake", lake.root)
    tallyport("fit-fills", "--lake", lake.root)
    assert "holds 3 rows" in tallyport("stream", "silver", *places)
    silver_df = lake.table("silver/streamed_records").read()
    assert values(silver_df, "export_value_usd") == [50.0, 100.0, 100.0]
    with pytest.raises(SystemExit, match="line numbers"):
        tallyport("stream", "records", *places)


def test_named_queries_run_on_intake_output(spark, tallyport, landing, tmp_path):
    register = write_landing_file(
        tmp_path / "register.csv", ["country_name", "Quelmara"]
    )
    tallyport(
        "intake",
        landing,
        register,
        tmp_path / "tables",
        "--unparsed-since",
        "2026-04-05",
    )
    assert "bad_number" in tallyport("query", "csv_quarantine", tmp_path / "tables")
    tallyport(
        "query", "row_count", tmp_path / "tables", "--output", tmp_path / "result"
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "result"))) == [(3,)]


def test_lists_all_named_queries_with_descriptions(tallyport):
    descriptions = dict(
        line.split(maxsplit=1) for line in tallyport("queries").splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
