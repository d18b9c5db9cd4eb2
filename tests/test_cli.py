"""End-to-end CLI tests, from loading settings to printing reports. All data and credentials are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from mailtally import catalog, cli
from mailtally.operators.contacts import map_columns
from mailtally.schemas import DAILY, METRIC_TABLES
from mailtally.settings import Settings, SettingsError
from mailtally.sources.detail import detail_rows
from tests.compare import assert_same_rows
from tests.samples import EXAMPLE_DAILY_METRICS, make_example_source, write_rows

SOURCE_COLUMN_NAMES = {"email": "Correo", "created_at": "Creado en fecha"}


@pytest.fixture
def environment(spark, store, tmp_path):
    make_example_source(spark).withColumnsRenamed(SOURCE_COLUMN_NAMES).write.parquet(
        str(tmp_path / "source")
    )
    return {
        "MAILTALLY_SOURCE": str(tmp_path / "source"),
        "MAILTALLY_STORE": store.root,
        "MAILTALLY_EMAIL_COLUMN": SOURCE_COLUMN_NAMES["email"],
        "MAILTALLY_CREATED_AT_COLUMN": SOURCE_COLUMN_NAMES["created_at"],
    }


@pytest.fixture
def run(spark, environment, capsys):
    def run_command(*argv, exit_code=0):
        assert cli.main(argv, environment, lambda: spark) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out.splitlines()

    return run_command


def parse_report_metrics(lines):
    return {
        (row["section"], row["label"]): row["value"] for row in map(json.loads, lines)
    }


def test_refresh_then_report_and_export(run, store, tmp_path):
    run("refresh", "--end", "2025-09-30")
    assert_same_rows(
        store.current().read(DAILY).drop(*DAILY.stamps), EXAMPLE_DAILY_METRICS[:2]
    )

    report = parse_report_metrics(
        run("report", "--destination", "cancún", "--start", "2025-09-01")
    )
    assert (report["kpi", "total"], report["repeated", "ana@a.example"]) == (5, 4)
    assert "'(sur' is malformed" in run("report", "--destination", "(sur", exit_code=1)
    assert parse_report_metrics(run("history"))["total", "total_rows"] == 9
    assert json.loads(run("history", "--page", "0")[0])["email"] == "ana@a.example"
    assert len(run("export-csv", str(tmp_path / "csv"))) == 3

    detail_folders = json.loads("".join(run("folders")))["detail"]
    assert [folder.rpartition("/")[2] for folder in detail_folders] == [
        "month=10",
        "month=9",
    ]
    assert run("unused") == []
    run("refresh", "--full-rebuild", "--end", "2025-09-30")
    assert store.current().read(DAILY).agg(F.max("metric_date")).first()[0] == date(
        2025, 10, 1
    )
    assert len(run("unused")) == 5


def test_report_reads_external_partitioned_data(spark, run, tmp_path):
    detail_df = detail_rows(map_columns(make_example_source(spark))).withColumnsRenamed(
        SOURCE_COLUMN_NAMES
    )
    detail_df.write.partitionBy("year", "month").parquet(str(tmp_path / "tree"))
    report = parse_report_metrics(
        run("report", "--detail", str(tmp_path / "tree"), "--start", "2025-09-30")
    )
    assert report["reason", "duplicate"] == -3


def test_reports_and_streams_read_imported_tables(run, odd_dir, tmp_path):
    run(
        "import", *[f"{odd_dir}/stored_{table.name}.parquet" for table in METRIC_TABLES]
    )
    known_email = json.loads(run("history", "--page", "1")[0])["email"]
    messages = [
        {"message_id": message_id, "received_at": datetime(2025, 11, 1), "email": email}
        for message_id, email in enumerate([known_email, "newcomer@a.example"])
    ]
    write_rows(tmp_path / "inbox" / "first.parquet", "contact_feed", messages)
    stream_dirs = [str(tmp_path / name) for name in ("inbox", "job")]
    email_lines = [
        line for line in run("stream", "new-addresses", *stream_dirs) if "@" in line
    ]
    assert len(email_lines) == 1 and "newcomer@a.example" in email_lines[0]


def test_invalid_arguments_and_settings_fail_before_any_write(
    run, environment, tmp_path
):
    for start in ("2025-02-30", "2025-09-01T00:00+02:00"):
        with pytest.raises(SystemExit):
            run("refresh", "--start", start)
    with pytest.raises(SystemExit):
        run("history", "--page", "-1")
    assert "later than" in run(
        "refresh", "--start", "2025-09-02", "--end", "2025-09-01", exit_code=1
    )
    assert "full rebuild" in run(
        "refresh", "--replace", "--start", "2025-09-01", exit_code=1
    )
    assert "run a refresh first" in run("history", exit_code=1)
    del environment["MAILTALLY_EMAIL_COLUMN"]
    assert "'Correo'" in run("refresh", exit_code=1)
    del environment["MAILTALLY_SOURCE"]
    assert "MAILTALLY_SOURCE is missing" in run("refresh", exit_code=1)
    assert not (tmp_path / "store").exists()


def test_named_queries_can_be_listed_and_run(spark, run, odd_dir, tmp_path):
    assert len(run("list")) == len(catalog.all_queries())
    run("query", "quality_reasons", odd_dir, "--output", str(tmp_path / "result"))
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4
    assert "no query" in run("query", "unheard_of", odd_dir, exit_code=1)


def test_environment_overrides_settings_file(tmp_path):
    settings_file = tmp_path / "settings"
    settings_file.write_text(
        "# A comment\n\nMAILTALLY_STORE=/from/file\nMAILTALLY_EMAIL_COLUMN = 'E mail'\n"
        "MAILTALLY_OPENS_COLUMN=\nMAILTALLY_JDBC_PASSWORD=made=up\n"
        "MAILTALLY_DATE_LAYOUTS=yyyyMMdd|MM/dd/yyyy\n"
    )
    settings = Settings.load(
        {"MAILTALLY_STORE": "/from/environment", "OTHER": "x"}, str(settings_file)
    )
    mapping = settings.column_mapping()
    assert settings.required("STORE") == "/from/environment"
    assert (mapping.email, mapping.opens, mapping.clicks) == ("E mail", "", "clicks")
    assert mapping.date_layouts == ("yyyyMMdd", "MM/dd/yyyy")
    assert settings.jdbc_properties() == {"password": "made=up"}
    assert "made=up" not in repr(settings)

    settings_file.write_text("no equals sign\n")
    with pytest.raises(SettingsError, match="Line 1"):
        Settings.load({}, str(settings_file))


def test_both_reports_can_count_null_email_as_empty(run):
    run("refresh", "--null-is-empty")
    assert (
        parse_report_metrics(run("report", "--null-is-empty"))["kpi", "with_email"] == 9
    )
    assert parse_report_metrics(run("history"))["total", "with_email"] == 9


def test_append_compact_and_remove(run, spark, store, environment, tmp_path):
    environment["MAILTALLY_NAMESPACE"] = "from_settings"
    run("refresh")
    run("append", environment["MAILTALLY_SOURCE"])
    run("compact")
    assert len(spark.table("from_settings.data_full").inputFiles()) == 2
    spark.createDataFrame([("ana@a.example",)], "email string").write.parquet(
        str(tmp_path / "list")
    )
    removal_summary = map(json.loads, run("remove", str(tmp_path / "list")))
    removed_counts = {row["table_name"]: row["removed_rows"] for row in removal_summary}
    assert removed_counts == {"detail": 8, "history": 1}
    assert spark.table("from_settings.data_full").count() == 16
