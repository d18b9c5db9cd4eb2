"""Tests for the snapshot store, workspace and file exports. All rows are synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from mailtally import workspace
from mailtally.operators.contacts import map_columns
from mailtally.schemas import (
    DETAIL,
    DOMAINS,
    HISTORY,
    LONG,
    METRIC_TABLES,
    Table,
    schema_of,
)
from mailtally.sources import csv_files, detail
from mailtally.sources.store import SnapshotStore
from tests.compare import assert_same_rows, collect_sorted
from tests.samples import EDGE_CASE_STORED_TEXTS, make_input_df, make_example_source

LEFT, RIGHT = (Table(name, schema_of(id=LONG)) for name in ("left", "right"))


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_unpublished_table_is_empty_with_declared_schema(store):
    history = store.current().read(HISTORY)
    assert (history.schema, history.count()) == (HISTORY.schema, 0)


def test_publish_replaces_only_given_tables(spark, store):
    first = store.publish({LEFT: spark.range(1), RIGHT: spark.range(2)}, author="first")
    store.publish({LEFT: spark.range(3)})
    current = store.current()
    assert [current.read(table).count() for table in (LEFT, RIGHT)] == [3, 2]
    assert (current.version, current.notes) == (2, {"author": "first"})
    assert first.read(LEFT).count() == 1
    assert store.unused_folders() == first.folders_of(LEFT)


def test_relocated_store_resolves_table_paths(spark, store, tmp_path):
    store.publish({LEFT: spark.range(3)})
    moved = SnapshotStore(spark, str(local(store.root).rename(tmp_path / "new place")))
    assert (moved.current().read(LEFT).count(), moved.unused_folders()) == (3, [])


def test_failed_write_publishes_no_tables(spark, store):
    before = store.publish({LEFT: spark.range(1), RIGHT: spark.range(1)})
    failing_df = spark.range(1).select(
        raise_error("on purpose").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="on purpose"):
        store.publish({LEFT: spark.range(5), RIGHT: failing_df})
    assert store.current() == before


def test_second_concurrent_writer_is_rejected(store):
    first, second = store.draft(), store.draft()
    first.publish(winner="first")
    with pytest.raises(FileExistsError):
        second.publish(winner="second")
    assert store.current().notes == {"winner": "first"}


def test_only_absent_tables_are_created(spark, store):
    store.publish(
        {DOMAINS: spark.createDataFrame([(date.min, "a.ex", 1)], DOMAINS.schema)}
    )
    created = store.create_if_absent(METRIC_TABLES)
    assert [created.read(table).count() for table in METRIC_TABLES] == [0, 1, 0]
    assert spark.read.parquet(*created.folders_of(HISTORY)).schema == HISTORY.schema
    assert store.create_if_absent(METRIC_TABLES) == created


def test_workspace_requires_checkpoint_dir_on_cluster():
    def make_stub_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured = make_stub_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_folder(configured, "rows").startswith(
        "hdfs:///shared/mailtally/rows-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_folder(make_stub_session({}), "rows")


def test_export_detail_is_idempotent(spark, store):
    contacts = map_columns(make_example_source(spark))
    detail.export_detail(contacts, store)
    snapshot = detail.export_detail(contacts, store)
    assert snapshot.read(DETAIL).count() == 12
    partitions = [local(folder).parts[-2:] for folder in snapshot.folders_of(DETAIL)]
    assert partitions == [("year=2025", "month=10"), ("year=2025", "month=9")]


def test_replace_months_preserves_files_in_other_partitions(spark, store):
    def make_contacts(email, months):
        rows = [
            {"email": email, "created_at": datetime(2025, month, 28)}
            for month in months
        ]
        return make_input_df(spark, "contacts", rows)

    before = detail.export_detail(make_contacts("old", [1, 2, 11]), store).read(DETAIL)
    months = [date(2025, 1, 1), date(2025, 2, 15), date(2025, 3, 1)]
    for _ in range(2):
        after = detail.replace_months(
            make_contacts("new", [2, 3, 11]), store, months
        ).read(DETAIL)
        assert collect_sorted(after.select("month", "email")) == [
            (2, "new"),
            (3, "new"),
            (11, "old"),
        ]
    retained_files = set(before.inputFiles()) & set(after.inputFiles())
    assert retained_files == {
        file for file in before.inputFiles() if "month=11" in file
    }


def test_csv_round_trip_is_lossless(spark, store):
    texts = [
        None,
        "\x00",
        "\ufeffmark",
        "\r",
        '"',
        ",",
        "tab\t",
        "null",
        *EDGE_CASE_STORED_TEXTS,
    ]
    rows = [
        {
            "email": text,
            "occurrences": n,
            "first_seen": date.min,
            "updated_at": datetime.max,
        }
        for n, text in enumerate(texts)
    ]
    history = make_input_df(spark, "stored_history", rows)
    csv_files.export_csv({HISTORY: history}, store)
    exported = csv_files.export_csv({HISTORY: history.coalesce(1)}, store)
    assert_same_rows(csv_files.read_csv(exported, HISTORY), history.drop("updated_at"))

    (folder,) = exported.folders_of(csv_files.csv_table(HISTORY))
    (file,) = local(folder).glob("*.csv")
    with file.open(encoding="utf-8", newline="") as lines:
        assert [row["email"] for row in csv.DictReader(lines)] == [
            text or "" for text in texts
        ]


def test_cleanup_removes_only_intermediate_tables_created_during_build(spark):
    existing = workspace.materialize(spark.range(3))
    intermediate_files = []

    def build():
        doubled = workspace.materialize(existing.selectExpr("id * 2 AS id"))
        intermediate_files.extend(doubled.inputFiles())
        return doubled

    assert collect_sorted(workspace.materialize_and_clean_up(build)) == [
        (0,),
        (2,),
        (4,),
    ]
    assert intermediate_files and not any(
        local(path).exists() for path in intermediate_files
    )
    assert collect_sorted(existing) == [(0,), (1,), (2,)]
