"""Tests for streaming restarts, replays and out-of-order data. All messages are synthetic."""

import re
from datetime import datetime, timedelta

import pytest

from mailtally import catalog
from mailtally.schemas import LONG, TEXT, Table, schema_of
from mailtally.sources.tables import INPUT_SCHEMAS, read_table
from mailtally.streaming import aggregates
from mailtally.streaming.corrections import Corrections
from mailtally.streaming.daily import DailyMetrics
from mailtally.streaming.ingest import DetailIngest
from mailtally.streaming.runner import StateStoreConfig, read_parquet_stream, replay
from mailtally.streaming.upserts import UpsertTable
from tests.compare import assert_matches_sql, collect_sorted
from tests.samples import make_input_df, make_edge_case_tables, write_rows

SMALL_STATE_LAYOUT = StateStoreConfig(partitions=2)
NOON = datetime(2025, 11, 1, 12)

JOBS = {
    "stream_daily_metrics": DailyMetrics,
    "stream_ingest_detail": DetailIngest,
    "stream_email_history": aggregates.AddressHistory,
    "stream_top_domains": aggregates.TopDomains,
    "stream_agency_windows": aggregates.AgencyWindows,
    "stream_new_addresses": aggregates.NewAddresses,
    "stream_repeat_bursts": aggregates.RepeatBursts,
    "stream_corrections": Corrections,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows as one source file and runs a job on the pending input."""
    source_dir = tmp_path / "inbox"

    def deliver_rows(job, rows, state_config=SMALL_STATE_LAYOUT):
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", job.reads, rows
        )
        job.catch_up(
            read_parquet_stream(spark, str(source_dir), INPUT_SCHEMAS[job.reads]),
            state_config,
        )
        return job.result()

    return deliver_rows


def make_message(message_id, offset_minutes, email="ana@a.example", **overrides):
    received_at = NOON + timedelta(minutes=offset_minutes)
    return {
        "message_id": message_id,
        "received_at": received_at,
        "email": email,
        "locator": "L1",
        **overrides,
    }


@pytest.mark.parametrize("name", JOBS)
def test_crash_between_write_and_commit_adds_no_duplicates(
    spark, deliver, odd_dir, tmp_path, name
):
    def make_job():
        needs_history = issubclass(JOBS[name], aggregates.HistoryStream)
        history = (
            [read_table(spark, odd_dir, "stored_history")] if needs_history else []
        )
        return JOBS[name](spark, str(tmp_path / "job"), *history)

    rows = make_edge_case_tables()[JOBS[name].reads]
    deliver(make_job(), rows[:150])
    deliver(make_job(), rows[150:400])
    # Delete the second batch's commit log entry so Spark replays it even though its output exists.
    commit_files = list(tmp_path.glob("job/checkpoints/*/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    result = deliver(make_job(), rows[400:])
    assert_matches_sql(result, catalog.sql_definitions()[name], odd_dir)


def test_daily_metrics_update_every_batch_with_state_on_disk(spark, deliver, tmp_path):
    job = DailyMetrics(spark, str(tmp_path / "job"))

    def run_batch(*contacts):
        rows = [
            {"email": email, "created_at": created_at} for email, created_at in contacts
        ]
        daily = deliver(job, rows, StateStoreConfig(partitions=2))
        return collect_sorted(
            daily.selectExpr("year(metric_date)", "total_rows", "unique_valid_emails")
        )

    future = datetime(2052, 6, 15)
    assert run_batch(("a@a.ex", NOON), ("a@a.ex", future)) == [
        (2025, 1, 1),
        (2052, 1, 1),
    ]
    assert run_batch(("A@a.ex", NOON), ("b@a.ex", NOON)) == [(2025, 3, 2), (2052, 1, 1)]
    assert list(tmp_path.glob("job/checkpoints/daily/state/0/0/*.changelog"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_distinct_counts_are_independent_of_processing_time(spark, deliver, tmp_path):
    job = DailyMetrics(spark, str(tmp_path / "job"))
    contact = {"email": "a@a.ex", "created_at": NOON}
    deliver(job, [contact])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(job, "_upsert_days", lambda *_: 1 / 0)
        deliver(job, [contact])
    # The failed batch is already in the offset log. Backdate it to long before the first batch.
    offsets = tmp_path / "job/checkpoints/daily/offsets"
    log_entry = (offsets / "1").read_text()
    (offsets / "1").write_text(
        re.sub(r'"batchTimestampMs":\d+', '"batchTimestampMs":1', log_entry)
    )
    (offsets / ".1.crc").unlink()
    assert collect_sorted(
        deliver(job, []).select("total_rows", "unique_valid_emails")
    ) == [(2, 1)]


def test_small_feed_keeps_history_state_on_disk_in_all_partitions(
    spark, odd_dir, tmp_path
):
    history = read_table(spark, odd_dir, "stored_history")
    job = aggregates.NewAddresses(spark, str(tmp_path / "job"), history)
    replay(
        job, make_input_df(spark, "contact_feed", [make_message(1, 0)]), deliveries=1
    )
    logs = tmp_path.glob("job/checkpoints/*/state/0/*/*.changelog")
    assert len({log.parent for log in logs}) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_late_message_merges_two_bursts(spark, deliver, tmp_path):
    job = aggregates.RepeatBursts(spark, str(tmp_path / "job"))
    separate = deliver(
        job,
        [
            make_message(1, 0),
            make_message(2, 10),
            make_message(3, 70),
            make_message(4, 100),
        ],
    )
    assert collect_sorted(separate.select("messages")) == [(2,), (2,)]
    merged = deliver(job, [make_message(5, 40), make_message(2, 10)])
    assert collect_sorted(merged) == [
        ("ana@a.example", NOON, NOON + timedelta(minutes=100), 5)
    ]


def test_late_message_closer_in_time_replaces_correction(spark, deliver, tmp_path):
    job = Corrections(spark, str(tmp_path / "job"))
    assert collect_sorted(deliver(job, [make_message(9, 0, locator=None)])) == []
    assert collect_sorted(
        deliver(job, [make_message(1, 0, "none"), make_message(2, 0)])
    ) == [(1, None, None)]
    assert collect_sorted(deliver(job, [make_message(3, 24 * 60, "b@a.ex")])) == [
        (1, 3, "b@a.ex")
    ]
    assert collect_sorted(deliver(job, [make_message(4, 5, "c@a.ex")])) == [
        (1, 4, "c@a.ex")
    ]


def test_new_addresses_keeps_earliest_message_when_it_arrives_late(
    spark, deliver, tmp_path
):
    history = make_input_df(
        spark, "stored_history", [{"email": "known@a.ex", "occurrences": 1}]
    )
    job = aggregates.NewAddresses(spark, str(tmp_path / "job"), history)
    deliver(job, [make_message(1, 30), make_message(2, 0, "KNOWN@a.ex")])
    new_addresses = deliver(job, [make_message(3, 0, agency="WEB")])
    assert collect_sorted(new_addresses) == [("ana@a.example", 3, NOON, "WEB")]


def test_each_message_is_written_or_quarantined_exactly_once(spark, deliver, tmp_path):
    job = DetailIngest(spark, str(tmp_path / "job"))
    messages = [
        make_message(1, 0, created_at=datetime(2024, 2, 29, 8)),
        make_message(2, 0),
    ]
    deliver(job, messages)
    written = deliver(job, messages)
    assert collect_sorted(written.select("message_id", "year", "month")) == [
        (1, 2024, 2)
    ]
    assert collect_sorted(job.quarantined()) == collect_sorted(
        make_input_df(spark, "contact_feed", messages[1:])
    )


def test_upsert_table_compaction_preserves_rows(spark, store):
    table = Table("scores", schema_of(key=TEXT, score=LONG), keys=("key",))
    scores = UpsertTable(store, table, max_folders=2)
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, None: 1}, {"a": None}, {"b": 3}, {None: 4}, {}]
    ):
        for _ in range(2):
            scores.upsert(
                spark.createDataFrame(list(updates.items()), table.schema), batch_id
            )
        expected |= updates
        assert sorted(scores.read().collect(), key=str) == sorted(
            expected.items(), key=str
        )
        assert len(store.current().folders_of(table)) <= 2
