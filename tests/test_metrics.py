"""Example-based and property-based tests for the core aggregations and merges. All data is synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailtally.operators import merge, metrics
from mailtally.operators.contacts import (
    ColumnMapping,
    MissingColumnsError,
    flag_duplicates,
    map_columns,
)
from mailtally.operators.queries import sort_daily
from mailtally.schemas import DOMAINS, HISTORY
from tests.compare import assert_same_rows, collect_sorted
from tests.samples import EXAMPLE_DAILY_METRICS, make_input_df, make_example_source

SEP_1 = date(2025, 9, 1)
SEP_30 = date(2025, 9, 30)
OCT_1 = date(2025, 10, 1)
EARLIER = datetime(2025, 1, 1)
NOW = datetime(2025, 10, 2)


@pytest.fixture(scope="module")
def contacts(spark):
    return map_columns(make_example_source(spark))


def test_daily_metrics(contacts):
    assert_same_rows(
        metrics.daily_metrics(metrics.daily_grain(contacts)), EXAMPLE_DAILY_METRICS
    )


def test_sort_daily_orders_by_date(spark, odd_dir):
    metric_dates = [row.metric_date for row in sort_daily(spark, odd_dir).collect()]
    assert len(metric_dates) > 50 and metric_dates == sorted(metric_dates)


def test_null_email_can_count_as_empty(contacts):
    daily_df = metrics.daily_metrics(metrics.daily_grain(contacts, null_is_empty=True))
    assert collect_sorted(
        daily_df.select("metric_date", "with_email", "invalid_emails")
    )[0] == (SEP_1, 5, 1)


@pytest.mark.parametrize("grain_of", [metrics.daily_grain, metrics.address_days])
def test_domain_counts_and_address_history(contacts, grain_of):
    assert collect_sorted(metrics.domain_counts(grain_of(contacts))) == [
        (SEP_1, "a.example", 3),
        (SEP_1, "b.example", 1),
        (SEP_30, "a.example", 1),
        (SEP_30, "b.example", 1),
        (OCT_1, "c.example", 1),
    ]
    assert collect_sorted(metrics.address_history(grain_of(contacts))) == [
        ("ana@a.example", 4, SEP_1, SEP_30),
        ("bob+x@b.example", 1, SEP_30, SEP_30),
        ("bob@b.example", 1, SEP_1, SEP_1),
        ("cy@c.example", 1, OCT_1, OCT_1),
    ]


def test_raw_occurrences_preserves_whitespace_and_skips_nulls(contacts):
    occurrences = Counter()
    for row in metrics.raw_occurrences(contacts).collect():
        occurrences[row.email] += row.occurrences
    assert (len(occurrences), occurrences.total()) == (9, 10)
    assert (occurrences["ana@a.example"], occurrences[" ana@a.example "]) == (2, 1)


def test_flags_all_rows_with_duplicate_address(spark):
    duplicates_df = flag_duplicates(make_example_source(spark)).filter("is_duplicate")
    assert collect_sorted(duplicates_df.select("row_id", "address_rows")) == [
        (n, 5) for n in (1, 2, 3, 8, 13)
    ]


def test_map_columns_supports_arbitrary_source_names(spark, contacts):
    column_names = {
        "email": "E.Mail `1`",
        "created_at": "Creado en fecha",
        "opens": "Aperturas",
    }
    renamed_df = make_example_source(spark).withColumnsRenamed(column_names)
    assert_same_rows(map_columns(renamed_df, ColumnMapping(**column_names)), contacts)


def test_engagement_defaults_to_zero_when_columns_are_missing(spark):
    minimal_df = map_columns(make_example_source(spark).select("email", "created_at"))
    daily_df = metrics.daily_metrics(metrics.daily_grain(minimal_df))
    assert_same_rows(daily_df, [(*row[:-2], 0.0, 0.0) for row in EXAMPLE_DAILY_METRICS])


def test_error_lists_missing_and_available_columns(spark):
    with pytest.raises(
        MissingColumnsError, match=r"\['created_at'\].*'row_id', 'email'"
    ):
        map_columns(make_example_source(spark).drop("created_at"))


def test_history_merge_overwrites_counts_extends_date_range_and_timestamps_changes(
    spark,
):
    existing_rows = [
        ("kept", 1, None, None, None),
        ("same", 2, SEP_1, OCT_1, EARLIER),
        ("fewer", 9, SEP_1, OCT_1, EARLIER),
        ("undated", 2, None, SEP_1, EARLIER),
    ]
    incoming_rows = [
        (email, 2, SEP_30, SEP_30, None)
        for email in ("same", "fewer", "undated", "new")
    ]
    input_dfs = [
        spark.createDataFrame(rows, HISTORY.schema)
        for rows in (existing_rows, incoming_rows)
    ]
    assert collect_sorted(merge.merge_history(*input_dfs, NOW)) == [
        ("fewer", 2, SEP_1, OCT_1, NOW, "updated"),
        ("kept", 1, None, None, None, "kept"),
        ("new", 2, SEP_30, SEP_30, NOW, "inserted"),
        ("same", 2, SEP_1, OCT_1, EARLIER, "unchanged"),
        ("undated", 2, SEP_30, SEP_30, NOW, "updated"),
    ]


def test_domain_merge_upserts_without_summing_or_deleting(spark):
    existing_df = spark.createDataFrame(
        [(SEP_1, "a", 5), (SEP_1, "gone", 1)], DOMAINS.schema
    )
    incoming_df = spark.createDataFrame(
        [(SEP_1, "a", 2), (OCT_1, "a", 3)], DOMAINS.schema
    )
    merged_df = merge.merge_domains(existing_df, incoming_df)
    assert collect_sorted(merged_df) == [
        (SEP_1, "a", 2),
        (SEP_1, "gone", 1),
        (OCT_1, "a", 3),
    ]


EMAIL_STRATEGY = (
    st.none() | st.from_regex(r" ?[abA]{0,2}@?[cC]\.ex", fullmatch=True) | st.just("")
)
CONTACTS_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {
            "email": EMAIL_STRATEGY,
            "created_at": st.none()
            | st.datetimes(datetime(2025, 1, 1), datetime(2025, 1, 3)),
            "opens": st.sampled_from([None, "0.1", "0.2", "7", "x"]),
        }
    ),
    max_size=40,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=CONTACTS_STRATEGY)
def test_metrics_are_consistent_and_independent_of_partitioning(spark, rows):
    grain_df = metrics.daily_grain(make_input_df(spark, "contacts", rows))
    daily_rows = metrics.daily_metrics(grain_df).collect()
    for row in daily_rows:
        assert row.total_rows >= row.with_email == row.valid_emails + row.invalid_emails
        assert (
            row.sendable_emails == row.unique_valid_emails + row.duplicates_extra_rows
        )
    valid_count = sum(row.valid_emails for row in daily_rows) or None
    assert metrics.domain_counts(grain_df).agg(F.sum("cnt")).first()[0] == valid_count
    assert (
        metrics.address_history(grain_df).agg(F.sum("occurrences")).first()[0]
        == valid_count
    )

    repartitioned_df = make_input_df(spark, "contacts", rows[::-1]).repartition(5)
    assert_same_rows(
        metrics.daily_metrics(metrics.daily_grain(repartitioned_df)), daily_rows
    )
