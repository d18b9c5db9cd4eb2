"""Tests comparing sketches and samples with exact results. All addresses are synthetic."""

import bisect
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, length

from mailtally.analytics.periods import quality_by_period
from mailtally.audits.sampling import audit_sample
from mailtally.functions import emails
from mailtally.reports.queries import request_kpis
from mailtally.sketches import frequencies, membership, uniques
from mailtally.sketches.queries import approx_request_uniques
from mailtally.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.samples import EDGE_CASE_EMAILS, make_input_df


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def make_sequential_emails(spark, start, end):
    return spark.range(start, end).selectExpr("concat('guest', id, '@a.ex') AS email")


def test_rolled_up_distinct_counts_are_within_five_percent(spark, store, odd_dir):
    recurring = spark.range(150_000).selectExpr(
        "concat('guest', pmod(hash(id), 90000), '@a.ex') AS email",
        "timestamp_ntz '2024-12-01' + make_dt_interval(int(id DIV 2000)) AS created_at",
    )
    contacts = recurring.union(
        read_table(spark, odd_dir, "contacts").select(recurring.columns)
    )
    sketches = store.replace("summaries", uniques.build_daily_sketches(contacts))
    assert sketches.agg(F.max(length("summary"))).first()[0] < 20_000

    estimates = {row[:2]: row for row in uniques.roll_up(sketches).collect()}
    exact = (
        quality_by_period(contacts, uniques.PERIOD_TYPES)
        .filter("valid_emails > 0")
        .collect()
    )
    first_day = min(row.period_start for row in exact if row.period_type == "day")
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row.period_type, row.period_start or first_day]
        assert estimate.valid_emails == row.valid_emails
        assert is_close(estimate.approx_unique, row.unique_addresses)


@pytest.mark.parametrize("page", [3, 100])
def test_approx_request_uniques_are_close_to_exact_report(
    spark, odd_dir, monkeypatch, page
):
    monkeypatch.setattr("mailtally.reports.requests.PAGE_REQUESTS", page)
    requests = read_table(spark, odd_dir, "report_requests").collect()
    locator_request_ids = {row.request_id for row in requests if row.locator_pattern}
    accepted = request_kpis(spark, odd_dir).filter("NOT rejected")
    exact = {row.request_id: row for row in accepted.collect()}
    estimates = approx_request_uniques(spark, odd_dir).collect()
    assert sorted(row.request_id for row in estimates) == sorted(
        exact.keys() - locator_request_ids
    )
    for row in estimates:
        assert row.valid == exact[row.request_id].valid
        assert is_close(row.approx_unique, exact[row.request_id].unique_sendable)


@pytest.mark.parametrize("partitions", [1, 40])
def test_heavy_hitters_are_within_error_bounds(spark, partitions):
    counts = {f"heavy{n}@a.ex": n for n in range(100, 400, 7)} | {
        "default@a.ex": 70_000
    }
    texts = [*Counter(counts).elements(), None, "", "no at sign"]
    frequent = make_input_df(
        spark, "contacts", [{"email": text} for text in texts]
    ).select("email")
    contacts = frequent.union(make_sequential_emails(spark, 0, 150_000)).repartition(
        partitions
    )
    valid_rows = sum(counts.values()) + 150_000

    reported = {
        row.email: row for row in frequencies.find_heavy_hitters(contacts).collect()
    }
    assert {
        email for email, count in counts.items() if count > valid_rows * 0.001
    } <= reported.keys()
    for email, row in reported.items():
        assert row.valid_rows == valid_rows
        assert counts[email] >= valid_rows * 0.0005
        assert abs(row.approx_occurrences - counts[email]) <= valid_rows * 0.0005


def test_quantiles_are_within_rank_error_bounds(spark):
    rng = random.Random(0)
    rows = [{"occurrences": 5}, {"occurrences": 5, "first_seen": date(2019, 1, 1)}]
    values = defaultdict(list)
    for year, size in {2020: 1, 2021: 2, 2022: 10, 2023: 101, 2024: 60_000}.items():
        for _ in range(size):
            count = int(rng.paretovariate(0.7))
            span = rng.randint(-9, 900)
            first = date(year, 5, 1)
            last = first + timedelta(days=span)
            rows.append({"occurrences": count, "first_seen": first, "last_seen": last})
            values[year, "occurrences"].append(count)
            values[year, "span_days"].append(span)

    quantiles = frequencies.history_quantiles(
        make_input_df(spark, "stored_history", rows)
    ).collect()
    assert len(quantiles) == 3 * len(values)
    for year, measure, pct, address_count, value in quantiles:
        sorted_values = sorted(values[year, measure])
        assert (address_count, value in sorted_values) == (len(sorted_values), True)
        assert (
            100 * bisect.bisect_left(sorted_values, value) / address_count <= pct + 0.2
        )
        assert (
            100 * bisect.bisect_right(sorted_values, value) / address_count >= pct - 0.2
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, store):
    edge_cases = make_input_df(
        spark, "contacts", [{"email": text} for text in EDGE_CASE_EMAILS[1:]]
    ).select("email")
    known = make_sequential_emails(spark, 0, 30_000).union(edge_cases)
    membership.publish_bloom_filter(known, store)
    snapshot = store.current()
    assert {dtype for _, dtype in snapshot.read(membership.KNOWN_ADDRESSES).dtypes} == {
        "bigint"
    }
    assert (
        membership.probe_bloom_filter(known, snapshot)
        .filter("NOT maybe_known")
        .isEmpty()
    )
    unseen = membership.probe_bloom_filter(
        make_sequential_emails(spark, 30_000, 60_000), snapshot
    )
    assert unseen.filter("maybe_known").count() < 0.003 * 30_000


def test_stratified_sample_is_subset_of_input_and_order_independent(spark, odd_dir):
    contacts = read_table(spark, odd_dir, "contacts")
    columns = ["agency", "status", "row_id", "email", "created_at"]
    with_status = contacts.withColumn("status", emails.email_status(col("email")))
    population = Counter(with_status.select(columns).collect())
    stratum_sizes = Counter(row[:2] for row in population.elements())

    sample = audit_sample(contacts)
    assert Counter(sample.select(columns).collect()) <= population
    expected = [
        (*stratum, pick + 1, size, size / min(size, 5))
        for stratum, size in stratum_sizes.items()
        for pick in range(min(size, 5))
    ]
    assert_same_rows(
        sample.select("agency", "status", "pick", "stratum_rows", "weight"), expected
    )
    assert_same_rows(audit_sample(contacts.repartition(7)), sample)


def test_duplicate_rows_are_sampled_like_distinct_rows(spark):
    # Each stratum has 30 rows, 10 of which are identical.
    rows = [
        {"agency": str(a), "row_id": max(n, 9)} for a in range(1_500) for n in range(30)
    ]
    sample = audit_sample(make_input_df(spark, "contacts", rows))
    duplicate_counts = sample.groupBy("agency").agg(
        count_if(col("row_id") == 9).alias("copies")
    )
    mean, variance = duplicate_counts.agg(avg("copies"), F.variance("copies")).first()
    assert mean == pytest.approx(5 / 3, abs=0.1)
    assert variance == pytest.approx(5 * (1 / 3) * (2 / 3) * (25 / 29), abs=0.15)
