"""Tests for shuffle, memory and output sizes of expensive jobs. All addresses are synthetic."""

import itertools
import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from mailtally.analytics.periods import quality_by_period
from mailtally.models import guests
from mailtally.operators import edits, joins, metrics
from mailtally.sources.detail import export_detail, month_file_sizes
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted
from tests.test_cleanup import collect_edit_pairs, brute_force_edit_pairs

_SHUFFLE_STATS_PATTERN = r"ShuffleQueryStage \((\d+)\), Statistics\(sizeInBytes=([\d.]+) (\w+).*\n\W*Exchange"
_BYTES_PER_UNIT = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20, "GiB": 1 << 30}


@pytest.fixture
def shuffled_bytes(monkeypatch):
    """Return a function that runs a job and sums its uncompressed shuffle bytes.

    The total covers both the intermediate tables and the final result.
    """
    sizes = []
    original_write = DataFrameWriter.parquet

    def record_shuffle_sizes(df):
        df.toArrow()
        stages = set(re.findall(_SHUFFLE_STATS_PATTERN, get_physical_plan(df)))
        sizes.extend(float(size) * _BYTES_PER_UNIT[unit] for _, size, unit in stages)

    def write_spy(writer, *args, **kwargs):
        record_shuffle_sizes(writer._df)
        original_write(writer, *args, **kwargs)

    def measure_shuffle_bytes(job):
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_spy)
            record_shuffle_sizes(job())
        assert sizes
        return sum(sizes)

    return measure_shuffle_bytes


def build_word_sql(seed_expr, length):
    """Return a SQL expression that derives a deterministic word from a numeric expression."""
    return f"translate(left(md5(string({seed_expr})), {length}), '0123456789', 'ghijklmnop')"


def inject_email_typo(email_expr):
    """Add one typo pair to a SQL expression, since Spark prunes joins with no matches from plans."""
    return f"IF(id < 2, concat('slip', id, '@a.ex'), {email_expr})"


def generate_synthetic_contacts(spark, num_rows, email_expr):
    return spark.range(0, num_rows, 1, 8).selectExpr(
        f"{email_expr} AS email",
        "timestampadd(DAY, id % 28, TIMESTAMP_NTZ'2025-03-01') AS created_at",
        "'WEB' AS agency",
        "'Coast' AS destination",
        "'booking' AS activation",
        "concat('B', id DIV 2) AS locator",
    )


def test_name_blocking_keys_are_not_shuffled(spark, shuffled_bytes):
    email = f"concat({build_word_sql('id DIV 3', 12)}, '@', {build_word_sql('id', 6)}, '.ex')"
    profiles = guests._build_profiles(
        generate_synthetic_contacts(spark, 3_000, inject_email_typo(email))
    )
    assert shuffled_bytes(lambda: guests._candidate_pairs(profiles)) < 3_000 * 1_000


def test_candidate_pairs_are_independent_of_local_group_limit(spark, monkeypatch):
    email = f"concat({build_word_sql('int(sqrt(id))', 9)}, id % 4, '@', {build_word_sql('id % 7', 6)}, '.ex')"
    profiles = guests._build_profiles(generate_synthetic_contacts(spark, 200, email))

    def collect_candidate_pairs():
        return collect_sorted(
            guests._candidate_pairs(profiles).select("a.email", "b.email").distinct()
        )

    baseline_pairs = collect_candidate_pairs()
    monkeypatch.setattr(joins, "MAX_LOCAL_GROUP", 11)
    assert collect_candidate_pairs() == baseline_pairs
    assert len(baseline_pairs) > 200


def test_profile_stores_domain_string_once(spark):
    profiles = guests._build_profiles(
        generate_synthetic_contacts(spark, 1, "'ana.sol7@provider.ex'")
    )
    assert str(profiles.first()).count("provider.ex") == 1


def test_period_counts_avoid_grouping_by_address_and_period(spark):
    days = [datetime(2024, 12, 30), datetime(2024, 12, 31), datetime(2025, 1, 1)]
    rows = [(email, day) for day in days for email in ("a@a.ex", "A@a.ex", None)]
    contacts = spark.createDataFrame(rows, "email string, created_at timestamp_ntz")
    periods = quality_by_period(contacts, ("week", "year", "all"))
    groupings = re.findall(
        r"Keys \[\d+\]: (.*period_start.*)", get_physical_plan(periods)
    )
    assert groupings and not any("address" in keys for keys in groupings)
    expected = [
        ("week", date(2024, 12, 30), 9, 6, 1, 3),
        ("year", date(2024, 1, 1), 6, 4, 1, 2),
        ("year", date(2025, 1, 1), 3, 2, 1, 1),
        ("all", None, 9, 6, 1, 3),
    ]
    assert_same_rows(periods, expected)


def test_unique_rows_are_not_shuffled_as_strings(spark, shuffled_bytes):
    email = f"concat({build_word_sql('id', 12)}, '@a.ex')"
    contacts = generate_synthetic_contacts(spark, 5_000, email).union(
        generate_synthetic_contacts(spark, 50, email)
    )
    assert shuffled_bytes(lambda: metrics.raw_occurrences(contacts)) < 5_000 * 50


@pytest.mark.parametrize("words", [1, 16, 1 << 20])
def test_occurrences_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    originals = generate_synthetic_contacts(spark, 2_000, "concat('g', id, '@a.ex')")
    duplicates = generate_synthetic_contacts(spark, 300, "concat('G', id, '@a.ex')")
    counts = metrics.raw_occurrences(originals.union(duplicates)).select(
        "email", "occurrences"
    )
    assert_same_rows(counts, [(f"g{n}@a.ex", 1 + (n < 300)) for n in range(2_000)])


def test_exported_detail_is_smaller_than_uncompressed_local_parts(spark, store):
    contacts = generate_synthetic_contacts(
        spark, 40_000, f"concat({build_word_sql('id', 32)}, '@a.ex')"
    )
    file_sizes = month_file_sizes(store, export_detail(contacts, store))
    assert sum(map(sum, file_sizes.values())) < 40_000 * 32


def test_unmatched_deletion_keys_are_not_shuffled(spark, shuffled_bytes):
    email = f"concat({build_word_sql('id', 8)}, '.', {build_word_sql('id DIV 10', 8)}, '@provider.ex')"
    contacts = generate_synthetic_contacts(spark, 5_000, inject_email_typo(email))
    nodes = edits.with_node_ids(contacts.select("email"))
    assert (
        shuffled_bytes(lambda: edits.find_one_edit_pairs(nodes, "email")) < 5_000 * 250
    )


def test_edit_pairs_are_exact_with_oversized_groups_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_LOCAL_GROUP", 20)
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    infixes = [
        "".join(chars) for n in range(8) for chars in itertools.product("ab", repeat=n)
    ]
    emails = {
        f"guest{infix}@{domain}" for infix in infixes for domain in ("a.ex", "ab.ex")
    }
    assert collect_edit_pairs(spark, emails) == brute_force_edit_pairs(emails)
