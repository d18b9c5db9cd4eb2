"""Test the analysis and audit queries on small synthetic datasets with hand-computed results."""

from datetime import date, datetime

import pytest

from mailtally import catalog
from mailtally.models import reviews
from mailtally.schemas import DAILY_COUNTS
from tests.compare import assert_same_rows
from tests.samples import make_input_df, write_data_folder

QUERIES = catalog.all_queries()

# 1 September 2025 is a Monday.
SEP_1, SEP_2, SEP_9, OCT_1 = (
    date(2025, *day) for day in ((9, 1), (9, 2), (9, 9), (10, 1))
)
ANA = "ana@a.ex"
BOB = "bob@b.ex"
INFO = "info@a.ex"


def at(day, hour=0, minute=0):
    return datetime(day.year, day.month, day.day, hour, minute)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_email_rows(*emails):
    return [{"email": email} for email in emails]


CONTACTS = rows(
    "email created_at agency activation locator opens clicks",
    (ANA, at(SEP_1, 8), "X", "web", "L1", "2", "1"),
    (" ANA@a.ex", at(SEP_1, 8, 30), "X", "web", "L1", "n/a", "0.5"),
    (None, at(SEP_1, 9), "Y", "web", "L2", "7", "7"),
    (BOB, at(SEP_2, 9), "Y", "web", "L2", "0", None),
    ("", at(SEP_2, 10), "Y", "web", "L3", None, None),
    (ANA, at(OCT_1, 8, 30), "Y", "web", "L2", "1", "0"),
    (INFO, at(OCT_1, 9), "Y", "web", None, "-1", "0"),
    (BOB, None, "Y", "web", "L4", "0", "0"),
)
STORED_TABLES = {
    "stored_daily": rows(
        " ".join(["metric_date", *DAILY_COUNTS]),
        (SEP_9, 5, 4, 3, 1, 1, 2, 3),
        (OCT_1, 1, 2, 2, 1, 0, 2, 2),
    ),
    "stored_domains": rows(
        "metric_date domain cnt",
        (SEP_1, "a.ex", 2),
        (SEP_1, "c.ex", 3),
        (SEP_9, "c.ex", 3),
        (OCT_1, "a.ex", 5),
    ),
    "stored_history": rows(
        "email occurrences first_seen last_seen",
        (ANA, 1, SEP_1, SEP_1),
        (BOB, 1, SEP_2, SEP_1),
        (INFO, 1, None, SEP_1),
    ),
}

# Maps each query name to (input table overrides, expected rows).
EXAMPLES = {
    "address_cohorts": (
        {},
        [(SEP_1, 0, 2, 2, 100.0), (SEP_1, 1, 1, 2, 50.0), (OCT_1, 0, 1, 1, 100.0)],
    ),
    "agency_overlap": ({}, [("X", "Y", 1, 3, 1, 1 / 3)]),
    "agency_scorecard": (
        {},
        [
            ("X", SEP_1, 2, 2, 2, 1, 100.0, 50.0, None, 75.0),
            ("Y", SEP_1, 3, 2, 1, 1, 50.0, 100 / 3, None, 75.0),
            ("Y", OCT_1, 2, 2, 2, 2, 100.0, 100.0, 50.0, 100.0),
        ],
    ),
    "booking_reachability": ({}, [("X", 1, 1, 0, 0, 100.0), ("Y", 2, 1, 1, 1, 50.0)]),
    "new_and_returning_daily": (
        {},
        [(SEP_1, 1, 0, 1), (SEP_2, 1, 0, 2), (OCT_1, 1, 1, 3)],
    ),
    "quality_alerts": (
        {
            "contacts": CONTACTS
            + rows("created_at agency", *[(at(SEP_9), agency) for agency in "XXXYYY"])
        },
        [("X", SEP_9, 3, 3, 2, 0)],
    ),
    "quality_by_period": (
        {},
        [
            ("week", SEP_1, 5, 3, 2, 2),
            ("week", date(2025, 9, 29), 2, 2, 2, 2),
            ("month", SEP_1, 5, 3, 2, 2),
            ("month", OCT_1, 2, 2, 2, 2),
            ("year", date(2025, 1, 1), 7, 5, 3, 4),
        ],
    ),
    "quality_cube": (
        {},
        [
            (
                level + 4 * (agency is None),
                agency,
                None,
                None if level % 2 else "web",
                *counts,
            )
            for agency, *counts in (
                ("X", 2, 2, 2, 1),
                ("Y", 6, 5, 4, 3),
                (None, 8, 7, 6, 3),
            )
            for level in range(4)
        ],
    ),
    "repeat_gaps": ({}, [(ANA, 1, 0, 1, (1_800 + 30 * 86_400) / 2, 30 * 86_400.0)]),
    "repeated_emails_range": ({}, [(ANA, 2, 1, 1, 100.0)]),
    "rolling_unique_addresses": (
        {},
        [(SEP_1, 1, 1, 1), (SEP_2, 1, 2, 2), (OCT_1, 2, 2, 3)],
    ),
    "sendable_list": (
        {},
        [
            (ANA, 3, at(OCT_1, 8, 30), "Y", None, "web", "L2", False),
            (BOB, 2, at(SEP_2, 9), "Y", None, "web", "L2", False),
            (INFO, 1, at(OCT_1, 9), "Y", None, "web", None, True),
        ],
    ),
    "sendable_without_roles": (
        {},
        [(SEP_1, 2, 0, 2, 1), (SEP_2, 1, 0, 1, 1), (OCT_1, 2, 1, 1, 1)],
    ),
    "shared_addresses": (
        {
            "contacts": CONTACTS
            + rows("email locator", *[(ANA, f"M{n}") for n in range(9)])
        },
        [(ANA, 12, 11, 2, "X", 80.0)],
    ),
    "valid_share_shift": (
        {},
        [(OCT_1, "X", 0.0, -16.0), (OCT_1, "Y", 200 / 3, -32 / 3)],
    ),
    "dimension_spellings": (
        {"contacts": CONTACTS + rows("agency activation", ("x ", "wéb"))},
        [("agency", "x ", 1, "X"), ("activation", "wéb", 1, "web")],
    ),
    "arrival_lateness": (
        {
            "contact_feed": rows(
                "message_id received_at created_at",
                *[(1, at(SEP_9), at(SEP_2, 23))] * 2,
                (2, at(SEP_9), at(OCT_1)),
                (3, at(SEP_9), None),
            )
        },
        [(None, 3, 1, 1, 7, 7, SEP_2)],
    ),
    "backfill_ranges": ({}, [(SEP_1, SEP_2, 2, 5)]),
    "invalid_causes": (
        {
            "contacts": make_email_rows(
                ANA, "", None, "é@a.ex", "a", "b", "c", "a@@a.ex", "a b@a.ex", "a@a"
            )
        },
        [
            (None, "no_at", 3, 37.5),
            *[
                (None, cause, 1, 12.5)
                for cause in (
                    "null_value",
                    "non_ascii",
                    "many_at",
                    "bad_local",
                    "bad_domain",
                )
            ],
        ],
    ),
    "parse_text_dates": (
        {
            "referrals": rows(
                "referral_no referred_on",
                (1, "02/09/2025"),
                (2, " "),
                (3, "2025-02-30"),
            )
        },
        [
            (1, "02/09/2025", SEP_2, "ok"),
            (2, " ", None, "missing"),
            (3, "2025-02-30", None, "unreadable"),
        ],
    ),
    "source_overlap": (
        {
            "referrals": [{"mail": "BOB@b.ex"}],
            "detail_archive": make_email_rows(BOB, "cy@c.ex", "junk"),
        },
        [
            (True, False, False, 2, 4),
            (True, True, True, 1, 4),
            (False, False, True, 1, 1),
        ],
    ),
    "source_profile": (
        {},
        [
            ("email", 1, 1, 1, 5, 9, ANA, 2),
            ("agency", 0, 0, 0, 2, 1, "Y", 6),
            ("destination", 8, 0, 0, 0, None, None, 0),
            ("activation", 0, 0, 0, 1, 3, "web", 8),
            ("locator", 1, 0, 0, 4, 2, "L2", 3),
            ("opens", 1, 0, 0, 6, 3, "0", 2),
            ("clicks", 2, 0, 0, 4, 3, "0", 3),
        ],
    ),
    "store_consistency": (
        {},
        [
            ("email_split", 2, 1),
            ("valid_split", 2, 0),
            ("sendable", 2, 0),
            ("total", 2, 1),
            ("domain_sum", 3, 2),
            ("history_dates", 3, 2),
        ],
    ),
    "store_reconciliation": (
        {},
        [
            (SEP_1, "c.ex", 3, None, "stale"),
            (SEP_2, "b.ex", None, 1, "missing"),
            (OCT_1, "a.ex", 5, 2, "changed"),
        ],
    ),
    "salvage_addresses": (
        {
            "contacts": make_email_rows(
                ANA, f"Ana <{ANA}>; {BOB}", f"{BOB}/{BOB.upper()}", "cy at c.ex"
            )
        },
        [(ANA, 1, True), (BOB, 2, False)],
    ),
    "domain_typos": (
        {
            "contacts": make_email_rows(
                *[f"a@{letter * 5}.ex" for letter in "abcdefghij"] * 3
            )
            + make_email_rows("a@aaaab.ex", "b@aaaab.ex", "a@bbb.ex", "a@zzzzz.ex")
        },
        [("aaaab.ex", 2, 2, "aaaaa.ex", 1), ("bbb.ex", 1, 1, "bbbbb.ex", 2)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    table_overrides, expected = EXAMPLES[name]
    data_dir = write_data_folder(
        tmp_path, {"contacts": CONTACTS, **STORED_TABLES, **table_overrides}
    )
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


def test_model_evaluation_uses_latest_labeled_review(spark):
    address_reviews = rows(
        "review_id email reviewed_on guest_no is_noise",
        (1, "a", SEP_1, 9, True),
        (2, "a", SEP_2, 1, False),
        (3, "a", SEP_9, None, None),
        (4, "b", SEP_1, 1, True),
        (5, "c", SEP_1, 1, True),
        (6, "d", SEP_1, 2, False),
    )
    predictions = spark.createDataFrame(
        [
            ("a", "a", 1.0),
            ("b", "a", 0.95),
            ("c", "c", 0.0),
            ("d", "c", 0.05),
            ("e", "a", 0.5),
        ],
        "email string, guest_id string, made_up_score double",
    )
    address_reviews = make_input_df(spark, "address_reviews", address_reviews)
    assert_same_rows(
        reviews.evaluate_guest_matches(predictions, address_reviews),
        [(4, 3, 2, 1, 0.5, 1 / 3)],
    )
    expected_by_band = [(0.9, 2, 1, 0.5, 0.5), (0.0, 2, 1, 0.5, 1.0)]
    assert_same_rows(
        reviews.evaluate_noise_scores(predictions, address_reviews), expected_by_band
    )
