"""Test column expressions against pure Python reference implementations. All emails are synthetic."""

import itertools
import random
import re
import sys
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from mailtally.functions import dates, emails, numbers, patterns
from mailtally.session import session_settings
from tests.samples import EDGE_CASE_EMAILS, EDGE_CASE_NUMBERS


def evaluate_expression(spark, expression, values, arrow_type=None):
    """Evaluate a column expression on each value and return the results in input order."""
    df = spark.createDataFrame(
        pa.table({"value": pa.array(values, arrow_type or pa.string())})
    )
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def generate_noisy_emails():
    rng = random.Random(1)
    fragments = [
        "a",
        "Zz",
        "@",
        "@",
        ".",
        ".ex",
        "-",
        "+",
        "'",
        "_",
        "%",
        "9",
        " ",
        "\n",
        "é",
        "\xa0",
    ]
    noise = ["".join(rng.choices(fragments, k=rng.randint(1, 3))) for _ in range(3_000)]
    base = "ab@cd.ex"
    return EDGE_CASE_EMAILS + [
        base[: (index := rng.randint(0, 8))] + n + base[index:] for n in noise
    ]


def test_whitespace_handling_matches_python(spark):
    characters = [chr(code_point) for code_point in range(0xD800)] + ["\ufeff"]
    assert set(emails.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )
    assert evaluate_expression(spark, emails.has_email, characters) == [
        not c.isspace() for c in characters
    ]
    assert evaluate_expression(spark, emails.strip, characters) == [
        c.strip() for c in characters
    ]


def test_lower_case_follows_unicode_rules(spark):
    texts = ["IÉ", "İb", "\u212aim", "\u0391\u03a3", "\u1e9e"]
    assert evaluate_expression(spark, emails.lower_case, texts) == [
        text.lower() for text in texts
    ]


def test_email_normalization_and_validation_match_python(spark):
    texts = generate_noisy_emails()
    expected = [
        (
            text.strip().lower()
            if text and re.fullmatch(emails.EMAIL_PATTERN, text.strip())
            else None
        )
        for text in texts
    ]
    assert 500 < sum(map(bool, expected)) < len(texts) - 500
    assert evaluate_expression(spark, emails.address, texts) == expected
    assert evaluate_expression(spark, emails.is_valid, texts) == list(
        map(bool, expected)
    )


def test_null_email_is_invalid_unless_treated_as_empty(spark):
    statuses = evaluate_expression(spark, emails.email_status, [None, " ", "a@b.ex"])
    assert statuses == ["invalid", "empty", "valid"]
    assert evaluate_expression(
        spark, lambda email: emails.has_email(email, True), [None]
    ) == [False]


def test_invalid_cause_returns_first_matching_rule(spark):
    expected_causes = {
        None: "null_value",
        "é@@": "non_ascii",
        "\xa0nobody\xa0": "no_at",
        "a\n@b\n@c.ex": "many_at",
        "a b@c": "bad_local",
        "@c.ex": "bad_local",
        "a@c": "bad_domain",
    }
    assert evaluate_expression(
        spark, emails.invalid_cause, list(expected_causes)
    ) == list(expected_causes.values())


def test_is_role_matches_entire_local_part(spark):
    addresses = [
        "info@a.ex",
        "noreply@a.ex",
        "info.desk@a.ex",
        "info+x@a.ex",
        "sales@a.ex",
    ]
    assert evaluate_expression(spark, emails.is_role, addresses) == [
        True,
        True,
        False,
        False,
        False,
    ]
    is_sales = evaluate_expression(
        spark, lambda address: emails.is_role(address, ["Sales"]), addresses
    )
    assert is_sales == [False, False, False, False, True]


def number_by_hand(text):
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return 0
    value = Decimal(text)
    if not -8 < value.adjusted() < 22:
        return 0
    value = value.quantize(Decimal("1e-6"), ROUND_HALF_UP, Context(prec=40))
    return value if value.copy_abs() < 10**22 else 0


def test_coerce_number_parses_strings_leniently(spark):
    short_inputs = ["".join(chars) for chars in itertools.product("05.e-+ ", repeat=4)]
    edge_cases = [
        "0.0000005",
        "-0.0000005",
        "0.00000049",
        "9" * 22,
        "9" * 22 + ".9999995",
        "1e22",
        "1e-99999999",
        "1e99999999",
        "0." + "3" * 60,
        "0" * 60 + "7",
        "\t1",
        "1\n",
        "\u0663",
        ":",
    ]
    texts = EDGE_CASE_NUMBERS + short_inputs + edge_cases + list("0123456789")
    assert evaluate_expression(spark, numbers.coerce_number, texts) == list(
        map(number_by_hand, texts)
    )


def test_coerce_number_accepts_numeric_columns(spark):
    values = [2.5, 1e10, float("nan"), float("inf"), None]
    assert evaluate_expression(spark, numbers.coerce_number, values, pa.float64()) == [
        2.5,
        10**10,
        0,
        0,
        0,
    ]


def test_percent_returns_zero_for_zero_denominator(spark):
    percents = evaluate_expression(
        spark, lambda total: numbers.percent(lit(1), total), [0, 8], pa.int64()
    )
    assert percents == [0, 12.5]


def test_dates_are_parsed_strictly(spark):
    expected_dates = {
        " 2024-02-29 ": date(2024, 2, 29),
        "2025-09-01T23:59:59": date(2025, 9, 1),
        "02/03/2025 10:00": date(2025, 3, 2),
        "0001-01-01": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
        "2025-02-29": None,
        "2025-02-00": None,
        "0000-01-01": None,
        "2025-9-1": None,
        "2025-09": None,
        "2025-09-01 24:00:00": None,
        "2025-09-01 10:00:60": None,
        "2025-09-01\n": None,
        "09/25/2025": None,
        None: None,
    }
    assert evaluate_expression(spark, dates.parse_day, list(expected_dates)) == list(
        expected_dates.values()
    )


def test_parse_day_supports_custom_date_formats(spark):
    date_formats = ["MM.dd.yyyy", "yyyyMMdd HH:mm:ss.SSS"]
    texts = ["09.25.2025", "09x25x2025", "20250925 01:02:03.456"]
    parsed = evaluate_expression(
        spark, lambda text: dates.parse_day(text, date_formats), texts
    )
    assert parsed == [date(2025, 9, 25), None, date(2025, 9, 25)]
    with pytest.raises(ValueError, match="must contain"):
        dates.parse_day(col("text"), ["MM/yyyy"])


def test_timestamp_ntz_micros_ignores_daylight_saving(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2025, 3, 9, 2, 30),
        datetime.max,
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        texts = list(map(str, timestamps))
        micros = evaluate_expression(
            spark,
            lambda text: dates.timestamp_ntz_micros(text.cast("timestamp_ntz")),
            texts,
        )
    assert micros == [
        (ts - datetime(1970, 1, 1)) // datetime.resolution for ts in timestamps
    ]


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        (dates.DateRange(end=date(2025, 9, 30)), [True, True, False, None]),
        (dates.DateRange(end=datetime(2025, 9, 30)), [True, False, False, None]),
        (dates.DateRange(start=datetime(2025, 9, 30, 18)), [False, True, True, None]),
        (dates.DateRange(date.min, date.max), [True, True, True, None]),
        (dates.ALL_DAYS, [True, True, True, True]),
    ],
)
def test_date_bounds_cover_full_day_and_datetime_bounds_are_exact(
    spark, days, expected
):
    timestamps = [
        "2025-09-30 00:00:00",
        "2025-09-30 18:00:00",
        "2025-10-01 00:00:00",
        None,
    ]
    assert (
        evaluate_expression(
            spark, lambda text: days.covers(text.cast("timestamp_ntz")), timestamps
        )
        == expected
    )


def test_patterns_ignore_case_but_not_accents(spark):
    destinations = ["CANCÚN (Sur)", "Cancun", None]

    def evaluate_pattern(pattern, literal=False):
        return evaluate_expression(
            spark,
            lambda t: patterns.contains_pattern(t, pattern, literal),
            destinations,
        )

    assert evaluate_pattern("cancún") == [True, False, None]
    assert evaluate_pattern("ún (sur)") == [False, False, None]
    assert evaluate_pattern("ún (sur", literal=True) == [True, False, None]


def test_is_malformed_uses_java_regex_syntax(spark):
    expected = {
        None: False,
        "": False,
        r"\p{L}++": False,
        "(a": True,
        "*": True,
        "(?P<n>a)": True,
    }
    assert evaluate_expression(spark, patterns.is_malformed, list(expected)) == list(
        expected.values()
    )
