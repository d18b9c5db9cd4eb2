"""Small test datasets. All names, addresses and malformed strings are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from mailtally.schemas import DAILY, DAILY_COUNTS
from mailtally.sources.tables import INPUT_SCHEMAS

Tables = Mapping[str, list[dict]]

# Thirteen contacts with hand-calculated metrics. The last one has an unparseable date.
EXAMPLE_ROWS = [
    (
        1,
        "ana@a.example",
        "2025-09-01 08:00:00",
        "AG_1",
        "Cancún",
        "pre_stay",
        "L1",
        "1",
        "0",
    ),
    (
        2,
        " ANA@A.example ",
        "2025-09-01 09:00:00",
        "AG_1",
        "Cancún",
        "pre_stay",
        "L1",
        "2",
        "1",
    ),
    (
        3,
        "Ana@a.example",
        "2025-09-01 10:00:00",
        "AG_1",
        "Cancún",
        "pre_stay",
        "L1",
        "n/a",
        None,
    ),
    (
        4,
        "bob@b.example",
        "2025-09-01 11:00:00",
        "AG_2",
        "CANCÚN",
        "check_in",
        "L2",
        "1.5",
        "1",
    ),
    (5, "", "2025-09-01 12:00:00", "AG_2", "Cancun", "check_in", "L3", "1", "0"),
    (6, None, "2025-09-01 13:00:00", "AG_2", "Cancun", "check_in", "L4", None, None),
    (
        7,
        "bad@host",
        "2025-09-01 14:00:00",
        "AG_2",
        "Cancun",
        "check_in",
        "L5",
        "0",
        "0",
    ),
    (
        8,
        "ana@a.example",
        "2025-09-30 00:00:00",
        None,
        "Cancún",
        "pre_stay",
        "L6",
        "1",
        "1",
    ),
    (
        9,
        "bob+x@b.example",
        "2025-09-30 18:00:00",
        "AG_1",
        "Punta Cana",
        "pre_stay",
        "L7",
        "3",
        "2",
    ),
    (
        10,
        "   ",
        "2025-10-01 07:00:00",
        "AG_1",
        "Punta Cana",
        "check_in",
        "L8",
        "0",
        "0",
    ),
    (
        11,
        "josé@a.example",
        "2025-10-01 08:00:00",
        "AG_1",
        "Punta Cana",
        "check_in",
        "L9",
        "0",
        "0",
    ),
    (
        12,
        "cy@c.example",
        "2025-10-01 09:00:00",
        "AG_2",
        "Punta Cana",
        "check_in",
        "L10",
        "1",
        "0",
    ),
    (13, "ana@a.example", "not a date", "AG_1", "Cancún", "pre_stay", "L11", "9", "9"),
]

EXAMPLE_DAILY_METRICS = [
    (date(2025, 9, 1), 7, 6, 4, 2, 2, 2, 4, 5.5, 2.0),
    (date(2025, 9, 30), 2, 2, 2, 0, 0, 2, 2, 4.0, 3.0),
    (date(2025, 10, 1), 3, 2, 1, 1, 0, 1, 1, 1.0, 0.0),
]

EDGE_CASE_EMAILS = [
    None,
    "",
    " \t",
    "\u3000\x1f\x85",
    "\u200b",
    "None",
    "a@b@c.example",
    "a@b.c",
    "a b@c.example",
    "@c.example",
    "\u212aim@c.example",
    "\ufeffab@c.example",
    "İb@c.example",
    "ab@aa.ex\n",
    "\xa0AB@AA.EX\u2003",
    "o'neil+tag@aa.ex",
    "a..b@aa.ex",
    "info@aa.ex",
    "NoReply@ab.ex",
    "info.desk@aa.ex",
    "ab@aa.ex; AB@aa.ex, new@zz.ex",
    '"Ab Ba" <ba@aa.ex>',
    "mailto:other@zz.ex\u2028(old@zz.ex)",
    "x" * 400 + "@aa.ex",
    "x" * 399 + "@aa.ex",
    "ab@" + "d" * 300 + ".ex",
    "note " * 8_000 + "last@zz.ex",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 3 ",
    "+2",
    "-1",
    "1.5",
    ".25",
    "5.",
    "1e1",
    "1,5",
    "NaN",
    "inf",
    "1d",
]
EDGE_CASE_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(1970, 1, 1),
    datetime(2052, 6, 15),
    datetime(2025, 8, 31, 23, 59, 59, 999_999),
    datetime(2025, 9, 30, 23, 59, 59, 999_999),
    datetime(2025, 10, 1),
    datetime(2025, 3, 9, 1, 45),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 15),
]
EDGE_CASE_DATE_TEXTS = [
    None,
    "",
    "  ",
    "\t",
    "pending",
    "2025-07",
    "2025-9-1",
    "2025-02-30",
    "29/02/2024",
    "29/02/2025",
    "09/25/2025",
    "0000-01-01",
    " 2025-09-01 ",
    "2025-09-01\n",
    "2025-09-01T23:59:59",
    "2025-09-01 24:00:00",
    "2025-09-01 10:00",
    "01/09/2025 10:00",
    "01/09/2025 10:00:00",
]
EDGE_CASE_STORED_TEXTS = [
    "",
    " ",
    "ab@aa.ex ",
    "AB@AA.EX",
    'say "hi", twice',
    "line\nbreak",
    "line\r\nbreak",
    "lone\rreturn",
    "back\\slash\\",
    "\\N",
    "#hash",
    '""',
    "\uff5e",
    "\U0001f4e7" * 200,
    "y" * 321,
]
_AGENCIES = [
    None,
    "",
    "WEB_A",
    "WEB_A",
    "web_a",
    "WEB_A ",
    "TOUR_B",
    "C",
    "\uff5e",
    "\U0001f3dd",
]
_DESTINATIONS = [
    None,
    "",
    "Bahía Sol",
    "BAHÍA SOL",
    "Bahia",
    "Bahi\u0301a",
    "Playa Ondurí (Norte)",
]
_ACTIVATIONS = [None, "", "booking", "BOOKING", "check_in", "concierge"]


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Missing columns default to null."""
    return spark.createDataFrame(_arrow_table(table, rows), INPUT_SCHEMAS[table])


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows as one Parquet file with the schema of an input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(table, rows), path)


def write_data_folder(folder: Path, tables: Tables) -> str:
    """Write every input table to a data folder. Omitted tables are written empty."""
    for table in INPUT_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_example_source(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from ``EXAMPLE_ROWS``, leaving the dates as unparsed strings."""
    rows = [dict(zip(INPUT_SCHEMAS["contacts"].names, row)) for row in EXAMPLE_ROWS]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def make_edge_case_tables(seed: int = 0) -> Tables:
    """Generate all input tables with nulls, exact and near duplicates, ties and edge-case text."""
    rng = random.Random(seed)
    contacts = [
        {"row_id": rng.choice([None, n, n, n]), **_random_contact(rng)}
        for n in range(900)
    ]
    messages = [
        {
            "message_id": n,
            "received_at": _random_arrival_time(rng),
            **_random_contact(rng, bookings=6),
        }
        for n in range(500)
    ]
    return {
        "contacts": _with_duplicates(rng, contacts),
        "contact_feed": _with_duplicates(rng, messages),
        "referrals": _with_duplicates(
            rng, [_random_referral(rng, n) for n in range(200)]
        ),
        "detail_archive": _with_duplicates(
            rng, [_random_archive_row(rng) for _ in range(900)]
        ),
        "stored_daily": [
            _random_daily_row(rng, day) for day in _random_stored_days(rng)
        ],
        "stored_domains": [
            {"metric_date": day, "domain": domain, "cnt": rng.randrange(4)}
            for day in _random_stored_days(rng)
            for domain in sorted(
                {_random_domain(rng) for _ in range(6)}
                | {rng.choice(EDGE_CASE_STORED_TEXTS)}
            )
        ],
        "stored_history": [
            _random_history_row(rng, email)
            for email in sorted({_random_address(rng) for _ in range(200)})
            + EDGE_CASE_STORED_TEXTS
        ],
        "report_requests": [
            {"request_id": n - 2, **row} for n, row in enumerate(_REQUESTS)
        ],
    }


_REQUESTS = [
    {},
    {"agency_pattern": "", "locator_pattern": "", "start_date": date(2023, 1, 1)},
    {"end_date": date(2023, 12, 15)},
    {"start_date": date(2024, 5, 1), "end_date": date(2024, 4, 1)},
    {"destination_pattern": "BAHÍA"},
    {"destination_pattern": r"ondurí \(norte\)", "activation_pattern": "^(book|check)"},
    {"destination_pattern": "(norte"},
    {"locator_pattern": "[a-"},
    {"agency_pattern": " "},
    {"agency_pattern": "none"},
    {"agency_pattern": "' OR 1=1 --"},
    {"agency_pattern": "^$"},
    {"locator_pattern": "walkin|1$"},
]


def _arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table]))


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
    return rng.sample(all_rows, len(all_rows))


def _random_domain(rng: random.Random) -> str:
    return "".join(rng.choices("aaabc", k=rng.randint(1, 4))) + ".ex"


def _random_address(rng: random.Random) -> str:
    """Generate an address from a small alphabet, so that many are identical or one edit apart."""
    return "".join(rng.choices("ab", k=rng.randint(1, 3))) + "@" + _random_domain(rng)


def _random_email(rng: random.Random) -> str | None:
    candidates = [
        _random_address(rng),
        _random_address(rng).upper(),
        "desk@default.ex",
        rng.choice(EDGE_CASE_EMAILS),
    ]
    return rng.choices(candidates, weights=[10, 1, 3, 5])[0]


def _random_creation_time(rng: random.Random) -> datetime | None:
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_TIMES)
    start = rng.choice(
        [datetime(2024, 12, 20), datetime(2025, 8, 25), datetime(2025, 9, 12)]
    )
    return start + timedelta(
        days=rng.randrange(24),
        hours=rng.randrange(3),
        microseconds=rng.choice([0, 0, 1]),
    )


def _random_arrival_time(rng: random.Random) -> datetime:
    """Pick a time in 15-minute steps, so gaps often hit a threshold or miss it by a microsecond."""
    offset = timedelta(
        minutes=15 * rng.randrange(10), microseconds=rng.choice([0, 0, 1])
    )
    return datetime(2025, 11, rng.randint(1, 6), 23) + offset


def _random_contact(rng: random.Random, bookings: int = 400) -> dict:
    return {
        "email": _random_email(rng),
        "created_at": _random_creation_time(rng),
        "agency": rng.choice(_AGENCIES),
        "destination": rng.choice(_DESTINATIONS),
        "activation": rng.choice(_ACTIVATIONS),
        "locator": rng.choice(
            [None, "", "WALKIN", *[f"L{rng.randrange(bookings)}"] * 4]
        ),
        "opens": rng.choice([*EDGE_CASE_NUMBERS, *"000012"]),
        "clicks": rng.choice([*EDGE_CASE_NUMBERS, *"000001"]),
    }


def _random_referral(rng: random.Random, referral_no: int) -> dict:
    contact = _random_contact(rng)
    return {
        "referral_no": referral_no,
        "mail": contact["email"],
        "referred_on": rng.choice(
            [rng.choice(EDGE_CASE_DATE_TEXTS), f"0{rng.randint(1, 9)}/09/2025"]
        ),
        "referrer": contact["agency"],
        "resort": contact["destination"],
        "stage": contact["activation"],
        "booking_code": contact["locator"],
    }


def _random_archive_row(rng: random.Random) -> dict:
    boundary_dates = [
        None,
        date(2023, 12, 14),
        date(2023, 12, 15),
        date(2024, 9, 30),
        date(2024, 10, 1),
    ]
    day = date(2023, 1, 1) + timedelta(days=rng.randrange(731))
    return {
        **_random_contact(rng),
        "created_at": rng.choice([day, day, rng.choice(boundary_dates)]),
    }


def _random_stored_days(rng: random.Random) -> list[date]:
    return [
        date(2025, 7, 20) + timedelta(days=n) for n in range(57) if rng.random() < 0.8
    ]


def _random_daily_row(rng: random.Random, day: date) -> dict:
    return {
        "metric_date": day,
        **{name: rng.randrange(3) for name in DAILY_COUNTS},
        **{name: rng.choice([None, 0, 4]) for name in ("total_opens", "total_clicks")},
        **{name: rng.choice([None, datetime(2025, 9, 15)]) for name in DAILY.stamps},
    }


def _random_history_row(rng: random.Random, email: str) -> dict:
    days = [None, date(2023, 5, 1), date(2025, 9, 10), date(2026, 1, 1)]
    return {
        "email": email,
        "occurrences": rng.choice([1, 1, 1, 2, 7]),
        "first_seen": rng.choice(days),
        "last_seen": rng.choice(days),
        "updated_at": rng.choice([None, datetime(2025, 9, 15, 4)]),
    }
