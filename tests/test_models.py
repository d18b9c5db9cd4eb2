"""Test the models' holdout accuracy on synthetic guest data with known ground truth."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from statistics import fmean

import pandas as pd
import pytest

from mailtally.models import forecast, guests, noise, predictions, segments
from mailtally.sources.tables import empty_store
from tests.compare import assert_same_rows
from tests.samples import EDGE_CASE_EMAILS, make_input_df

CUTOFF_DATE = date(2025, 9, 1)
YEAR_START = datetime(2024, 11, 1)
STAGE_EFFECTS = {"booking": -0.3, "check_in": 0.6, "concierge": -1.0, None: 0.0}
EDGE_CASE_ROWS = [
    {},
    *(
        {"email": email, "created_at": datetime(2052, 6, 15)}
        for email in EDGE_CASE_EMAILS
    ),
]


def random_timestamp(rng):
    return YEAR_START + timedelta(days=rng.random() * 365)


def sample_bernoulli(rng, log_odds):
    return rng.random() < 1 / (1 + math.exp(-log_odds))


def word(rng, syllables):
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(syllables)
    )


def compute_roc_auc(labels, scores):
    ranks = pd.Series(scores).rank()
    positive_count = sum(labels)
    u_statistic = ranks[labels].sum() - positive_count * (positive_count + 1) / 2
    return u_statistic / (positive_count * (len(labels) - positive_count))


def test_capture_risk_model_outperforms_agency_mean_baseline(spark, store):
    rng = random.Random(0)
    agency_effects = {
        agency: rng.gauss(-1.5, 0.8) for agency in [None, *map(str, range(30))]
    }
    rows = []
    for _ in range(15_000):
        agency, stage = rng.choice(list(agency_effects)), rng.choice(
            list(STAGE_EFFECTS)
        )
        email = (
            ""
            if sample_bernoulli(rng, agency_effects[agency] + STAGE_EFFECTS[stage])
            else "a@a.ex"
        )
        rows.append(
            dict(
                agency=agency,
                activation=stage,
                email=email,
                created_at=random_timestamp(rng),
            )
        )
    train_labels = defaultdict(list)
    for row in rows:
        if row["created_at"].date() < CUTOFF_DATE:
            train_labels[row["agency"]].append(not row["email"])
    unseen_agency_row = {"agency": "unseen", "created_at": datetime(2025, 9, 1)}

    contacts_df = make_input_df(
        spark, "contacts", [*rows, *EDGE_CASE_ROWS, unseen_agency_row]
    )
    scored_groups = predictions.predict_bad_capture(
        contacts_df, CUTOFF_DATE, store
    ).collect()
    assert all(0 < group.risk < 1 for group in scored_groups)

    def sum_squared_errors(predict_risk):
        return sum(
            group.bad_rows * (1 - 2 * predict_risk(group))
            + group.scored_rows * predict_risk(group) ** 2
            for group in scored_groups
            if group.agency != "unseen"
        )

    assert sum_squared_errors(lambda g: g.risk) < sum_squared_errors(
        lambda g: fmean(train_labels[g.agency])
    )


def test_open_model_outperforms_stage_baseline_without_label_leakage(spark, store):
    rng = random.Random(0)
    domain_effects = {f"d{n}.ex": rng.gauss(0, 0.8) for n in range(15)}
    recipients = [
        (f"p{n}", rng.choice(list(domain_effects)), rng.gauss(0, 1))
        for n in range(4_000)
    ]
    rows = list(EDGE_CASE_ROWS)
    for name, domain, recipient_effect in rng.choices(recipients, k=15_000):
        stage = rng.choice(list(STAGE_EFFECTS))
        opens = (
            "1"
            if sample_bernoulli(
                rng, STAGE_EFFECTS[stage] + domain_effects[domain] + recipient_effect
            )
            else "n/a"
        )
        email = f"{name}@{domain}"
        rows.append(
            dict(
                email=email,
                activation=stage,
                opens=opens,
                created_at=random_timestamp(rng),
            )
        )
    holdout_rows = [
        row for row in rows if row and row["created_at"].date() >= CUTOFF_DATE
    ]
    max_stage_effects = defaultdict(lambda: -math.inf)
    for row in holdout_rows:
        effect = STAGE_EFFECTS[row.get("activation")]
        max_stage_effects[row["email"]] = max(max_stage_effects[row["email"]], effect)

    scored_df = predictions.predict_opens(
        make_input_df(spark, "contacts", rows), CUTOFF_DATE, store
    )
    addresses, labels, probabilities = map(list, zip(*scored_df.collect()))
    baseline_auc = compute_roc_auc(
        labels, [max_stage_effects[address] for address in addresses]
    )
    assert compute_roc_auc(labels, probabilities) > baseline_auc + 0.05

    for row in holdout_rows:
        row["opens"] = None
    masked_df = predictions.predict_opens(
        make_input_df(spark, "contacts", rows), CUTOFF_DATE, empty_store(spark)
    )
    assert_same_rows(masked_df.drop("opened"), scored_df.drop("opened"))


def test_forecast_outperforms_recent_mean_despite_bulk_import(spark):
    rng = random.Random(0)
    start = date(2025, 10, 1)
    agencies = [None, *map(str, range(9))]
    timestamps = [random_timestamp(rng) for _ in range(40_000)]
    timestamps = [ts for ts in timestamps if ts.weekday() > 4 or rng.random() < 0.6]
    rows = [(rng.choices(agencies, weights=range(1, 11))[0], ts) for ts in timestamps]
    rows += [("0", datetime(2025, 7, 20))] * 15_000 + [
        ("dormant", datetime(1970, 1, 1))
    ]
    recent_counts = Counter(
        agency for agency, ts in rows if 0 < (start - ts.date()).days <= 56
    )

    def run_forecast(events):
        contacts = [dict(email="a@a.ex", agency=a, created_at=ts) for a, ts in events]
        return forecast.forecast_valid_emails(
            make_input_df(spark, "contacts", contacts + EDGE_CASE_ROWS), start
        )

    forecast_df = run_forecast([*rows, ("newcomer", datetime(2025, 10, 1))])
    forecast_rows = forecast_df.collect()
    assert Counter(row.agency for row in forecast_rows) == dict.fromkeys(
        [*agencies, "dormant"], 28
    )
    squared_error = sum((row.forecast - row.actual) ** 2 for row in forecast_rows)
    assert squared_error < 0.8 * sum(
        (recent_counts[row.agency] / 56 - row.actual) ** 2 for row in forecast_rows
    )

    train_only_forecast_df = run_forecast(row for row in rows if row[1].date() < start)
    assert_same_rows(train_only_forecast_df.drop("actual"), forecast_df.drop("actual"))


@pytest.mark.parametrize(
    "rows_by_age",
    [
        lambda age: 40 if age <= 120 else 1,
        lambda age: 30 * (age <= 60),
        lambda age: 30 * (age <= 20),
        lambda age: 30 * (age > 20),
        lambda age: 15_000 if age == 30 else 1,
        lambda age: 15_000 if age == 2 else 0,
    ],
    ids=["grown", "new", "very new", "stopped", "bulk import", "nothing but an import"],
)
def test_forecast_handles_agency_level_shifts_and_spikes(spark, rows_by_age):
    rng = random.Random(1)
    start = date(2025, 10, 1)
    ages = range(-27, 330)
    daily_counts = [("changing", age, rows_by_age(age)) for age in ages]
    daily_counts += [
        (str(n), age, rng.randrange(5 if age % 7 else 8))
        for n in range(20)
        for age in ages
    ]
    contacts_df = spark.createDataFrame(
        daily_counts, "agency string, age int, n int"
    ).selectExpr(
        "agency",
        f"date_sub('{start}', age) AS created_at",
        "explode(array_repeat('a@a.ex', n)) email",
    )
    recent_counts = Counter()
    for agency, age, row_count in daily_counts:
        recent_counts[agency] += row_count * (0 < age <= 56)
    forecast_rows = forecast.forecast_valid_emails(contacts_df, start).collect()
    squared_error = sum((row.forecast - row.actual) ** 2 for row in forecast_rows)
    assert squared_error <= 1.05 * sum(
        (recent_counts[row.agency] / 56 - row.actual) ** 2 for row in forecast_rows
    )


def make_agency_quality_rows(quality_counts):
    """Build 20 rows per agency with the given counts of empty, invalid and duplicate emails."""
    return [
        {"agency": agency, "email": email}
        for agency, (
            empty_count,
            invalid_count,
            duplicate_count,
        ) in quality_counts.items()
        for email in [""] * empty_count
        + [None] * invalid_count
        + [
            f"g{max(n, duplicate_count)}@a.ex"
            for n in range(20 - empty_count - invalid_count)
        ]
    ]


def test_agencies_are_assigned_to_nearest_centroid(spark):
    rng = random.Random(0)
    quality_counts = {
        agency: rng.choices(range(6), k=3) for agency in [None, *map(str, range(80))]
    }
    contacts_df = make_input_df(
        spark, "contacts", make_agency_quality_rows(quality_counts)
    )
    segments_df = segments.cluster_agencies(contacts_df)

    points_by_segment = defaultdict(list)
    for agency, *point, segment in segments_df.collect():
        assert point == pytest.approx([count / 20 for count in quality_counts[agency]])
        points_by_segment[segment].append(point)
    centroids = {
        segment: list(map(fmean, zip(*points)))
        for segment, points in points_by_segment.items()
    }
    assert sorted(centroids) == [0, 1, 2, 3]
    for segment, points in points_by_segment.items():
        for point in points:
            min_distance = min(
                math.dist(point, centroid) for centroid in centroids.values()
            )
            assert math.dist(point, centroids[segment]) == pytest.approx(min_distance)
    assert_same_rows(segments.cluster_agencies(contacts_df.repartition(3)), segments_df)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, distinct):
    quality_counts = {str(n): (min(n, distinct - 1), 0, 0) for n in range(60)}
    segments_df = segments.cluster_agencies(
        make_input_df(spark, "contacts", make_agency_quality_rows(quality_counts))
    )
    assignments = segments_df.select("empty_share", "segment").distinct().collect()
    assert len(assignments) == distinct
    assert {row.segment for row in assignments} == set(range(min(distinct, 4)))


def test_noise_model_flags_gibberish_but_not_names_or_typos(spark):
    rng = random.Random(0)
    first_names, last_names = (
        [word(rng, syllables) for _ in range(300)] for syllables in (2, 3)
    )
    real_names = {
        f"{rng.choice(first_names)}.{rng.choice(last_names)}{rng.choice(['', '84'])}"
        for _ in range(4_000)
    }
    typos = {name[:6] + "x" + name[7:] for name in sorted(real_names)[::40]}
    keyboard_mashes = {
        "".join(rng.choices(keys, k=9))
        for keys in ["asdf", "qwer", "hjkl", "zxcv"] * 15
    }
    random_strings = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(60)
    }
    rows = [
        {"email": f"{name}@a.ex"}
        for name in [*real_names, *typos, *keyboard_mashes, *random_strings, "12345"]
    ]

    scores = noise.score_addresses(
        make_input_df(spark, "contacts", rows + EDGE_CASE_ROWS)
    ).collect()
    assert all(0 <= row.made_up_score <= 1 for row in scores)
    flagged_local_parts = {
        row.email.partition("@")[0] for row in scores if row.is_suspect
    }
    assert len(flagged_local_parts & keyboard_mashes) > 0.95 * len(keyboard_mashes)
    assert len(flagged_local_parts & random_strings) > 0.8 * len(random_strings)
    assert len(flagged_local_parts & real_names) < 0.002 * len(real_names)
    assert len(flagged_local_parts & typos) < 0.05 * len(typos)
    assert "12345" not in flagged_local_parts


def test_guest_matching_is_accurate_despite_shared_names_and_bookings(spark, store):
    rng = random.Random(0)
    domains = [f"{word(rng, 4)}.ex" for _ in range(40)]
    common_names = [word(rng, 3) for _ in range(120)]
    rows, true_guest_ids = list(EDGE_CASE_ROWS), {}
    for guest_id in range(2_500):
        name = (
            rng.choice(common_names)
            if guest_id < 400
            else f"{word(rng, 3)}.{word(rng, 3)}"
        )
        home_domain, work_domain = rng.sample(domains, 2)
        typos = [f"{name[1:]}@{home_domain}", f"{name}@x{home_domain}"]
        variants = [f"{name}@{work_domain}", f"{name}+trip@{home_domain}", *typos]
        booking_id = f"B{guest_id // 2}"
        created_at = random_timestamp(rng)
        rows.append(
            dict(email="desk@default.ex", locator=booking_id, created_at=created_at)
        )
        for email in [
            f"{name}@{home_domain}",
            *rng.sample(variants, rng.choice([0, 0, 1, 2])),
        ]:
            true_guest_ids.setdefault(email, guest_id)
            locator = booking_id if rng.random() < 0.8 else "WALKIN"
            rows.append(dict(email=email, locator=locator, created_at=created_at))
            created_at += timedelta(days=rng.randrange(20))
    rows += [
        dict(email=f"{number}@numbers.ex", locator="N1") for number in (10203040, 98765)
    ]

    matches_df = guests.match_guests(make_input_df(spark, "contacts", rows), store)
    matches = {row.email: row for row in matches_df.collect()}
    assert matches["desk@default.ex"][1:] == ("desk@default.ex", 1, True)
    assert matches["98765@numbers.ex"].guest_addresses == 1

    def build_pairs(get_guest_id):
        groups = defaultdict(list)
        for email in sorted(true_guest_ids):
            groups[get_guest_id(email)].append(email)
        return {pair for group in groups.values() for pair in combinations(group, 2)}

    true_pairs = build_pairs(true_guest_ids.get)
    predicted_pairs = build_pairs(lambda email: matches[email].guest_id)
    assert len(true_pairs & predicted_pairs) > 0.93 * len(true_pairs)
    assert len(true_pairs & predicted_pairs) > 0.93 * len(predicted_pairs)
