"""Test personal data (PII) detection and masking. Addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

from mailtally.llm import queries
from mailtally.llm.bootstrapping import BootstrapSettings
from mailtally.llm.personal_data import find_personal_data, mask_personal_data
from mailtally.llm.spans import CONTEXT_CHARS, matches
from tests.compare import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, prose


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def mask_texts(spark, texts, **options):
    return [
        row.text
        for row in collect_ordered(
            mask_personal_data(documents(spark, texts), **options)
        )
    ]


def test_strict_spans_match_reference_regexes(spark, sample, data_folder):
    rng = random.Random(0)
    fragments = [
        *"a_@.-+ (\né😀",
        "1.2.",
        "0255",
        "256",
        "7",
        "b@c.d",
        "4111 1111 1111 1111",
        "+49 30 1234",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1.2.3." + "0" * 30,
    ]
    texts += [row["text"] for row in sample("documents")]
    rows = collect_ordered(
        queries.personal_data(spark, data_folder(documents=documents(spark, texts)))
    )
    for text, row in zip(texts, rows, strict=True):
        spans = reference_spans(text or "")
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
    assert all(sum(row[column] for row in rows) > 20 for column in range(1, 5))


def test_masking_replaces_every_span_and_preserves_other_text(spark):
    clean_text = (
        prose(random.Random(1), 80) + " Version 2.0 of 1999, order 1234567, 300.1.2.3."
    )
    cases = {
        None: None,
        clean_text: clean_text,
        "\ufeff😀 ann@mail.example, é\ufeff 10.0.0.1\ufeff!": "\ufeff😀 [EMAIL], é\ufeff [IP]\ufeff!",
        "a@b.example": "[EMAIL]",
        "to root@10.0.0.1 now": "to [EMAIL] now",
        "+1 (202) 555-0100 4111111111111111 end": "[PHONE] [CARD] end",
        'password=0a1b2c3d4e and token = "ff00ff00ff"': 'password=[SECRET] and token = "[SECRET]"',
        "é x@y.example " * 20_000: "é [EMAIL] " * 20_000,
        "1 " * 100_000: "1 " * 100_000,
        "a" * 200_000 + "@ " + "7" * 200_000: "a" * 200_000 + "@ " + "7" * 200_000,
        "a@b" + ".c" * 100_000: "[EMAIL]",
    }
    assert mask_texts(spark, cases) == list(cases.values())


def test_context_windows_include_adjacent_matches(spark):
    rng = random.Random(2)
    fragments = [*"12 =é😀\n", "x" * 45]
    texts = [
        "1" * 100,
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)),
    ]
    docs = documents(spark, texts)
    rows = collect_ordered(
        docs.select("doc_id", matches(docs["text"], "1|2+x*").alias("found"))
    )
    for text, row in zip(texts, rows, strict=True):
        assert [(match.before, match.after) for match in row.found] == [
            (
                text[: match.start()][-CONTEXT_CHARS:],
                text[match.end() :][:CONTEXT_CHARS],
            )
            for match in re.finditer("1|2+x*", text)
        ]


def test_snake_case_names_match_as_keywords_and_learned_contexts(spark):
    # These credentials and numbers are synthetic test data.
    cases = {
        "api_key=0a1b2c3d4e": "api_key=[SECRET]",
        "client_secret: 1b2c3d4e5f": "client_secret: [SECRET]",
        "db_password=2c3d4e5f6a auth_token=3d4e5f6a7b": "db_password=[SECRET] auth_token=[SECRET]",
        '{"S3_ACCESS_KEY": "4e5f6a7b8c"}': '{"S3_ACCESS_KEY": "[SECRET]"}',
        "build_id=5f6a7b8c9d": "build_id=5f6a7b8c9d",
        **{f"phone_no: +1 202 555 01{n:02d}": "phone_no: [PHONE]" for n in range(9)},
        "phone_no: 555-0999": "phone_no: [PHONE]",
    }
    assert mask_texts(spark, cases) == list(cases.values())


def test_bootstrapping_iteratively_learns_unseen_formats_from_seeds(spark):
    seeds = [f"please ring +1 202 555 01{n:02d}" for n in range(40)]
    same_context = [f"please ring 555-02{n:02d}" for n in range(8)]
    new_context = [
        text.replace("please ring", "desk line") for text in same_context + seeds[:4]
    ]
    unrelated = [f"order number 77-000{n}" for n in range(20)]
    texts = ["desk line 555-0999", *seeds, *same_context, *new_context, *unrelated]
    result = mask_texts(spark, texts)
    assert set(result[: -len(unrelated)]) == {
        "please ring [PHONE]",
        "desk line [PHONE]",
    }
    assert result[-len(unrelated) :] == unrelated
    assert (
        mask_texts(spark, texts, settings=BootstrapSettings(max_iterations=1))[0]
        == texts[0]
    )


def test_known_entities_seed_new_entity_type_and_duplicates_add_no_confidence(spark):
    known_df = spark.createDataFrame(
        [(f"E-100{n}", "staff") for n in range(9)], "value string, kind string"
    )
    texts = [f"badge no E-100{n}" for n in range(10)]
    texts += ["see also 10.0.0.1"] * 50 + ["see also X-12345"]
    result = mask_texts(spark, texts, known=known_df)
    assert result[:10] == ["badge no [STAFF]"] * 10 and result[-1] == texts[-1]


def test_plans_have_no_python_udfs_or_cartesian_products(spark, monkeypatch):
    plans = []
    docs = documents(spark, ["write to ann@mail.example"])
    write_parquet = type(docs.write).parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(type(docs.write), "parquet", record_plan_and_write)
    plans += [
        get_physical_plan(operator(docs))
        for operator in (find_personal_data, mask_personal_data)
    ]
    assert len(plans) > 10 and not re.search(
        "EvalPython|InPandas|InArrow|Cartesian", "".join(plans)
    )
