"""Test URL rules, word segmentation and naive Bayes classification. All hosts are synthetic."""

import math
import random
import re
from itertools import product
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col, format_string, lit, shiftright, translate, when

from mailtally.llm import queries, url_filter
from tests.llm.corpus import collect_ordered, pages

URL_RULE_CASES = [
    (
        "HTTP://A.Example.NET/en/1?x=/",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://net/#a", "net", "/", "net/", "block"),
    ("http://a.net?b/c", "a.net", "", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://example.com/de/x", "example.com", "/de/x", "example.com/de/", "block"),
    ("http://casino.org/fr/", "casino.org", "/fr/", "org/fr/", "allow"),
    ("x://É.com/a\nb://c.net/", "É.com", "/a\nb://c.net/", None, "allow"),
    ("file:///a", "", "/a", None, "allow"),
    ("a.net/en/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def url_pages(spark, urls):
    return pages(spark, [(url, None) for url in urls])


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, data_folder):
    folder = data_folder(pages=url_pages(spark, [case[0] for case in URL_RULE_CASES]))
    rows = collect_ordered(queries.url_verdicts(spark, folder))
    assert [row[1:5] for row in rows] == [case[1:] for case in URL_RULE_CASES]


@pytest.mark.parametrize("name", ["abcabcab", "zabcz", "bcbczzzab", "z", "cabcc"])
def test_segmentation_finds_minimum_cost_split(name):
    costs = {"a": 4.0, "ab": 2.5, "bc": 2.0, "abc": 6.5, "cab": 3.0}

    def compute_cost(words):
        oov_costs = [
            url_filter._UNKNOWN_COST + url_filter._CHARACTER_COST * len(w)
            for w in words
        ]
        return sum(
            min(costs.get(word, math.inf), oov_cost)
            for word, oov_cost in zip(words, oov_costs)
        )

    splits = [
        "".join(
            letter + separator for letter, separator in zip(name, separators)
        ).split()
        for separators in product(["", " "], repeat=len(name))
    ]
    actual = url_filter.Segmenter(costs).split(name)
    assert "".join(actual) == name
    assert compute_cost(actual) == pytest.approx(min(map(compute_cost, splits)))


@pytest.mark.parametrize("trained", [True, False])
def test_unseen_compound_hosts_are_segmented_and_classified(spark, sample_dir, trained):
    train_df = spark.read.parquet(f"{sample_dir}/pages.parquet").filter(lit(trained))
    blocked = ["freecasinobonus", "buycheappills", "bestpokeronline", "qwxporn"]
    allowed = [
        "essexlibrary",
        "roadsnews",
        "alphabets",
        "winterfarmers",
        "thads",
        "q" * 5_000,
    ]
    test_df = url_pages(
        spark, [f"https://www.{name}.com/en/1" for name in blocked + allowed]
    )
    rows = collect_ordered(
        url_filter.classify_urls(test_df, url_filter.fit_url_model(train_df))
    )
    assert rows[0].host_words == "www free casino bonus com"
    assert [row.verdict for row in rows] == ["block"] * len(blocked) + ["allow"] * len(
        allowed
    )


def test_new_words_are_learned_from_labelled_urls(spark):
    urls = [
        f"http://{word}-{n}.com/" for word in ("zorbix", "melnut") for n in range(40)
    ]
    label = when(col("url").contains("zorbix"), "block").otherwise("allow")
    model = url_filter.fit_url_model(
        url_pages(spark, urls).withColumn("label", label), "label"
    )
    test_df = url_pages(spark, ["http://myzorbixshop.com/", "http://mymelnutshop.com/"])
    rows = collect_ordered(url_filter.classify_urls(test_df, model))
    assert [row.verdict for row in rows] == ["block", "allow"]


def test_host_segmentation_uses_rarest_word_in_large_vocabulary(spark):
    def build_urls(ids_df, word):
        return ids_df.select(
            format_string("http://site%d.com/%s-1", col("id") % 2, word).alias("url")
        )

    id_as_word = translate(
        format_string("%06d", shiftright("id", 1)), "0123456789", "cdfghjklmn"
    )
    train_df = build_urls(spark.range(220_000), id_as_word).union(
        build_urls(spark.range(2), lit("zorbix"))
    )
    test_df = url_pages(spark, ["http://zorbixbets.com/"])
    (row,) = url_filter.classify_urls(
        test_df, url_filter.fit_url_model(train_df)
    ).collect()
    assert (row.host_words, row.verdict) == ("zorbix bets com", "block")


def test_joined_costs_match_full_vocabulary_segmentation_and_scores(spark):
    rng = random.Random(0)
    fragments = [
        *"-_./7qÉ𐐨",
        "%C3%A9",
        "%2F",
        "my",
        "bets",
        "alpha",
        "zorbix",
        "日本語",
        "w" * 24,
    ]
    urls = [
        "http://" + "".join(rng.choices(fragments, k=rng.randrange(12)))
        for _ in range(1_000)
    ]
    train_df = url_pages(spark, urls)
    model = url_filter.fit_url_model(train_df)
    split = url_filter.Segmenter(dict(model.vocabulary.collect())).split
    rows = url_filter.classify_urls(train_df, model).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path = (
            [
                word
                for run in re.findall(r"[^\W\d_]+", unquote(part).lower())
                for word in split(run)
            ]
            for part in (row.host, row.path)
        )
        log_odds = model.prior + float(
            model.evidence[url_filter._hash_tokens(host, path)].sum()
        )
        assert row.host_words == " ".join(host)
        assert row.block_score == pytest.approx(
            bool(host + path) / (1 + math.exp(-log_odds)), abs=1e-6
        )
