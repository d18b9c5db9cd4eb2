"""Test the weakly supervised quality classifier and the line-level quality rules."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from mailtally.llm import quality_classifier as classifier
from mailtally.llm import quality_rules as rules
from mailtally.llm import queries
from mailtally.llm.sampling import SampleLimit, training_sample
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, junk, prose


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_counts_match_reference(spark, sample, data_folder):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "<é> ", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    texts += EDGE_CASE_TEXTS + [row["text"] for row in sample("documents")]
    rows = collect_ordered(
        queries.quality_rules(spark, data_folder(documents=documents(spark, texts)))
    )
    assert [row[1:7] for row in rows] == [reference_counts(text) for text in texts]
    assert not any(row.kept and row.base_failed for row in rows)


def test_short_line_inherits_label_from_adjacent_lines(spark):
    rng = random.Random(1)
    model = rules.fit_line_model(
        documents(
            spark, [generator(rng, 200) for generator in [prose, prose, junk] * 60]
        )
    )
    first, second = (prose(rng, 40).replace("\n", " ") for _ in range(2))
    texts = [
        f"{first}\nMore news\n{second}",
        "Home | Shop | About | Jobs\nMore news\nHelp | Terms | Press | Map",
        f"Home | Shop | About | Jobs\n\n{first}\n{second}\n© 2020 All rights reserved",
    ]
    rows = collect_ordered(rules.evaluate_documents(documents(spark, texts), model))
    assert [row.boilerplate_lines for row in rows] == [[], [0, 1, 2], [0, 4]]
    assert [row.kept for row in rows] == [True, False, True]


@pytest.mark.parametrize("query", [queries.quality_scores, queries.quality_rules])
def test_predictions_match_held_out_labels(spark, sample, sample_dir, query):
    rows_by_id = {row.doc_id: row for row in query(spark, sample_dir).collect()}
    labelled = [
        (rows_by_id[label["doc_id"]], label["quality"]) for label in sample("labels")
    ]
    for quality in (0, 1):
        correct = [
            row.kept == quality
            for row, label in labelled
            if label == quality and row.n_words >= 20
        ]
        assert np.mean(correct) > 0.97


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random((40_000, 1)) < 0.7
    predicted_good = (rng.random((40_000, 5)) < accuracies) == is_good
    votes = np.where(predicted_good, classifier.GOOD, classifier.BAD)
    votes[rng.random(votes.shape) < 0.3] = classifier.ABSTAIN
    model = classifier.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_quality_model_classifies_unseen_texts(spark):
    rng = random.Random(2)
    generators = [prose, prose, prose, junk] * 100
    model = classifier.fit_quality_model(
        documents(spark, [generator(rng, 150) for generator in generators])
    )
    test_df = documents(
        spark, [generator(rng, 150) for generator in generators] + [None, " "]
    )
    rows = collect_ordered(classifier.score_documents(test_df, model))
    assert [row.kept for row in rows] == [
        generator is prose for generator in generators
    ] + [False, False]
    assert [row.score for row in rows[-2:]] == [0, 0]


def test_keeps_every_document_in_a_clean_corpus(spark):
    rng = random.Random(3)
    docs = documents(
        spark, [prose(rng, rng.choice([5, 12, 30, 200])) for _ in range(600)]
    )
    scored_df = classifier.score_documents(docs, classifier.fit_quality_model(docs))
    assert all(row.kept for row in scored_df.collect())


def test_training_samples_are_bounded_and_ignore_order_and_duplicates(spark):
    texts = [f"text {number}" for number in range(100)] + [None, "", "x" * 500]
    first, second = (
        training_sample(
            documents(spark, input_texts).select("text"), "text", SampleLimit(30, 140)
        )
        for input_texts in (texts, texts[::-1] * 3)
    )
    assert first == second
    assert 130 < sum(map(len, first["text"].to_pylist())) <= 140
