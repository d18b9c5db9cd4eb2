"""Test the suffix automaton and licence scan against a brute-force search."""

import random
import re

from hypothesis import given
from hypothesis import strategies as st

from mailtally.llm import queries
from mailtally.llm.licence_scan import scan_licences
from mailtally.llm.licence_texts import NAMES, NOTICES, Template
from mailtally.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, prose


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_return_longest_matching_suffix_lengths(templates, text):
    automaton = SuffixAutomaton()
    for template in templates:
        automaton.add(template.encode())
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in "|".join(templates))
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.matching_statistics(text.encode())
    ] == expected


def reference_name_matches(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    phrases = [(name.text.lower().encode().split(), name.label) for name in NAMES]
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({name for _, name in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_licence_names_match_on_consecutive_words(spark, sample, data_folder):
    rng = random.Random(0)
    fragments = "GNU general|public|License|apache|MIT|cc|by|cc-BY|licenseé|the|nc|lesser".split(
        "|"
    )
    texts = [
        rng.choice(" _\n").join(rng.choices(fragments, k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "mit",
        "license",
        "cc by " * 20_000,
        *(notice.text for notice in NOTICES),
    ]
    texts += [row["text"] for row in sample("documents")]
    rows = collect_ordered(
        queries.licence_labels(spark, data_folder(documents=documents(spark, texts)))
    )
    assert [row[1:6] for row in rows] == [
        reference_name_matches(text) for text in texts
    ]
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_distinguishes_similar_licence_notices(spark):
    rng = random.Random(1)
    texts = [
        f"{prose(rng, 30)} x {notice.text} x {prose(rng, 30)}" for notice in NOTICES
    ]
    for notice, row in zip(
        NOTICES, collect_ordered(scan_licences(documents(spark, texts)))
    ):
        matches = [
            (match.label, match.start, match.coverage)
            for match in row.finds
            if not match.is_name
        ]
        assert matches == [(notice.label, 31, 1.0)]


def test_chains_only_in_order_matches_across_edits(spark):
    words = [f"w{i}" for i in range(30)]
    edited = [*words[:10], "new", "words", *words[11:20], *words[22:]]
    reversed_parts = [*words[20:], *words[10:20], *words[:10]]
    large_gap = [*words[:10], *["filler"] * 40, *words[10:20]]
    docs_df = documents(
        spark, map(" ".join, [edited, reversed_parts, large_gap, words * 2])
    )
    rows = collect_ordered(
        scan_licences(docs_df, names=[], notices=[Template("own", " ".join(words))])
    )
    spans = [
        [(match.start, match.end, match.coverage) for match in row.finds]
        for row in rows
    ]
    assert spans == [[(0, 29, 27 / 30)], [], [], [(0, 30, 1.0), (30, 60, 1.0)]]
