"""Test edit-distance matching and graph operators against brute force. All texts are synthetic."""

import itertools
import random

import pyarrow as pa
import pytest

from mailtally.operators import graph
from mailtally.operators.edits import PIECE_LENGTH, find_one_edit_pairs, with_node_ids
from tests.compare import collect_sorted


def single_edits(text, alphabet):
    """Return all strings one insertion, deletion, substitution or transposition from ``text``."""
    edits = set()
    for position in range(len(text) + 1):
        head, tail = text[:position], text[position:]
        edits |= {
            head + letter + rest
            for letter in ["", *alphabet]
            for rest in (tail, tail[1:])
        }
        edits.add(head + tail[:2][::-1] + tail[2:])
    return edits - {text}


def collect_edit_pairs(spark, texts):
    nodes = with_node_ids(spark.createDataFrame(pa.table({"text": sorted(texts)})))
    return collect_sorted(find_one_edit_pairs(nodes, "text").select("a.text", "b.text"))


def brute_force_edit_pairs(texts):
    alphabet = set("".join(texts))
    return sorted(
        (a, b) for a in texts for b in single_edits(a, alphabet) & texts if a < b
    )


def test_edit_pairs_match_brute_force_for_all_short_texts(spark):
    lengths = range(PIECE_LENGTH + 3)
    texts = {
        "".join(letters)
        for n in lengths
        for letters in itertools.product("ab", repeat=n)
    }
    assert collect_edit_pairs(spark, texts) == brute_force_edit_pairs(texts)


def test_finds_single_edits_at_every_position_and_rejects_double_edits(spark):
    rng = random.Random(0)
    texts = set()
    for length in range(2 * PIECE_LENGTH - 1, 3 * PIECE_LENGTH + 2):
        text = "".join(rng.choices("abc", k=length))
        edits = sorted(single_edits(text, "ax"))
        double_edits = {
            rng.choice(sorted(single_edits(edit, "by")))
            for edit in rng.sample(edits, 20)
        }
        texts |= {text, *edits, *double_edits}
    assert collect_edit_pairs(spark, texts) == brute_force_edit_pairs(texts)


def test_long_texts_are_compared_without_truncation(spark):
    padding = "x" * 20_000
    texts = {padding + "ab", padding + "ba", padding + "cd", "y" + padding + "cd"}
    assert collect_edit_pairs(spark, texts) == [
        (padding + "ab", padding + "ba"),
        (padding + "cd", "y" + padding + "cd"),
    ]


def compute_expected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        small, large = sorted((components[a], components[b]), key=len)
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    return {frozenset(component) for component in components.values()}


@pytest.fixture
def writes(monkeypatch):
    """Return a list that records one entry per ``graph.materialize`` call."""
    calls, materialize = [], graph.materialize
    monkeypatch.setattr(
        graph, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    return calls


def test_connected_components_on_path_star_and_random_graphs(spark, writes):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(1_000)]
    edges += [(2_000, n) for n in range(2_001, 3_000)]
    edges += [
        (rng.randrange(4_000, 4_600), rng.randrange(4_000, 4_600)) for _ in range(300)
    ]
    labels = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()

    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, set()).add(node)
    assert len(labels) == sum(map(len, nodes_by_component.values()))
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == compute_expected_components(edges)
    assert len(writes) < 50


def test_resolves_roots_of_a_deep_chain(spark, writes):
    parents = [(n, n - 1) for n in range(1, 200)] + [(1_000, 7), (2_001, 2_000)]
    paths = graph.resolve_roots(
        spark.createDataFrame(parents, "node long, parent long")
    )
    expected = [(n, n - 1, 0, n) for n in range(1, 200)]
    assert collect_sorted(paths) == [
        *expected,
        (1_000, 7, 0, 8),
        (2_001, 2_000, 2_000, 1),
    ]
    assert len(writes) < 12
