"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from mailtally.llm import blocks, crowds, groups, near_duplicates, queries
from mailtally.llm.catalog import sql_definition
from mailtally.llm.components import connected_components
from mailtally.llm.minhash import MinHashSettings
from mailtally.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    keyed_documents,
    prose,
)


def word_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_edges(shingle_sets):
    return [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 180 * len(left & right) >= 80 * (len(left) + len(right))
    ]


def reference_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_groups(texts, width):
    shingle_sets = [word_shingles(text, width) for text in texts]
    roots = reference_roots(range(len(shingle_sets)), reference_edges(shingle_sets))
    return [
        (n, len(shingles), roots[n], roots[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_texts(rng):
    """Build near-threshold variants, an edit chain, texts sharing a passage and duplicates."""
    base = prose(rng, 120)
    passage = prose(rng, 80)
    chain = [prose(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, base, rng.randrange(1, 12)) for _ in range(150)]
    texts = [
        *chain,
        *variants,
        *(apply_random_edits(rng, text, 2) for text in variants[:60]),
    ]
    texts += [f"{passage} {prose(rng, rng.randrange(5, 60))}" for _ in range(150)]
    texts += [variants[0].upper()] * 200 + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def test_sample_documents_match_the_sql_definition(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = sorted(
            connection.sql(sql_definition("near_duplicate_groups")).fetchall()
        )
    assert (
        list(map(tuple, collect_ordered(queries.near_duplicates(spark, sample_dir))))
        == expected
    )


@pytest.mark.parametrize(
    ("width", "small_bucket", "broadcast"), [(2, 16, 10**6), (5, 2, 0)]
)
def test_edge_case_groups_match_reference(
    spark, monkeypatch, width, small_bucket, broadcast
):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", broadcast)
    texts = [
        *make_edge_case_texts(random.Random(width)),
        "a b c d e",
        "a b c d e f",
        "b c d e f g",
    ]
    groups_df = near_duplicates.duplicate_groups(
        documents(spark, texts), MinHashSettings(width)
    )
    assert list(map(tuple, collect_ordered(groups_df))) == reference_groups(
        texts, width
    )


def collect_candidate_pairs(spark, texts):
    docs = documents(spark, texts).withColumns(
        {"star": col("doc_id"), "weight": lit(1)}
    )
    return [
        tuple(sorted(pair))
        for pair in crowds.candidate_pairs(docs, MinHashSettings(2)).collect()
    ]


def test_candidate_filter_keeps_true_matches_and_skips_shared_passage(
    spark, monkeypatch
):
    rng = random.Random(3)
    passage = prose(rng, 100)
    non_duplicates = [
        f"{passage} " + " ".join(f"w{n}x{k}" for k in range(30)) for n in range(200)
    ]
    texts = non_duplicates + sorted(
        {text for text in make_edge_case_texts(rng) if text}
    )
    nodes = range(len(texts))
    edges = set(reference_edges([word_shingles(text, 2) for text in texts]))

    block_pairs = set(collect_candidate_pairs(spark, texts))
    assert reference_roots(nodes, block_pairs & edges) == reference_roots(nodes, edges)
    monkeypatch.setattr(crowds, "FEW_ASKING", len(texts))
    enumerated_pairs = set(collect_candidate_pairs(spark, texts))
    assert enumerated_pairs >= edges
    assert min(enumerated_pairs | block_pairs)[0] >= len(non_duplicates)


def test_near_threshold_variants_are_grouped_without_enumerating_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_DOCUMENTS", 128)
    rng = random.Random(6)
    base = prose(rng, 200)
    texts = [
        apply_random_edits(rng, base, rng.choice([3, 8, 9, 9, 10, 10, 10, 10]))
        for _ in range(600)
    ]
    nodes = range(len(texts))
    edges = set(reference_edges([word_shingles(text, 2) for text in texts]))
    pairs = collect_candidate_pairs(spark, texts)
    expected = reference_roots(nodes, edges)
    assert 1 < len(set(expected.values())) < len(texts)
    assert reference_roots(nodes, set(pairs) & edges) == expected
    assert len(pairs) < 10 * len(texts)


def test_intersection_sizes_match_python_sets():
    rng = random.Random(7)
    sets = [
        rng.sample(range(9_000), size)
        for size in (1, 1, 40, 700, 5_000, 8_000, 3, 6_000)
    ]
    arrays = [np.array(sorted(values), np.uint64) for values in sets]
    expected = [
        [len(set(left) & set(right)) for right in sets[4:]] for left in sets[:6]
    ]
    assert blocks.intersection_sizes(arrays[:6], arrays[4:]).tolist() == expected
    assert blocks.intersection_sizes(
        arrays[:1], [np.array([10**6], np.uint64)]
    ).tolist() == [[0]]


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(4)
    text, other = prose(rng, 200), prose(rng, 200)
    rows = [
        (5, text),
        (2, apply_random_edits(rng, text, 1)),
        (7, other),
        (7, other),
        (None, text),
        (8, None),
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(
        keyed_documents(spark, [*rows, (9, None)])
    )
    assert [row.doc_id for row in collect_ordered(deduplicated_df)] == [
        2,
        7,
        8,
        9,
        None,
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(-300, 0), 300)
    edges = [
        *zip(path, path[1:]),
        *((5_000, leaf) for leaf in range(1_000, 2_000)),
        (7, 7),
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    roots = reference_roots({node for edge in edges for node in edge}, edges)
    labels_df = connected_components(
        spark.createDataFrame([*edges, (1, None)], "a long, b long")
    )
    assert sorted(map(tuple, labels_df.collect())) == sorted(
        p for p in roots.items() if p[0] != p[1]
    )


def test_skewed_group_is_spread_across_partitions(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, cluster_conf):
        counts_df = groups.with_group_aggregates(df, "key", "id", members=count("*"))
        rows = counts_df.select("members", spark_partition_id()).collect()
    assert Counter(group_size for group_size, _ in rows) == {1: 40_000, 20_000: 20_000}
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < 0.1 * 60_000
    )
