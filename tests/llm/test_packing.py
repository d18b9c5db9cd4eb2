"""Test tokenization, the cutting-stock solver and lossless round trips through packed sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailtally.llm import packing, queries, tokenizing
from mailtally.llm.cutting_stock import plan_patterns, solve_relaxation
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def read_tokenizer_definition(filename=packing.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def reference_token_ids(texts, filename=packing.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [packing.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 20_000)
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\x00.,!?:'1aZé日😀",
        "  ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    encoder = tokenizing.Encoder(read_tokenizer_definition(name))
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(6_000)]
    actual = []
    for start in range(0, len(texts), 500):
        ids, offsets = encoder.encode(pa.array(texts[start : start + 500]))
        actual += [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(texts, name)


@settings(deadline=None)
@given(st.data(), st.sampled_from([1, 7, 64, 5_001]))
def test_patterns_pack_every_chunk_exactly_once(data, capacity):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**9), max_size=12)
    )
    packed_counts = Counter()
    for pattern in plan_patterns(histogram, capacity):
        assert 0 < sum(pattern.lengths) <= capacity and pattern.sequences > 0
        for length in pattern.lengths:
            packed_counts[length] += pattern.sequences
    assert packed_counts == histogram


def test_pricing_continues_until_optimality_gap_is_closed():
    # Without short chunks to fill the leftover capacity, the remaining gap closes slowly.
    sizes = np.arange(180, 420)
    demands = (
        np.random.default_rng(0).integers(1_000, 100_000, len(sizes)).astype(float)
    )
    columns, pattern_counts = solve_relaxation(sizes, demands, 1_024)
    assert (
        columns @ pattern_counts == pytest.approx(demands)
        and (sizes @ columns <= 1_024).all()
    )
    assert pattern_counts.sum() <= sizes @ demands / 1_024 * 1.0001 + 1


def test_column_generation_is_optimal_on_first_fit_worst_case():
    # Johnson's worst case for first fit decreasing, which takes 11,000 sequences here.
    histogram = {1_034: 6_000, 532: 6_000, 522: 6_000, 492: 12_000}
    assert (
        sum(pattern.sequences for pattern in plan_patterns(histogram, 2_048)) == 9_000
    )


@pytest.mark.parametrize("seed", range(5))
def test_relaxation_is_optimal_over_all_feasible_patterns(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(21, 70), 8, replace=False))
    demands = rng.integers(10**6, 10**7, 8).astype(float)
    columns, pattern_counts = solve_relaxation(sizes, demands, 100)
    assert (
        columns @ pattern_counts == pytest.approx(demands)
        and (sizes @ columns <= 100).all()
    )
    duals = np.linalg.solve(columns.T, np.ones(8))
    patterns = [
        list(c) for n in range(1, 5) for c in combinations_with_replacement(range(8), n)
    ]
    max_value = max(
        duals[pattern].sum() for pattern in patterns if sizes[pattern].sum() <= 100
    )
    assert pattern_counts.sum() <= 1.001 * max(
        pattern_counts.sum() / max_value, sizes @ demands / 100
    )


def test_chunks_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, sample, data_folder
):
    texts = (
        [row["text"] for row in sample("documents")]
        + EDGE_CASE_TEXTS
        + [" a" * 2_047] * 300
    )
    expected = [[*ids, 1] for ids in reference_token_ids(texts)]
    rows = queries.sequence_packing(
        spark, data_folder(documents=documents(spark, texts))
    ).collect()
    doc_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.start):
        ids = expected[row.doc_id]
        assert (row.start, row.doc_tokens) == (doc_lengths[row.doc_id], len(ids))
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.start :][: row.length], "<u4")
        )
        doc_lengths[row.doc_id] += row.length
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert doc_lengths == dict(enumerate(map(len, expected)))
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= 2_048
    )
    assert sum(seq_lengths.values()) > 0.995 * 2_048 * len(seq_lengths)


def test_packing_round_trips_regardless_of_partitioning(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(1, 60)) for _ in range(60)]
    docs = documents(spark, texts)
    packed_df = packing.pack_documents(docs, capacity=48)
    chunks = sorted(packed_df.collect())
    assert chunks == sorted(
        packing.pack_documents(docs.repartition(7), capacity=48).collect()
    )
    sequences = {
        row[0]: row
        for row in packing.assemble_sequences(packed_df, 48, pad_id=-1).collect()
    }
    reconstructed_ids = [[] for _ in texts]
    for chunk in chunks:
        reconstructed_ids[chunk.doc_id] += sequences[chunk.sequence_id].input_ids[
            chunk.offset :
        ][: chunk.length]
    assert reconstructed_ids == [[*ids, 1] for ids in reference_token_ids(texts)]
    for row in sequences.values():
        num_tokens = sum(row.lengths)
        assert row.input_ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [-1] * (48 - num_tokens)
        )
