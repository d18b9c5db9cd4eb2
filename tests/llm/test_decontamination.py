"""Test the inverted index and benchmark search against a brute-force scan."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from mailtally.llm import queries
from mailtally.llm.decontamination import measure_contamination, drop_contaminated
from mailtally.llm.inverted_index import build_index, search
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    keyed_documents,
    table,
)


def words_of(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def word_ngrams(text, ngram_size):
    words = words_of(text)
    return {
        tuple(words[i : i + ngram_size])
        for i in range(max(len(words) - ngram_size + 1, bool(words)))
    }


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def reference_overlap(texts, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(text, 10):
            item_ids_by_ngram[ngram].add(str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        )


def test_sample_overlap_matches_reference(spark, sample, sample_dir):
    texts = [row["text"] for row in sample("documents")]
    expected = list(
        reference_overlap(texts, [row.values() for row in sample("benchmark")])
    )
    assert [
        row[:6] for row in collect_ordered(queries.benchmark_overlap(spark, sample_dir))
    ] == expected
    assert any(row[-1] for row in expected)


def test_dense_overlaps_and_edge_cases_match_reference(spark, data_folder):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "B,"], k=rng.randrange(40))) for _ in range(300)
    ]
    texts += EDGE_CASE_TEXTS
    items = [
        (i, " ".join(rng.choices("ab", k=rng.randrange(6, 16)))) for i in range(14)
    ]
    items += [
        items[0],
        (2, "ONE"),
        (20, None),
        (21, "?!"),
        (100, "ab " * 12),
        (9, "é\u00a0x"),
    ]
    data_dir = data_folder(
        documents=documents(spark, texts), benchmark=benchmark(spark, items)
    )
    rows = collect_ordered(queries.benchmark_overlap(spark, data_dir))
    assert [row[:6] for row in rows] == list(reference_overlap(texts, items))
    assert all(row.n_hit <= row.n_near <= row.n_words for row in rows)


def test_stored_postings_round_trip_all_words(spark, tmp_path):
    texts = ["b a B", None, "c, a!", *EDGE_CASE_TEXTS]
    build_index(documents(spark, texts), str(tmp_path / "index"))
    reconstructed = {}
    for segment in spark.read.parquet(str(tmp_path / "index")).collect():
        postings = zip(segment.terms, segment.postings)
        occurrences = sorted(
            (pos, term)
            for term, packed in postings
            for pos in np.frombuffer(packed, "<u4")
        )
        words = (term for _, term in occurrences)
        for doc_id, word_count in zip(segment.doc_ids, segment.doc_words):
            reconstructed[doc_id] = [next(words) for _ in range(word_count)]
    assert reconstructed == dict(enumerate(map(words_of, texts)))


def test_proximity_search_finds_all_minimal_spans_within_slop(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcde", k=rng.randrange(30))) for _ in range(200)]
    items = ["".join(rng.choices("abcde", k=rng.randrange(2, 7))) for _ in range(6)]

    def has_subsequence(span_text, ngram):
        return re.search(b".*".join(ngram), span_text.encode())

    expected = {
        (doc_id, item_id, end - start == len(ngram), pos)
        for doc_id, text in enumerate(texts)
        for item_id, letters in enumerate(items)
        for ngram in word_ngrams(" ".join(letters), 4)
        for start in range(len(text))
        for end in range(start + 1, min(start + len(ngram) + 2, len(text)) + 1)
        if has_subsequence(text[start:end], ngram)
        and not has_subsequence(text[start + 1 : end], ngram)
        and not has_subsequence(text[start : end - 1], ngram)
        for pos in range(start, end)
    }
    index = build_index(documents(spark, map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    spans = search(index, benchmark_df, width=4, slop=2, block_bytes=25).collect()
    actual = {
        (s.doc_id, int(s.item_id), s.exact, pos)
        for s in spans
        for pos in range(s.start, s.end)
    }
    assert actual == expected


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    docs_df = keyed_documents(
        spark, [(1, "a quoted line"), (1, "own"), (None, "quoted line"), (None, None)]
    )
    benchmark_df = benchmark(spark, [(None, "Quoted line.")])
    assert set(map(tuple, drop_contaminated(docs_df, benchmark_df).collect())) == {
        (1, "own"),
        (None, None),
    }
    rows = measure_contamination(build_index(docs_df), benchmark_df).collect()
    assert sorted(row.n_hit for row in rows) == [0, 0, 2, 2]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 4
