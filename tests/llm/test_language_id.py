"""Test cross-parsing against a naive parser and check its accuracy on held-out documents."""

import random
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, when

from mailtally.llm import queries
from mailtally.llm.language_id import Language, fit_language_models, identify_languages
from tests.llm.corpus import documents, collect_ordered, prose

SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "zé ño qui bra feu", "cc": "да ни ко ро ву"}


@given(
    st.lists(st.text("abc", min_size=1), min_size=1, max_size=3),
    st.text("abcd", max_size=40),
)
def test_phrase_counts_match_naive_greedy_parse(passages, text):
    phrase_count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in "|".join(passages):
            end += 1
        phrase_count, start = phrase_count + 1, end
    model = Language.learned("xx", [passage.encode() for passage in passages])
    padded_bytes = np.frombuffer(text.encode().ljust(45, b"\0"), np.uint8)[:, None]
    assert model.count_phrases(padded_bytes).tolist() == [phrase_count]


def test_accuracy_on_held_out_sample_documents(spark, sample, sample_dir):
    pairs = list(
        zip(
            collect_ordered(queries.document_languages(spark, sample_dir)),
            sample("documents"),
        )
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row, _ in pairs
    )
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        > 0.98
    )
    assert all(0 < row.score <= 1 for row, _ in pairs)


def test_held_out_labels_do_not_leak_into_training(spark, data_folder):
    rng = random.Random(0)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs_df = documents(spark, [prose(rng, 30) for _ in range(50)])
    docs_df = docs_df.withColumn(
        "lang", when(is_held_out, "secret").when(col("doc_id") > 9, "aa")
    )
    rows = queries.document_languages(spark, data_folder(documents=docs_df)).collect()
    assert {row.lang_pred for row in rows} == {"aa"}


def test_predicts_from_full_text_without_favouring_low_resource_language(spark):
    rng = random.Random(1)
    rows = [
        (lang, prose(rng, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    models = fit_language_models(
        spark.createDataFrame([*rows, ("dd", "ωω")], "lang string, text string")
    )
    mixed_text = prose(rng, 3_000, SYLLABLES["aa"]) + prose(
        rng, 30_000, SYLLABLES["bb"]
    )
    texts = [
        mixed_text,
        prose(rng, 20, SYLLABLES["cc"]).upper(),
        "ΩΩ",
        None,
        "",
        "12 ... €",
    ]
    rows = collect_ordered(identify_languages(documents(spark, texts), models))
    assert [row.lang_pred for row in rows] == ["bb", "cc", "dd", "und", "und", "und"]
    assert identify_languages(documents(spark, ["text"]), []).first()[1:] == (
        "und",
        0.0,
    )
