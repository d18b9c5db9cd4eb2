"""Test every query and stage on empty tables, nulls, duplicates and conflicting column names."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, when

import corpus_pipeline
from mailtally.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    keyed_documents,
    prose,
    table,
    with_conflicting_columns,
)

SCHEMAS = {
    queries.quality_scores: "doc_id long, n_words long, weak_label double, score double,"
    " kept boolean",
    queries.quality_rules: "doc_id long, n_words long, word_chars long, n_symbols long,"
    " n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean,"
    " content_share double, n_boilerplate_lines long",
    queries.url_verdicts: "page_id long, host string, path string, rule string, verdict string,"
    " block_score double, host_words string",
    queries.licence_labels: "doc_id long, n_words long, n_base long, first_word long,"
    " last_word long, base_labels string, labels string, score double",
    queries.page_texts: "page_id long, url string, text string, n_chars long, confidence double",
    queries.document_languages: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.sequence_packing: "doc_id long, start long, length long, ids_crc32 long,"
    " doc_tokens long, sequence_id long, offset long",
    queries.near_duplicates: "doc_id long, n_shingles long, component_id long, kept boolean",
    queries.benchmark_overlap: "doc_id long, n_words long, n_hit long, n_items long,"
    " items_sha256 string, contaminated boolean, n_near long",
    queries.personal_data: "doc_id long, n_email long, n_ip long, n_card long, n_phone long,"
    " base_sha256 string, spans string",
}

# The email address is synthetic.
_VALID_TEXT = prose(random.Random(0), 100) + " Write to ann@mail.example."
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-1, _VALID_TEXT),
    (-1, _VALID_TEXT),
    (None, _VALID_TEXT),
    (None, None),
    (3, "twin"),
]
NULL_ROWS = [(0, None), (1, None)]


@pytest.fixture(
    scope="module", params=[ROWS, NULL_ROWS, []], ids=["odd", "null", "empty"]
)
def rows(request):
    return request.param


@pytest.fixture(scope="module")
def folder(spark, rows, data_folder):
    docs = keyed_documents(spark, rows)
    url = concat(lit("http://"), "text").alias("url")
    return data_folder(
        documents=with_conflicting_columns(
            docs.withColumn("lang", when(col("doc_id") != 4, "en"))
        ),
        pages=with_conflicting_columns(
            docs.select(col("doc_id").alias("page_id"), url, col("text").alias("html"))
        ),
        benchmark=with_conflicting_columns(
            table(spark, rows[:6], item_id=pa.int64(), text=pa.string())
        ),
    )


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_query_matches_schema_and_covers_every_input_row(spark, rows, folder, query):
    result = query(spark, folder)
    assert result.dtypes == spark.createDataFrame([], SCHEMAS[query]).dtypes
    if query is queries.sequence_packing:
        result = result.filter("start = 0")
    assert Counter(row[0] for row in result.collect()) == Counter(
        row[0] for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_extra_columns(spark, rows, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select(*(f"`{column}`" for column in reversed(docs.columns)))
    result = stage(spark, docs, folder)
    output_rows = result.collect()
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert all(
            (row["kept"], row["with.dot"]) == ("kept", "with.dot")
            for row in output_rows
        )
    assert (-1 in {row.doc_id for row in output_rows}) == (rows is ROWS)
