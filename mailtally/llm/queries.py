"""Queries that run each operator on its full source table and return compact results.

Large outputs such as token ids and span lists are reduced to digests here, so that two runs can
be compared cheaply. The operators themselves return the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from mailtally.llm.decontamination import measure_contamination
from mailtally.llm.html_extraction import extract_pages, fit_page_model
from mailtally.llm.inverted_index import build_index
from mailtally.llm.language_id import fit_language_models, identify_languages
from mailtally.llm.licence_scan import scan_licences
from mailtally.llm.minhash import MinHashSettings
from mailtally.llm.near_duplicates import duplicate_groups
from mailtally.llm.packing import tokenize_and_chunk, assign_to_sequences
from mailtally.llm.personal_data import KINDS, find_personal_data
from mailtally.llm.quality_classifier import fit_quality_model, score_documents
from mailtally.llm.quality_rules import fit_line_model, evaluate_documents
from mailtally.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from mailtally.sources.tables import read_source

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on weak labels from the same corpus."""
    docs = read_source(spark, data_dir, "documents")
    return score_documents(docs, fit_quality_model(docs))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, content share and filter result."""
    docs = read_source(spark, data_dir, "documents")
    evaluated = evaluate_documents(docs, fit_line_model(docs))
    with_counts = evaluated.withColumn(
        "n_boilerplate_lines", _count("boilerplate_lines")
    )
    return with_counts.drop("boilerplate_lines")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a model of the URL's words."""
    pages = read_source(spark, data_dir, "pages")
    return classify_urls(pages, fit_url_model(pages), URL_RULES)


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence name positions and the licences matched by name or notice."""

    def format_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    scanned = scan_licences(read_source(spark, data_dir, "documents"))
    return scanned.withColumn(
        "names", F.filter("finds", lambda match: match["is_name"])
    ).select(
        "doc_id",
        "n_words",
        _count("names").alias("n_base"),
        array_min("names.start").alias("first_word"),
        array_max("names.start").alias("last_word"),
        format_labels("names.label").alias("base_labels"),
        format_labels("finds.label").alias("labels"),
        coalesce(array_max("finds.coverage"), lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_source(spark, data_dir, "pages")
    return extract_pages(pages, fit_page_model(pages))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% out of training for evaluation."""
    docs = read_source(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    predictions = identify_languages(docs, fit_language_models(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with a checksum of its token ids and its position in a sequence."""
    chunks = tokenize_and_chunk(read_source(spark, data_dir, "documents"))
    with_checksums = chunks.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return assign_to_sequences(with_checksums)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return duplicate_groups(
        read_source(spark, data_dir, "documents"), MinHashSettings(shingle_words=2)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a digest of the matched items."""
    index = build_index(read_source(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_source(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the strict regex matches."""

    def count_matches(kind: str) -> Column:
        return _count(F.filter("base.kind", lambda name: name == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_source(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_matches, KINDS),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _count(values: Column | str) -> Column:
    return size(values).cast("long")
