"""Detect and drop documents contaminated with benchmark text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    when,
    xxhash64,
)

from mailtally.llm.groups import prepare_join_keys
from mailtally.llm.inverted_index import build_index, indexed_documents, search
from mailtally.workspace import materialize_and_clean_up

WINDOW_WORDS = 10

_ROW_KEY = ["segment", "slot"]


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 2
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark.

    ``n_hit`` counts the words, out of ``n_words``, covered by an exact match of a ``width``-word
    n-gram from a benchmark item. Any such match marks the document ``contaminated``. ``item_ids``
    holds those items' distinct ids, sorted as strings. ``n_near`` also counts words in proximity
    matches, which allow up to ``slop`` inserted words.

    Returns one row per indexed row, even for null or duplicate ids. A null text has no words.
    Duplicate items count once, and items with a null id match but are not listed. An empty
    benchmark flags no documents.
    """
    exact = col("exact")
    hits = (
        search(index, benchmark, width, slop)
        .withColumns({"hit": _newly_covered(exact), "near": _newly_covered(lit(True))})
        .groupBy(_ROW_KEY)
        .agg(
            F.sum("hit").alias("n_hit"),
            F.sum("near").alias("n_near"),
            sort_array(collect_set(when(exact, col("item_id")))).alias("item_ids"),
        )
    )
    return (
        indexed_documents(index)
        .join(hits, _ROW_KEY, "left")
        .fillna({"n_hit": 0, "n_near": 0})
        .withColumn("item_ids", coalesce("item_ids", array().cast("array<string>")))
        .withColumn("contaminated", col("n_hit") > 0)
        .drop(*_ROW_KEY)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose text contains a benchmark n-gram, preserving all columns.

    Rows are keyed by a hash of id and text, so those with null or duplicate ids are checked
    independently.
    """
    row_key = xxhash64(docs["doc_id"], docs["text"])
    keyed = docs.select(row_key.alias("doc_id"), "text")
    matches = materialize_and_clean_up(
        lambda: search(build_index(keyed), benchmark, width)
    )
    contaminated_keys = prepare_join_keys(matches.select("doc_id"))
    return docs.join(contaminated_keys, row_key == contaminated_keys["doc_id"], "anti")


def _newly_covered(condition: Column) -> Column:
    """Count the words in each span that no earlier span in the same document covers.

    Only spans that satisfy ``condition`` are considered.
    """
    window = Window.partitionBy(_ROW_KEY).orderBy("start", "end")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    uncovered_start = greatest(
        "start", F.max(when(condition, col("end"))).over(preceding)
    )
    return when(condition, greatest(col("end") - uncovered_start, lit(0)))
