"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from mailtally.llm.decontamination import drop_contaminated
from mailtally.llm.near_duplicates import drop_near_duplicates
from mailtally.llm.packing import assemble_sequences, pack_documents
from mailtally.llm.personal_data import mask_personal_data
from mailtally.llm.quality_rules import fit_line_model, filter_documents
from mailtally.session import build_session
from mailtally.sources.tables import read_source
from mailtally.workspace import materialize_and_clean_up


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or mostly boilerplate."""
    return filter_documents(docs, fit_line_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_source(spark, data_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk an offset in a 2,048-token sequence."""
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output."""
    docs = read_source(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one row per padded training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
