"""Test the pipeline end to end on synthetic documents, each designed to exercise one stage."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from mailtally.llm import cli
from mailtally.llm.packing import TOKENIZER_FILE
from tests.llm.corpus import documents, junk, prose, table


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, data_folder):
    rng = random.Random(0)
    clean_texts = [prose(rng, num_words) for num_words in [300, 2_500, *[60] * 40]]
    benchmark_text = prose(rng, 30)
    pii_template = prose(rng, 50) + " Write to {} today."
    texts = [
        *clean_texts,
        pii_template.format("ann@mail.example"),
        *(junk(rng, 100) for _ in range(12)),
    ]
    texts += [
        None,
        "too short",
        clean_texts[1],
        clean_texts[0] + " One more.",
        f"{prose(rng, 80)} {benchmark_text}",
    ]
    folder = data_folder(
        documents=documents(spark, texts).withColumn(
            "n_chars", length("text").cast("long")
        ),
        benchmark=table(
            spark, [(0, benchmark_text)], item_id=pa.int64(), text=pa.string()
        ),
    )
    ids_by_doc = {}
    for chunk in sorted(corpus_pipeline.run(spark, folder).collect()):
        ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert decoded == dict(enumerate([*clean_texts, pii_template.format("[EMAIL]")]))


def test_masking_updates_character_count(spark):
    docs = documents(spark, ["to ann@mail.example"]).withColumn(
        "n_chars", lit(19).cast("long")
    )
    assert corpus_pipeline.mask(spark, docs, "").first()[1:] == ("to [EMAIL]", 10)


def test_cli_writes_query_output(spark, sample, sample_dir, tmp_path):
    cli.main(["licence_labels", sample_dir, "--output", str(tmp_path / "labels")])
    assert spark.read.parquet(str(tmp_path / "labels")).count() == len(
        sample("documents")
    )
