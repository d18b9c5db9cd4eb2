"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "two words",
    "12 34 !!",
    "É É é\u00a0x\u2003y\x1cz \x00 \U0001f600 İ K ß",
    "\ufeff日本語のテキスト。",
    "\n\nsame line\nsame line\n\nsame line \n",
    "x" * 300_000,
    "ab " * 100_000,
    "\n" * 50_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a b size count key row score kept text_a length start offset share rank host path verdict view"
    " spans base finds row_key value segment slot root digest ids quality scan main language"
).split() + ["with.dot"]


def prose(
    rng: random.Random, words: int, syllables: str = "ka lo mi ren tu sha vel dor pi"
) -> str:
    """Generate sentences and paragraphs of pseudowords mixed with English stop words."""
    parts, is_sentence_start = [], True
    for _ in range(words):
        word = "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        word = (
            rng.choice("the of and to in is that it".split())
            if rng.random() < 0.3
            else word
        )
        word = word.capitalize() if is_sentence_start else word
        is_sentence_start = rng.random() < 0.1
        parts.append(
            word + (rng.choice([". ", ". ", ".\n"]) if is_sentence_start else " ")
        )
    return "".join(parts).rstrip(". \n") + "."


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text: a navigation menu, symbol spam, all caps or repeated words."""
    tokens = prose(rng, words).split(" ")
    return rng.choice(
        [
            " | ".join(word for word in tokens if len(word) > 4),
            " ".join(word + rng.choice(["###", "$$$", "***"]) for word in tokens),
            " ".join(word.upper() + "!!" for word in tokens),
            " ".join(word for word in tokens[:10] for _ in range(words // 10)),
        ]
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with IDs starting at 0."""
    return keyed_documents(spark, enumerate(texts))


def keyed_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a pages DataFrame from (URL, HTML) pairs, with IDs starting at 0."""
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return table(
        spark, rows_with_ids, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_ordered(df: DataFrame) -> list[Row]:
    """Collect rows sorted by the first column, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
