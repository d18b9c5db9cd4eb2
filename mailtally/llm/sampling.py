"""Deterministic training samples, limited by row count and total text size."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, struct, xxhash64


@dataclass(frozen=True)
class SampleLimit:
    """Maximum size of a training sample, in distinct rows and total bytes of text."""

    rows: int
    text_bytes: int


def training_sample(df: DataFrame, text_col: str, limit: SampleLimit) -> pa.Table:
    """Sample distinct rows in hash order, keeping those that fit within the limit.

    The sample depends only on row content, not on ordering or partitioning, and duplicates count
    once. Rows with null or empty text carry no training signal and are excluded.
    """
    df = df.withColumn(text_col, col(text_col).cast("string"))
    keyed = df.select(xxhash64(*df.columns).alias("key"), struct("*").alias("row"))
    sizes = keyed.select("key", octet_length(col("row")[text_col]).alias("size"))
    candidates = sizes.filter(col("size").between(1, limit.text_bytes)).distinct()
    keys, remaining_bytes = [], limit.text_bytes
    for key, size in candidates.orderBy("key").take(limit.rows):
        if size <= remaining_bytes:
            keys.append(f"{key}L")
            remaining_bytes -= size
    selected = keyed.filter(f"key IN ({', '.join(keys)})" if keys else "false")
    sample = selected.dropDuplicates(["key"]).toArrow().sort_by("key")
    return pa.Table.from_struct_array(sample["row"].combine_chunks())
