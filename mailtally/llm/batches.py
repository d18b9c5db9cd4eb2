"""Helpers for running vectorised Python over Spark's Arrow batches in size-bounded text slices."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailtally.llm.arrays import slices_by_size

# A task's working memory is a few dozen times this size, or that of its longest text if larger.
SLICE_BYTES = 1 << 20

Columns = Mapping[str, Any]


def apply_text_udf(
    text: Column | str,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as a struct-valued Arrow UDF. Null texts are passed as empty strings."""
    schema = _prepare(SparkSession.active(), schema_ddl)

    def run(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        batches = [
            _to_record_batch(func(texts[span]), schema)
            for span in _text_slices(texts, slice_bytes)
        ]
        empty = pa.array([], pa.struct(schema))
        return pa.concat_arrays(
            [empty, *(batch.to_struct_array() for batch in batches)]
        )

    column = col(text) if isinstance(text, str) else text
    return arrow_udf(run, StructType.fromDDL(schema_ddl))(column.cast("string"))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of each Arrow batch, split by the byte size of ``text``."""

    def process_slices(batch: pa.RecordBatch) -> Iterator[Columns]:
        for span in _text_slices(batch["text"], slice_bytes):
            yield from func(batch[span])

    return map_batches(df.fillna({"text": ""}), process_slices, schema_ddl)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It must yield mappings from column name to values."""
    schema = _prepare(df.sparkSession, schema_ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield _to_record_batch(columns, schema)

    return df.mapInArrow(run, schema_ddl)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must bound the group size."""
    schema = _prepare(df.sparkSession, schema_ddl)

    def run(group: pa.Table) -> pa.Table:
        columns = [column.combine_chunks() for column in group.columns]
        return pa.table(
            _to_record_batch(func(pa.record_batch(columns, group.column_names)), schema)
        )

    return df.groupBy(keys).applyInArrow(run, schema_ddl)


def select_id_and_text(df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return df.select(col("doc_id").cast("long"), col("text").cast("string"))


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    if len(values) == 0:
        return b"", np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from data and byte offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def _prepare(spark: SparkSession, schema_ddl: str) -> pa.Schema:
    """Make a source checkout importable on workers and parse the DDL into an Arrow schema."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    return to_arrow_schema(StructType.fromDDL(schema_ddl))
