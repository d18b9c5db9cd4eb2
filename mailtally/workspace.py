"""Working folders, inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mailtally.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# For tables of mostly email addresses, which compress poorly with Spark's default codec.
TEXT_COMPRESSION = "zstd"

_temp_folders: ContextVar[list[str]] = ContextVar("passing_folders")


def shared_root(spark: SparkSession) -> str:
    """Return the root shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailtally-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path."""
    folder = f"{shared_root(spark)}/mailtally/{prefix}-{uuid.uuid4().hex}"
    _temp_folders.get([]).append(folder)
    return folder


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with few partitions so expensive per-row work uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write rows to Parquet and read them back, to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    folder = new_folder(spark, "rows")
    rows.write.parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then delete the scratch directories it created.

    Only the randomly named directories created during this call are deleted. Other DataFrames
    created by ``build`` may depend on them and must not be used afterwards.
    """
    folders: list[str] = []
    token = _temp_folders.set(folders)
    try:
        df = build()
    finally:
        _temp_folders.reset(token)
    materialized_df = materialize(df)
    for folder in folders:
        FileSystem(df.sparkSession, folder).remove_own_folder(folder)
    return materialized_df
