"""Fixtures for the corpus operator tests."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def data_folder(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes named tables to a new data directory."""

    def write_tables(**tables: DataFrame) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            df.write.parquet(str(data_dir / f"{name}.parquet"))
        return str(data_dir)

    return write_tables


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir: str) -> Callable[[str], list[dict]]:
    """Return a function that reads a sample table, sorted by its first column."""

    def read_table(name: str) -> list[dict]:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    return read_table
