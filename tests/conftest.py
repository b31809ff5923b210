"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from demandkit.operators.frames import small_table
from demandkit.session import build_session
from tests.messy_warehouse import write_messy_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession. Code generation is disabled because it does not pay off on tiny test tables."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[4]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory, ``table(schema, *rows)``, that builds a small DataFrame."""
    return lambda schema, *rows: small_table(spark, rows, schema)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function, ``configure(settings)``, that overrides session settings for one test."""
    original_settings: dict[str, str] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(original_settings)


def sample_warehouse(name: str) -> str:
    """Return the path of a sample warehouse, skipping the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample warehouses")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the smallest sample warehouse."""
    return sample_warehouse("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path of a sample warehouse large enough to evaluate estimates and models."""
    return sample_warehouse("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    """Create a warehouse of empty tables with the sample schemas."""
    warehouse_dir = tmp_path_factory.mktemp("empty")
    for path in Path(sample_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), warehouse_dir / path.name)
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    """Generate a warehouse with frequent data quality issues of every kind."""
    warehouse_dir = tmp_path_factory.mktemp("messy")
    write_messy_warehouse(warehouse_dir, schemas_from=Path(sample_dir))
    return str(warehouse_dir)
