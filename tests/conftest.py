from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallylake import Lakehouse, Run, build_session
from tests.support import awkward, exports, skewed
from tests.support.rows import REFERENCE_TIME

GENERATED_EXPORTS = ("awkward", "empty", "skewed")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--exports",
        default="sf0.01,awkward,empty",
        help="comma-separated exports to compare every query with its SQL on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def export_folder(tmp_path_factory: pytest.TempPathFactory):
    """Return a path resolver for exports stored under ``TEST_DATA_DIR`` or generated on demand."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    generated_dir = tmp_path_factory.mktemp("exports")

    def get_export_path(name: str) -> str:
        if name not in GENERATED_EXPORTS:
            return str(data_dir / name)
        if not (generated_dir / name).exists():
            if name == "skewed":
                skewed.write(data_dir / "sf0.01", generated_dir / name)
            else:
                exports.write(
                    generated_dir / name, awkward.TABLES if name == "awkward" else {}
                )
        return str(generated_dir / name)

    return get_export_path


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"), f"test_{uuid.uuid4().hex[:8]}_")


@pytest.fixture
def run() -> Run:
    return Run("run-1", REFERENCE_TIME)
