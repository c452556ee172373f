"""Shared fixtures for the Spark session, input data directory and lakehouse."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from silverscreen import Lakehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must be in UTC regardless of the session time zone. This zone has DST and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Tests read stage metrics, and by default Spark evicts stages beyond 1,000, starting with skipped ones.
        "spark.ui.retainedStages": "100000",
        # Without its native library, Hadoop spawns a process for every local file, including checksum files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing all input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    """Create an empty lakehouse."""
    return Lakehouse(spark, str(tmp_path / "lake"), f"test_{uuid.uuid4().hex}")
