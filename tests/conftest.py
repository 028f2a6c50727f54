"""Spark session and data fixtures shared by all tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from callgauge.operators.ranking import TASK_ROWS_SETTING
from callgauge.sources.schemas import TABLES
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import DataFolder


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the subfolder of TEST_DATA_DIR to take the tables from",
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from whole-stage codegen or the optimizing JIT compiler.
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = (
        SparkSession.builder.master("local[4]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data(spark, request, tmp_path_factory) -> DataFolder:
    """Return all input tables with the edge-case rows appended."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption(
        "--scale", "sf0.01"
    )
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        + EDGE_CASE_ROWS.get(name, [])
        for name in TABLES
    }
    return DataFolder(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def make_data(spark, tmp_path_factory):
    """Return a factory that builds a `DataFolder` from lists of rows. Omitted fields default to null."""
    return lambda **tables: DataFolder(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary path for a job's output directory."""
    return str(tmp_path / "out")


@pytest.fixture
def limit_task_rows(spark):
    """Yield a setter for the per-task row limit, so that small inputs can exercise the code paths for large groups."""
    yield lambda max_rows: spark.conf.set(TASK_ROWS_SETTING, str(max_rows))
    spark.conf.unset(TASK_ROWS_SETTING)
