from __future__ import annotations

import os
from pathlib import Path

import pytest

from starlot import Warehouse, build_session
from tests.awkward_data import write_edge_case_dataset

# The tests run thousands of tiny jobs, for which the optimising JIT compiler costs more than it saves. They also write
# many tiny files, and Hadoop spawns a subprocess for each one.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=vfork",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.driver.memory": "3g",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, output_dir) -> Warehouse:
    return Warehouse(spark, output_dir)
