"""Shared fixtures: a session-scoped SparkSession and an empty endpoint of each type."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rowferry import FolderEndpoint
from rowferry.runtime import balance
from rowferry.runtime.session import create_session_builder
from rowferry.sources.endpoint import Endpoint
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        create_session_builder("rowferry-tests")
        .master("local[8]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the warehouse tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table code paths: no auto-broadcast or partition coalescing, hot key detection on."""
    monkeypatch.setattr(balance, "SMALL_INPUT_BYTES", 1)
    monkeypatch.setattr(balance, "FULL_TASK_BYTES", 0)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture
def source(spark: SparkSession, tmp_path: Path) -> FolderEndpoint:
    return FolderEndpoint(spark, tmp_path / "source")


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> FolderEndpoint:
    return FolderEndpoint(spark, tmp_path / "target")


@pytest.fixture(params=["target", "catalog", "database"])
def endpoint(request: pytest.FixtureRequest) -> Endpoint:
    """Parametrize a test over all endpoint types."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["target", "database"])
def rewritable(request: pytest.FixtureRequest) -> Endpoint:
    """Parametrize a test over the endpoint types that support overwrites and idempotent loads."""
    return request.getfixturevalue(request.param)
