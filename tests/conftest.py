from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators import ordering, skew
from tallyhouse.session import create_local_session
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_extract
from tests.building import settings

# Disable automatic broadcast joins and partition coalescing so that small inputs exercise the same code paths
# as large tables. Also turn off ANSI mode and use a time zone whose UTC offset is not a whole number of hours.
ALTERNATE_SPARK_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    directory_conf = {
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
    }
    session = create_local_session(8, "6g", directory_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 3)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, ALTERNATE_SPARK_SETTINGS):
        yield


@pytest.fixture(scope="session")
def small_extract() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["typical", "awkward"])
def any_extract(
    request: pytest.FixtureRequest, small_extract: str, awkward_extract: str
) -> str:
    """Provide typical data with the default settings, then edge-case data with large-table code paths forced."""
    if request.param == "typical":
        return small_extract
    request.getfixturevalue("as_if_large")
    return awkward_extract


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse.create(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse")
    )


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def curated(tmp_path: Path) -> str:
    return str(tmp_path / "curated")
