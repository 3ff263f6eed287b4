import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from starledger.operators.joins import BROADCAST_LIMIT_SETTING
from starledger.session import create_local_session
from starledger.sources.warehouse import Warehouse
from tests.support import settings

# Without Hadoop's native library, every new file spawns a chmod process; vfork reduces the launch overhead.
JVM_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    warehouse_dir = str(tmp_path_factory.mktemp("managed"))
    session = create_local_session(
        settings=JVM_SETTINGS | {"spark.sql.warehouse.dir": warehouse_dir}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_folder(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid4().hex[:8]}_"
    )


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Treat every lookup table as too large to broadcast."""
    with settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(params=["broadcast", "join"])
def each_lookup_method(request: pytest.FixtureRequest) -> None:
    if request.param == "join":
        request.getfixturevalue("no_broadcasts")
