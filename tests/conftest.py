import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bayledger import settings
from bayledger.plans.inputs import Inputs
from bayledger.session import build_session
from tests import awkward_tables

# Force large-data code paths on small inputs: no auto-broadcast, no partition coalescing and a low hot-key threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    settings.HOT_KEY_ROWS_CONF: "100",
}
# The tests run thousands of tiny jobs, so startup overhead outweighs compute time.
_FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g -Xmn700m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session whose time zone has a DST gap within the test data, to expose time zone dependencies."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{_FAST_JVM_OPTIONS} -Dderby.system.home={tmp_path_factory.mktemp('derby')}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override session config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure: Callable[[str, str], None]) -> None:
    """Apply ``LARGE_DATA_CONF`` for the duration of one test."""
    for name, value in LARGE_DATA_CONF.items():
        configure(name, value)


@pytest.fixture(scope="session")
def spark_as_if_large(spark: SparkSession) -> SparkSession:
    """Provide a separate session configured with ``LARGE_DATA_CONF``."""
    session = spark.newSession()
    for name, value in LARGE_DATA_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium(spark: SparkSession) -> Inputs:
    return Inputs(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> Inputs:
    return Inputs(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Inputs:
    return Inputs(
        spark,
        awkward_tables.write(
            awkward_tables.generate_tables(seed=7), tmp_path_factory.mktemp("awkward")
        ),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write({}, tmp_path_factory.mktemp("empty"))
