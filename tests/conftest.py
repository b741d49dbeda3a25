"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stayledger.operators.dimensions import Dimensions
from stayledger.operators.joins import BROADCAST_BYTES_SETTING
from stayledger.operators.skew import MIN_HOT_ROWS_SETTING
from stayledger.session import SESSION_SETTINGS
from stayledger.sources.warehouse import Warehouse
from tests import awkward_tables, rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Spark session in a time zone with DST, which must not affect results. The last five settings are for speed."""
    settings = SESSION_SETTINGS | {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = (
        SparkSession.builder.master("local[4,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    """Root directory of the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_root: str) -> str:
    """Directory of realistic tables with about 20,000 events."""
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(tables_root: str) -> str:
    """Directory of a 10x larger sample, for effects that are hard to distinguish from noise in the smaller one."""
    return f"{tables_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with nulls, ties, duplicates and hot keys."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory with an empty version of every table."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the data directories. The edge-case tables exercise the code paths for very large input."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    """Simulate large input by disabling broadcast joins and lowering the hot key threshold."""
    configure(BROADCAST_BYTES_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MIN_HOT_ROWS_SETTING, 5)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def dimensions(spark: SparkSession) -> Dimensions:
    """Dimensions containing only the property and channel referenced by :func:`tests.rows.raw_event`."""
    return rows.make_dimensions(spark, [rows.PROPERTY], [rows.CHANNEL])
