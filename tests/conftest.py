import os

import pytest

from nextshelf.session import build_session
from nextshelf.sources.folders import Folder
from tests.messy import make_messy_tables
from tests.support import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "nextshelf tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving time to expose any time-zone-dependent logic.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    """Return an empty output folder."""
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def nothing_broadcast(spark):
    """Disable automatic broadcast joins for the duration of the test."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.001"
    )


@pytest.fixture(scope="session")
def small_source(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_source(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))
