import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.support import NO_BROADCAST_CONF, settings
from wardbook.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, data_dir) -> str:
    return awkward_data.write(
        awkward_data.build(), tmp_path_factory.mktemp("awkward"), data_dir
    )


@pytest.fixture
def nothing_is_small(spark) -> Iterator[None]:
    """Force the large-table code paths: disable broadcast joins and split skewed keys."""
    with settings(spark, NO_BROADCAST_CONF):
        yield
