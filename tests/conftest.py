import os
from pathlib import Path

import pytest

from lienbook.session import build_session, configured
from tests.rough_book import write_dirty_book
from tests.support import LOW_HOT_KEY_THRESHOLD_CONF

# The test inputs are too small to benefit from the JVM's optimising JIT compiler.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_book() -> str:
    """Return the path to a sample dataset of a few thousand realistic loans."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_book(tmp_path_factory) -> str:
    return write_dirty_book(tmp_path_factory.mktemp("rough"))


@pytest.fixture
def hot_keys(spark):
    with configured(spark, LOW_HOT_KEY_THRESHOLD_CONF):
        yield
