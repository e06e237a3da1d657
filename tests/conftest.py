import os
import sys
from pathlib import Path

import pytest

from tenorbook.session import build_session, temporary_settings
from tenorbook.sources.outputs import OutputFolder
from tests.helpers import LARGE_DATA_SETTINGS
from tests.odd_book import write_book, write_edge_case_book

FAST_LAUNCH_JVM_OPTION = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # On small tables the JVM's optimising JIT compiler costs more time than it saves. Also use a faster launch
        # mechanism for the subprocess that sets each local file's permissions.
        "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m {FAST_LAUNCH_JVM_OPTION}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_book(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_book(spark, tmp_path_factory) -> str:
    return write_edge_case_book(tmp_path_factory.mktemp("odd_book"))


@pytest.fixture(scope="session")
def empty_book(spark, tmp_path_factory) -> str:
    return write_book(tmp_path_factory.mktemp("empty_book"), {})


@pytest.fixture
def outputs(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "outputs"))


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield
