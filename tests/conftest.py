"""Shared fixtures for the Spark session and the input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marquee.session import get_session
from tests import samples
from tests.limits import lowered_limits


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the JVM's optimizing JIT compiler: its overhead outweighs the benefit for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "OFF",
    }
    # Retry failed tasks, as a cluster would.
    return get_session("local[*,2]", conf)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Provide a directory of a few hundred edge-case rows with nulls, duplicates, ties and unmatched join keys."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(samples.make_edge_case_tables(), ()),
    )


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with lowered_limits(spark):
        yield


@pytest.fixture(params=["small limits", "usual limits"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test against both the large-input and the default code paths."""
    if request.param == "small limits":
        request.getfixturevalue("as_if_huge")
