import os

import pytest

from hemicycle.session import start_session
from hemicycle.sources.warehouse import Warehouse
from tests.builders import write_extract
from tests.tangled import generate_fuzz_tables


@pytest.fixture(scope="session")
def spark():
    """Spark session in a time zone far from UTC and Dutch time. Results must not depend on it."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark_conf(spark):
    """Yield a function that overrides Spark config options for the duration of one test."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def realistic(data_folder):
    """An extract with realistic data volumes and data quality issues."""
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def tangled(tmp_path_factory):
    """A small fuzzed extract with many nulls, duplicates, ties and skewed keys."""
    return write_extract(
        tmp_path_factory.mktemp("tangled"), **generate_fuzz_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """An extract with no rows."""
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def extracts(realistic, tangled, empty):
    return realistic, tangled, empty
