import os
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import count

import pytest
from pyspark.sql import SparkSession

from splitmart import DEFAULTS, Settings, build_session
from tests.building import write_tables
from tests.unruly_shop import generate_dirty_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> SparkSession:
    """A session with auto-broadcast disabled to simulate large tables, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("unruly"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def jdbc_url(spark, tmp_path_factory) -> str:
    """JDBC URL for embedded Derby, which ships with Spark and needs no server."""
    log_file = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_file))
    return "jdbc:derby:memory:warehouse;create=true"


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """A factory that writes source tables to a new directory and returns its path."""
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"data-{next(counter)}", **rows_by_table
    )


@pytest.fixture
def kept(tmp_path) -> Settings:
    """Settings that let multiple runs share an output directory and database."""
    publishing = replace(DEFAULTS.publishing, database=tmp_path.name)
    return replace(DEFAULTS, output_dir=str(tmp_path / "output"), publishing=publishing)
