from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession

from feedtally.config import JobSettings
from feedtally.session import build_session, session_conf
from feedtally.sources.tables import read_feed
from tests.builders import LandingFolder, write_tables
from tests.odd_tables import generate_edge_case_tables

# Each example runs a Spark job, so use a few examples with many rows each and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session with task retries and a daylight saving time zone, which exposes any reliance on UTC."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("feedtally tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to run the tests on the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), files=3, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that creates a data directory from lists of rows keyed by table name."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture(scope="session")
def feed_of(
    spark: SparkSession, tables: Callable[..., str]
) -> Callable[..., DataFrame]:
    return lambda *messages: read_feed(spark, tables(change_feed=messages))


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "landing")


@pytest.fixture
def job_settings(tmp_path: Path) -> JobSettings:
    return JobSettings(
        str(tmp_path / "job"), restart_delay_seconds=0, state_partitions=2
    )


@pytest.fixture
def crowded(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits so that a few hundred rows exercise the hot key and non-broadcast join paths."""
    limits = {"broadcast_bytes": "0", "slice_rows": "20", "task_edges": "12"}
    with session_conf(
        spark, {f"spark.feedtally.{name}": value for name, value in limits.items()}
    ):
        yield


@pytest.fixture(params=["roomy", "crowded"])
def any_limits(request: pytest.FixtureRequest) -> None:
    if request.param == "crowded":
        request.getfixturevalue("crowded")
