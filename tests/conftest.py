import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quilltally.session import build_session
from quilltally.sources.store import ParquetStore

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    work_dir = tmp_path_factory.mktemp("spark")
    # Run the JVM in a time zone with daylight saving time, which must not affect any result.
    java_options = f"-Duser.timezone=America/New_York -Dderby.system.home={work_dir}"
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.checkpoint.dir": str(work_dir / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like_spark(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # In this time zone, 00:00 on 1 October 2023 falls in a daylight saving gap.
    session.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def new_folder(tmp_path: Path) -> Callable[[], Path]:
    """Return a factory that generates an unused temporary path on each call."""
    counter = count()
    return lambda: tmp_path / f"folder{next(counter)}"


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> ParquetStore:
    return ParquetStore(spark, tmp_path / "store")
