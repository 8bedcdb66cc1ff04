import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelpulse.operators.sizing import BROADCAST_LIMIT_KEY
from reelpulse.session import SETTINGS
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # UTC+12:45 with a DST transition on 2025-04-06 exposes any dependence on the time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write(folder)
    return str(folder)


@pytest.fixture(params=["odd", "sample"])
def data_dir(request) -> str:
    """Run a test against both the hand-built edge-case tables and the recorded sample."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark) -> Iterator[str]:
    """Run a test with the default broadcast threshold, then with zero to force shuffle joins."""
    if request.param == "shuffled":
        spark.conf.set(BROADCAST_LIMIT_KEY, "0")
    yield request.param
    spark.conf.unset(BROADCAST_LIMIT_KEY)
