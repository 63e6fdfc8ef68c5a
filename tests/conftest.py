"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from cellmeter.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "cellmeter-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.extraJavaOptions": f"-Duser.timezone=UTC -Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session configuration for the current test. A value of None unsets the key."""
    original_conf = {}

    def set_conf(overrides: dict[str, str | None]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.01")
