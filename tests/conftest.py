"""Shared fixtures for Spark sessions and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lapledger.operators.skew import HOT_KEY_ROWS_CONF
from lapledger.runtime.session import RECOMMENDED_SETTINGS
from tests.support import messy_data
from tests.support.datasets import (
    TIME_ZONE_SETTING,
    Dataset,
    fork_session,
    write_landing,
)


@pytest.fixture(scope="session")
def spark():
    """A local session that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Disable the C2 JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_spark(spark):
    """A session with a daylight saving time zone and a very low hot key threshold."""
    return fork_session(
        spark, {TIME_ZONE_SETTING: "America/New_York", HOT_KEY_ROWS_CONF: "12"}
    )


@pytest.fixture(scope="session")
def sample(spark):
    """The shared sample dataset of landing tables."""
    return Dataset(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def messy(awkward_spark, tmp_path_factory):
    """A small synthetic landing area consisting mostly of edge cases."""
    return write_landing(
        awkward_spark, tmp_path_factory.mktemp("messy"), **messy_data.tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A landing area with empty tables."""
    return write_landing(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "messy"])
def dataset(request):
    return request.getfixturevalue(request.param)
