"""Shared fixtures for Spark sessions and input data directories."""

from __future__ import annotations

import os

import pytest

from flowloom import build_session
from flowloom.operators.skew import HEAVY_ROWS_CONF

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny stages, which do not benefit from the optimising JIT compiler or large pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use neither UTC nor the funnel's time zone, to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _make_skew_split_session(spark, heavy_row_threshold: int):
    session = spark.newSession()
    session.conf.set(HEAVY_ROWS_CONF, heavy_row_threshold)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that treats any key with more than three rows as heavy, to exercise skew handling."""
    return _make_skew_split_session(spark, 3)


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Return a session where high-volume users exceed the heavy-key threshold but their time slices do not."""
    return _make_skew_split_session(spark, 25)


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["spark", "slicing_spark", "splitting_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tables():
    """Return a function that maps a scale factor to its input directory, such as ``tables("sf0.01")``."""
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
