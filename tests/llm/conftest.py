"""Spark session fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from flowloom.llm.corpus import BROADCAST_BYTES_CONF_KEY
from flowloom.operators.skew import HEAVY_ROWS_CONF


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    """Return a session that forces large-corpus plans: broadcasts are disabled and keys with four or more rows are heavy."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF_KEY, -1)
    session.conf.set(HEAVY_ROWS_CONF, 3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(params=["spark", "large_scale_spark"])
def any_scale(request):
    return request.getfixturevalue(request.param)
