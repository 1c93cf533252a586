from __future__ import annotations

import random

import pytest
from pyspark.sql import SparkSession

from starmart.llm.sharding import HOP_BITS_SETTING


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


@pytest.fixture(params=["one hop", "several hops"])
def sharded(request, spark) -> SparkSession:
    """Return a session that routes hashes to shards in one hop or, as on a very large corpus, in multiple hops."""
    session = spark.newSession()
    if request.param == "several hops":
        session.conf.set(HOP_BITS_SETTING, "2")
    return session
