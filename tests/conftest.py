from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from starmart.jobs import JOBS
from starmart.operators.joins import HOT_KEY_SETTING
from starmart.session import build_session
from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from tests.tiny_tables import TINY_TABLES

# Simulate large-scale execution on small data: broadcast joins are disabled, hot keys are salted and shuffle
# partitions are not coalesced. The time zone has a large UTC offset and observes daylight saving time.
_CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    HOT_KEY_SETTING: "20",
}

# Disable the JVM's optimizing JIT compiler, whose overhead outweighs its benefit on thousands of tiny stages.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    path: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{_FAST_JIT_OPTIONS} -Dderby.stream.error.file={temp_dir / 'derby.log'}",
    }
    session = build_session("starmart tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster(spark) -> SparkSession:
    """Return a session configured to exercise the code paths for large datasets."""
    session = spark.newSession()
    for name, value in _CLUSTER_LIKE_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def datasets(spark, cluster, tmp_path_factory) -> dict[str, Dataset]:
    return {
        "sample": Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")),
        "odd": Dataset(
            cluster,
            write_tables(
                tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator().build()
            ),
        ),
        "tiny": Dataset(
            spark, write_tables(tmp_path_factory.mktemp("tiny"), TINY_TABLES)
        ),
        "empty": Dataset(spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="session")
def job_runs(request, datasets) -> Iterator[dict]:
    """Run the distinct ``(job, data)`` combinations of the selected tests concurrently and yield their futures."""

    def run_job(job: str, data: str) -> pa.Table:
        return JOBS[job](datasets[data].spark, datasets[data].path).toArrow()

    test_cases = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        key: pool.submit(run_job, *key)
        for key in dict.fromkeys((case["job"], case["data"]) for case in test_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs, job, data) -> pa.Table:
    return job_runs[job, data].result()


@pytest.fixture
def data_dir(datasets, data) -> str:
    return datasets[data].path
