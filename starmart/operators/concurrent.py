"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, items: Sequence[Item], job: Callable[[Item], Result]
) -> list[Result]:
    """Run ``job`` on a small number of items, one thread each, so that small stages do not leave the cluster idle.

    Returns the results in input order. Exceptions are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
