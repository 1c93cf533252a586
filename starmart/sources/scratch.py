"""Scratch storage in the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder shared by all executors. It lives until the enclosing ``scratch_scope`` or the application ends."""
    folder = create_application_folder(spark, label)
    _scoped_folders.get([]).append(folder)
    return str(folder)


def create_application_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder shared by all executors. It lives until the application ends."""
    return TemporaryFolder(spark, _get_scratch_root(spark), f"starmart-{label}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so long-running jobs do not leak storage."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it is computed only once.

    Unlike a cache, this survives executor loss and gives downstream reads column pruning and accurate size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"
