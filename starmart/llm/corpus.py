"""Shared helpers for operators that process a table of documents."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.scratch import create_application_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def text_or_empty(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def total_text_bytes(texts: DataFrame) -> int:
    """Estimate the in-memory size of the ids and texts, used to split work into chunks that fit in a task."""
    return texts.agg(F.sum(F.octet_length("text").cast("long") + 16)).first()[0] or 0


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the Python workers so they can import it when only the driver has the source."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        archive_path = create_application_folder(spark, "code") / "starmart-workers.zip"
        archive_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.uri())
        _shipped_contexts.add(spark.sparkContext)
