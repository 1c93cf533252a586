"""Publish a mart as plain Parquet directories that can be read without this library."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import STAR_TABLES, TableSpec
from starmart.operators.concurrent import map_concurrently
from starmart.operators.reshape import union_all
from starmart.plans.products import upsert_products
from starmart.sources.extracts import Extracts
from starmart.sources.filesystem import Location
from starmart.sources.mart import Mart
from starmart.sources.scratch import materialize


def release_mart(mart: Mart, release_dir: str) -> None:
    """Publish the current snapshot of each table to ``<release_dir>/<table>``.

    All tables are staged first, then renamed into place, referenced tables first. Each table's previous
    release is moved to ``_earlier`` beforehand for a retention job to delete, so a table directory never
    mixes files from two releases. After an interruption it may be missing until the release is rerun.
    """
    target = Location(mart.spark, release_dir)
    release_id = uuid.uuid4().hex
    staging_dir = target / "_drafts" / release_id
    archive_dir = target / "_earlier" / release_id
    if any((target / spec.name / "_commits").exists() for spec in mart.layout):
        raise FileExistsError(f"{release_dir} holds a mart, not a release of one")
    map_concurrently(
        mart.spark,
        mart.layout,
        lambda spec: mart.read(spec).write.parquet(str(staging_dir / spec.name)),
    )
    for spec in mart.layout:
        if (target / spec.name).exists():
            archive_dir.make_folder()
            (target / spec.name).move_to(archive_dir / spec.name)
        (staging_dir / spec.name).move_to(target / spec.name)


def mart_plain_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish a copy of the stored star schema, apply the edit feed and republish to the same directories.

    Returns statistics for each table after each release, as seen by a plain Parquet reader. If no stale
    rows remain, ``row_count`` equals ``distinct_ids``.
    """
    extracts = Extracts(spark, data_dir)
    mart = Mart(spark, location).start_from(extracts)
    release_dir = f"{mart.location}/release"

    def release_and_compute_stats(release_no: int) -> DataFrame:
        release_mart(mart, release_dir)
        stats = union_all(
            _compute_table_stats(spark, release_dir, spec) for spec in STAR_TABLES
        )
        return materialize(stats.select(F.lit(release_no).alias("release_no"), "*"))

    initial_stats = release_and_compute_stats(1)
    upsert_products(mart, extracts.edits())
    return initial_stats.union(release_and_compute_stats(2))


def _compute_table_stats(
    spark: SparkSession, release_dir: str, spec: TableSpec
) -> DataFrame:
    df = spark.read.parquet(f"{release_dir}/{spec.name}")
    return df.agg(
        F.lit(spec.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(spec.id_column).alias("distinct_ids"),
        F.count_distinct(spec.natural_key).alias("distinct_keys"),
        F.lit(",".join(sorted(df.columns))).alias("column_names"),
    )
