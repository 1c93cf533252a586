"""Incrementally merge batches of edits into a Silver table without reloading the export."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import LAST_MODIFIED_COLUMN
from starmart.plans.silver import (
    ATTRIBUTES,
    build_silver_from_export,
    get_latest_products,
)
from starmart.sources.extracts import Extracts
from starmart.sources.filesystem import Location
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.scratch import materialize, create_scratch_folder
from starmart.sources.table import DENSE_CODEC, Table, hash_bucket_expr, output_table


class MergedSilver:
    """A Silver table, partitioned by code, that combines an export with incremental edits.

    The latest record per code is kept. On a tie, edits take precedence over the export and later edits
    over earlier ones, so merges are idempotent and independent of batch order.
    """

    def __init__(self, table: Table):
        self._products = KeyedTable(
            table, ["code"], [LAST_MODIFIED_COLUMN, "is_edit", "origin_id"]
        )

    def load_export(self, products: DataFrame) -> None:
        """Load an export's Silver products, one per code. The input is read twice, so materialize it first."""
        self._products.load(_with_origin(products, "row_id", is_edit=False))

    def merge_edits(self, edits: DataFrame) -> None:
        """Atomically upsert a batch of raw edits."""
        self._products.upsert(
            _with_origin(
                get_latest_products(edits, ["edit_id"]), "edit_id", is_edit=True
            )
        )

    def read(self) -> DataFrame:
        """Return one row per product; ``origin`` and ``origin_id`` identify the source export row or edit."""
        origin = F.when(F.col("is_edit"), "edit").otherwise("export")
        return self._products.read().select(
            "code", origin.alias("origin"), "origin_id", *ATTRIBUTES
        )


def monthly_batches(edits: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of edits per publication month. The feed is read once and staged in monthly partitions."""
    spark = edits.sparkSession
    staging_dir = Location(spark, create_scratch_folder(spark, "months")) / "edits"
    month = F.trunc(F.col("published_at").cast("date"), "month")
    edits.withColumn("month", month).write.parquet(
        str(staging_dir), partitionBy="month"
    )
    for name in staging_dir.names():
        if name.startswith("month="):
            yield spark.read.schema(edits.schema).parquet(str(staging_dir / name))


def silver_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    exported: DataFrame | None = None,
) -> DataFrame:
    """Load the export into Silver, merge the edit feed month by month and return the final table.

    Each month is one commit, so an interrupted merge leaves the previous month's snapshot readable. Pass
    ``exported`` to reuse Silver products already materialized from the export.
    """
    silver = MergedSilver(
        output_table(
            spark,
            location,
            "silver_merged",
            hash_bucket_expr(spark, "code"),
            DENSE_CODEC,
        )
    )
    silver.load_export(
        materialize(build_silver_from_export(spark, data_dir))
        if exported is None
        else exported
    )
    for batch in monthly_batches(Extracts(spark, data_dir).edits()):
        silver.merge_edits(batch)
    return silver.read()


def _with_origin(products: DataFrame, id_column: str, is_edit: bool) -> DataFrame:
    return products.select(
        "code",
        F.lit(is_edit).alias("is_edit"),
        F.col(id_column).alias("origin_id"),
        *ATTRIBUTES,
    )
