"""Data profiling for the raw export: column statistics and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import blank_to_null
from starmart.operators.ranking import most_frequent
from starmart.operators.reshape import create_labels_df, stack_variants, union_all
from starmart.plans.bronze import read_export_records
from starmart.sources.extracts import Extracts

JOIN_KEY_FIELDS = ("code", "brands", "countries_tags", "categories_tags")

# Pre-merge sketches in this many groups so that no single task merges the sketches of every partition.
_MERGE_GROUPS = 256


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, blank and distinct counts, max length and most frequent value in one scan."""
    values = df.select(
        stack_variants(
            "column_name", ["value"], {name: [F.trim(f"`{name}`")] for name in columns}
        )
    )
    value_counts = values.groupBy("column_name", "value").agg(
        F.count("*").alias("rows")
    )
    all_columns = create_labels_df(df.sparkSession, "column_name", columns).withColumn(
        "rows", F.lit(0)
    )
    value, count = F.col("value"), F.col("rows")
    is_filled = value != ""
    value_stats = union_all([value_counts, all_columns]).withColumns(
        {
            "filled": F.when(is_filled, value),
            "filled_rows": F.when(is_filled, count).otherwise(0),
        }
    )
    return value_stats.groupBy("column_name").agg(
        F.sum(F.when(value.isNull(), count)).alias("null_rows"),
        F.sum(F.when(value == "", count).otherwise(0)).alias("blank_rows"),
        F.sum("filled_rows").alias("filled_rows"),
        F.count("filled").alias("distinct_values"),
        F.max(F.length("filled")).alias("max_length"),
        most_frequent("filled", "filled_rows").alias("top_value"),
        F.nullifzero(F.max("filled_rows")).alias("top_rows"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return every value that occurs in at least ``min_share`` of the rows, and none below half that share.

    Builds fixed-size frequent-item sketches in one scan without shuffling raw values. A sketch tracking
    k items has a count error below 3.5 / k of the rows; k is chosen to keep this under ``min_share / 4``.
    """
    max_items_tracked = math.ceil(16 / min_share)
    share_threshold = 0.75 * min_share
    sketch_aggs = [
        F.expr(f"approx_top_k_accumulate(`{name}`, {max_items_tracked})").alias(name)
        for name in columns
    ]
    sketches = (
        df.withColumns({name: blank_to_null(name) for name in columns})
        .withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(F.count("*").alias("_rows"), *sketch_aggs)
    )
    column_sketches = sketches.select(
        "_rows",
        stack_variants("column_name", ["sketch"], {name: [name] for name in columns}),
    )
    top_k = column_sketches.groupBy("column_name").agg(
        F.sum("_rows").alias("_rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(2 / min_share)}) AS items"
        ),
    )
    items = top_k.select(
        "column_name", F.inline("items").alias("key_value", "approx_rows"), "_rows"
    )
    return items.filter(
        F.isnotnull("key_value")
        & (F.col("approx_rows") >= F.col("_rows") * share_threshold)
    ).drop("_rows")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the raw export.

    Useful as a first check on a new export. Values are trimmed and compared as exact strings, and
    all counts are exact.
    """
    export = Extracts(spark, data_dir).export().drop("row_id")
    return profile_text_columns(export, export.columns)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among the raw export's codes, brands and tag lists, such as placeholder barcodes.

    Cheap enough to run before every load. The error in ``approx_rows`` is below 0.1% of the export's
    row count.
    """
    return find_heavy_hitters(read_export_records(spark, data_dir), JOIN_KEY_FIELDS)
