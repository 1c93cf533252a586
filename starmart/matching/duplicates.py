"""Resolve duplicate product records, both within a product code and across codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import LAST_MODIFIED_COLUMN, PRODUCT_FIELDS
from starmart.functions.keys import brand_key
from starmart.functions.numbers import sum_of
from starmart.functions.rules import presence_flag
from starmart.functions.text import ascii_key
from starmart.operators.graph import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.reshape import unpivot_non_null
from starmart.plans.bronze import read_export_records
from starmart.plans.silver import (
    NAME_COLUMN,
    build_silver_from_export,
    get_usable_records,
)
from starmart.sources.scratch import materialize


def coalesce_records(usable_records: DataFrame, tiebreak_column: str) -> DataFrame:
    """Merge usable records into one row per code, taking the latest non-null value of each field.

    ``recovered_fields`` counts the fields backfilled from older records. All aggregates support partial
    aggregation before the shuffle, so a code can have any number of records.
    """
    fields = [field for field in PRODUCT_FIELDS if field != "code"]
    populated_count = sum_of(presence_flag(field) for field in fields)
    recency = F.col("recency")
    merged = (
        usable_records.withColumns(
            {
                "recency": F.struct(LAST_MODIFIED_COLUMN, tiebreak_column),
                "filled": populated_count,
            }
        )
        .groupBy("code")
        .agg(
            *(
                F.max_by(field, F.when(F.isnotnull(field), recency)).alias(field)
                for field in fields
            ),
            F.count("*").alias("record_count"),
            F.max_by("filled", recency).alias("filled_in_newest"),
        )
    )
    return merged.withColumn(
        "recovered_fields", populated_count - F.col("filled_in_newest")
    ).drop("filled_in_newest")


def cluster_duplicate_products(products: DataFrame) -> DataFrame:
    """Return products listed under multiple codes, each with its cluster's size and minimum code.

    Two products match if their codes differ only in leading zeros, or if they have the same brand key
    and name key; matches are transitive. Each product is linked only to the minimum code in its match
    group, so a group of any size needs just one edge per product.
    """
    empty = F.lit("")
    match_keys = {
        "code": F.nullif(F.ltrim("code", F.lit("0")), empty),
        "name": F.concat(
            brand_key("brands"), F.lit("|"), F.nullif(ascii_key(NAME_COLUMN), empty)
        ),
    }
    product_keys = materialize(unpivot_non_null(products, ["code"], "kind", match_keys))
    groups = product_keys.groupBy("kind", "value").agg(
        F.min("code").alias("first_code"), F.count("*").alias("size")
    )
    edges = lookup_join(
        product_keys,
        groups.filter(F.col("size") > 1),
        ["kind", "value"],
        spread_by="code",
        how="inner",
    )

    components = connected_components(
        edges.select(F.col("code").alias("a"), F.col("first_code").alias("b"))
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_code"), F.count("*").alias("cluster_size")
    )
    return lookup_join(components, clusters, ["component"], spread_by="node").select(
        F.col("node").alias("code"), "cluster_code", "cluster_size"
    )


def golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each product's export records into a single golden record.

    The silver layer keeps only the latest record, so it loses any fields an editor omitted from that record.
    """
    return coalesce_records(
        get_usable_records(read_export_records(spark, data_dir)), "row_id"
    )


def duplicate_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products in the export that were entered under multiple codes.

    Deduplicating by code misses these, so they are overcounted in every report.
    """
    return cluster_duplicate_products(build_silver_from_export(spark, data_dir))
