"""Derive the product-tag bridge table, category hierarchy and country name mapping from the full tag lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.functions.text import ascii_key, first_tag
from starmart.model import CATEGORY, COUNTRY
from starmart.operators.graph import roll_up_forest
from starmart.operators.ranking import most_frequent
from starmart.operators.reshape import stack_variants, explode_non_null
from starmart.plans.silver import build_silver_from_export
from starmart.sources.extracts import Extracts
from starmart.sources.scratch import materialize
from starmart.sources.table import output_table

_TAG_KEYS = {CATEGORY: keys.category_code, COUNTRY: keys.country_code}


def tag_bridge(products: DataFrame) -> DataFrame:
    """Return one row per product and distinct valid category or country, with the tag's first position in its list.

    Products are partitioned by code right after deduplication, so removing duplicate tags then needs no shuffle.
    """
    tag_lists = products.select(
        "code",
        stack_variants(
            "tag_type", ["tags"], {dim.name: [dim.source] for dim in _TAG_KEYS}
        ),
    )
    tags = tag_lists.select(
        "code", "tag_type", F.posexplode(F.split("tags", ",")).alias("place", "tag")
    )
    tag_key = F.coalesce(
        *(
            F.when(F.col("tag_type") == dim.name, to_key("tag"))
            for dim, to_key in _TAG_KEYS.items()
        )
    )
    valid_tags = tags.withColumn("tag_key", explode_non_null(tag_key))
    return valid_tags.groupBy("code", "tag_type", "tag_key").agg(
        (F.min("place") + 1).alias("tag_position")
    )


def build_category_hierarchy(products: DataFrame) -> DataFrame:
    """Return each category's parent, root and depth, with counts of products whose tag list ends at or below it.

    Tag lists are ordered from general to specific, so a category's parent is the tag that most often directly
    precedes it. Root, depth and subtree count are null where the inferred parents form a cycle.
    """
    tag_lists = products.groupBy(CATEGORY.source).count()
    codes = F.transform(F.split(CATEGORY.source, ","), keys.category_code)
    paths = tag_lists.select(
        "count", F.array_compact(F.array_distinct(codes)).alias("path")
    )
    path_nodes = paths.select(
        "*", F.posexplode_outer("path").alias("place", "node")
    ).filter(F.isnotnull("node"))
    direct_count = F.when(
        F.col("place") == F.size("path") - 1, F.col("count")
    ).otherwise(0)
    edge_counts = path_nodes.groupBy(
        "node", F.get("path", F.col("place") - 1).alias("parent")
    ).agg(F.sum("count").alias("votes"), F.sum(direct_count).alias("weight"))
    nodes = materialize(
        edge_counts.groupBy("node").agg(
            most_frequent("parent", "votes").alias("parent"),
            F.sum("weight").alias("weight"),
        )
    )
    return nodes.join(roll_up_forest(nodes), "node").select(
        F.col("node").alias("category_code"),
        F.col("parent").alias("parent_code"),
        F.col("root").alias("root_code"),
        F.col("depth").cast("int"),
        F.col("weight").alias("own_products"),
        F.col("subtree_weight").alias("subtree_products"),
    )


def map_country_names_to_codes(export: DataFrame) -> DataFrame:
    """Map each free-text country name to the country code it most often appears with."""
    pairs = export.groupBy(
        first_tag("countries").alias("name"), first_tag(COUNTRY.source).alias("tag")
    ).count()
    grouped = pairs.groupBy(
        ascii_key("name").alias("country_name"), keys.country_code("tag").alias("code")
    )
    is_usable = (F.col("country_name") != "") & F.isnotnull("code")
    pair_counts = grouped.agg(F.sum("count").alias("rows")).withColumn(
        "rows", F.when(is_usable, F.col("rows"))
    )
    return (
        pair_counts.filter(F.col("rows") > 0)
        .groupBy("country_name")
        .agg(
            most_frequent("code", "rows").alias("country_code"),
            F.max("rows").alias("agreeing_rows"),
            F.sum("rows").alias("total_rows"),
        )
    )


def product_tag_bridge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the bridge table that links each product in the export to all its categories and countries.

    The star schema stores only the first tag of each list, which corresponds to ``tag_position`` 1.
    """
    return output_table(spark, location, "bridge_product_tag").replace(
        tag_bridge(build_silver_from_export(spark, data_dir))
    )


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the category hierarchy from the export's tag lists and roll up product counts.

    The export has no taxonomy, so the hierarchy can only be inferred from tag order.
    """
    return build_category_hierarchy(build_silver_from_export(spark, data_dir))


def country_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from country names to codes, for files that have only the free-text column.

    The mapping is derived from rows that have both. The ratio of ``agreeing_rows`` to ``total_rows`` gives
    each entry's confidence.
    """
    return map_country_names_to_codes(Extracts(spark, data_dir).export())
