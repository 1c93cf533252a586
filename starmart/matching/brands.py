"""Brand matching: spelling variants that share a normalized key, and typos that produce different keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import brand_key, brand_name
from starmart.operators.graph import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import most_frequent
from starmart.operators.typos import find_single_edit_pairs
from starmart.plans.silver import build_silver_from_export
from starmart.sources.scratch import materialize

# For shorter keys, a one-character difference usually means a different brand rather than a typo.
MIN_TYPO_KEY_LENGTH = 5


def find_canonical_spellings(products: DataFrame) -> DataFrame:
    """Return the brand keys that have multiple spellings, each with the spelling used by the most products."""
    spellings = (
        products.groupBy("brands").count().withColumn("brand_key", brand_key("brands"))
    )
    key_stats = spellings.groupBy("brand_key").agg(
        F.count("brand_key").alias("spellings"),
        F.sum("count").alias("products"),
        most_frequent("brands", "count").alias("top_spelling"),
        F.max("count").alias("top_products"),
    )
    return key_stats.filter(F.col("spellings") > 1)


def count_products_per_brand(products: DataFrame) -> DataFrame:
    """Count ``products`` per brand dimension member, materializing the result for reuse."""
    name_counts = products.groupBy(brand_name("brands").alias("name")).count()
    brand_counts = name_counts.groupBy(brand_key("name").alias("brand_key")).agg(
        F.sum("count").alias("products")
    )
    return materialize(brand_counts).filter(F.isnotnull("brand_key"))


def find_typo_pairs(brands: DataFrame) -> DataFrame:
    """Return pairs of brand keys (``a``, ``b``) with an edit distance of 1."""
    return find_single_edit_pairs(
        brands.filter(F.length("brand_key") >= MIN_TYPO_KEY_LENGTH), "brand_key"
    )


def cluster_aliases(brands: DataFrame) -> DataFrame:
    """Cluster brands transitively linked by typos, using the key with the most products as ``main_key``."""
    components = connected_components(find_typo_pairs(brands)).withColumnRenamed(
        "node", "brand_key"
    )
    # Force a sort-merge join: nearly every brand may have a label, and labels repeat, so file size understates memory use.
    labelled = brands.join(components.hint("merge"), "brand_key", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "brand_key"))
    clusters = labelled.groupBy("component").agg(
        most_frequent("brand_key", "products").alias("main_key"),
        F.count("*").alias("cluster_keys"),
        F.sum("products").alias("cluster_products"),
    )
    return lookup_join(labelled, clusters, ["component"], spread_by="brand_key").drop(
        "component"
    )


def brand_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's brand keys that have multiple spellings, with a suggested display name.

    Lets an editor confirm that the spellings are the same brand and pick a better name than the one that sorts first.
    """
    return find_canonical_spellings(build_silver_from_export(spark, data_dir))


def brand_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of brands in the export whose keys differ by a single edit.

    Keys normalize case and accents but not typos. An edit is a one-character insertion, deletion or substitution.
    """
    return find_typo_pairs(
        count_products_per_brand(build_silver_from_export(spark, data_dir))
    ).toDF("brand_key_a", "brand_key_b", "edit_type")


def brand_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand in the export to the canonical brand of its typo cluster.

    Group by ``main_key`` to roll misspellings up to the canonical brand in reports.
    """
    return cluster_aliases(
        count_products_per_brand(build_silver_from_export(spark, data_dir))
    )
