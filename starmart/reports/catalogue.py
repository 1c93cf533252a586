"""Catalogue reports by brand, country and nutrition grade.

Products are pre-aggregated by id before joining a dimension to avoid skew: a dominant brand or country
is reduced to one row before the join shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import DIM_BRAND, DIM_COUNTRY, DIM_TIME, PRODUCT
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_per_key
from starmart.sources.extracts import Extracts
from starmart.sources.mart import MartReader

TOP_N = 10

# An HLL sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def top_brands(mart: MartReader, limit: int = TOP_N) -> DataFrame:
    """Return the top brand names by descending product count, breaking ties by ascending name."""
    counts_by_id = (
        mart.read(PRODUCT)
        .groupBy("brand_id")
        .count()
        .join(mart.read(DIM_BRAND), "brand_id")
    )
    counts_by_name = counts_by_id.groupBy("brand_name").agg(
        F.sum("count").alias("nb_products")
    )
    return counts_by_name.orderBy(
        F.desc("nb_products"), F.asc_nulls_last("brand_name")
    ).limit(limit)


def grade_by_country(mart: MartReader) -> DataFrame:
    """Count products by country and stored nutrition grade, listing each country's most common grade first."""
    counts_by_id = mart.read(PRODUCT).groupBy("country_id", "nutriscore_grade").count()
    with_country = counts_by_id.join(mart.read(DIM_COUNTRY), "country_id")
    totals = with_country.groupBy("country_code", "nutriscore_grade").agg(
        F.sum("count").alias("total")
    )
    return totals.orderBy("country_code", F.desc("total"), "nutriscore_grade")


def top_sugars(mart: MartReader, limit: int = TOP_N) -> DataFrame:
    """Return the top products by sugars per 100 g, including out-of-range values and breaking ties by ascending code."""
    products = mart.read(PRODUCT).select("product_code", "product_name", "sugars_100g")
    return (
        products.filter(F.isnotnull("sugars_100g"))
        .orderBy(F.desc("sugars_100g"), "product_code")
        .limit(limit)
    )


def leading_brands(mart: MartReader, limit: int = TOP_N) -> DataFrame:
    """Return each country's top brands by product count, with their ``share`` of its branded products."""
    counts_by_id = mart.read(PRODUCT).groupBy("country_id", "brand_id").count()
    with_country = lookup_join(
        counts_by_id,
        mart.read(DIM_COUNTRY),
        ["country_id"],
        spread_by="brand_id",
        how="inner",
    )
    brand_counts = (
        with_country.join(mart.read(DIM_BRAND), "brand_id")
        .groupBy("country_code", *DIM_BRAND.columns)
        .agg(F.sum("count").alias("nb_products"))
    )
    country_totals = brand_counts.groupBy("country_code").agg(
        F.sum("nb_products").alias("branded")
    )
    sort_order = [F.desc("nb_products"), "brand_key", "brand_id"]
    ranked_brands = top_per_key(
        brand_counts, ["country_code"], sort_order, limit, "brand_rank"
    )
    share = (F.col("nb_products") / F.col("branded")).alias("share")
    return ranked_brands.join(country_totals, "country_code").select(
        "country_code", "brand_rank", "brand_key", "brand_name", "nb_products", share
    )


def brand_variety(mart: MartReader) -> DataFrame:
    """Return product counts and approximate distinct brand counts per country and last-modified year.

    A null year marks the all-years total, which merges the yearly sketches so products are scanned only once.
    """
    products = mart.read(PRODUCT)
    for table in (DIM_COUNTRY, DIM_TIME):
        members = mart.read(table).select(table.id_column, table.natural_key)
        products = lookup_join(
            products, members, [table.id_column], spread_by="product_id", how="inner"
        )
    yearly = products.groupBy(
        "country_code", F.year("date_value").alias("change_year")
    ).agg(
        F.count("*").alias("products"),
        F.hll_sketch_agg("brand_id", _SKETCH_BITS).alias("brands"),
    )
    return yearly.groupingSets(
        [["country_code", "change_year"], ["country_code"]],
        "country_code",
        "change_year",
    ).agg(
        F.sum("products").alias("products"),
        F.hll_sketch_estimate(F.hll_union_agg("brands")).alias("approx_brands"),
    )


def report_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten brands by product count in the stored mart.

    Dimension members with the same display name are combined. Products without a known brand are excluded.
    """
    return top_brands(Extracts(spark, data_dir))


def report_grade_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of nutrition grades in each country.

    Ungraded products form their own group. Products without a known country are excluded.
    """
    return grade_by_country(Extracts(spark, data_dir))


def report_top_sugars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by sugars per 100 g.

    Amounts above 100 g are included, so the report also helps detect data entry errors.
    """
    return top_sugars(Extracts(spark, data_dir))


def top_brands_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten brands by product count in each country.

    Shows market concentration. Ranks are unique within a country; ties are broken by ascending brand key.
    """
    return leading_brands(Extracts(spark, data_dir))


def approx_brands_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct brands in each country, per year and across all years.

    Measures brand variety without the shuffle of an exact distinct count. Product counts are exact.
    """
    return brand_variety(Extracts(spark, data_dir))
