"""Nutrition aggregates, summary statistics and peer comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import NUTRIENTS, PLAUSIBLE_MAXIMUM
from starmart.functions.numbers import all_in_range, is_finite, null_if_out_of_range
from starmart.model import DIM_CATEGORY, DIM_COUNTRY, FACT, PRODUCT
from starmart.operators.joins import lookup_join
from starmart.operators.quantiles import cumulative_distribution, interpolated_quantile
from starmart.operators.reshape import stack_variants, unpivot_non_null
from starmart.plans.facts import YEAR_COLUMN, with_date
from starmart.sources.extracts import Extracts
from starmart.sources.mart import MartReader
from starmart.sources.scratch import materialize

PERCENTILES = (1, 25, 50, 75, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

_CUBE_MEANS = {"avg_sugars": "sugars_100g", "avg_salt": "salt_100g"}
_PEER_GROUPS = {"category": "category_id", "brand": "brand_id"}


def dashboard_cube(mart: MartReader) -> DataFrame:
    """Build a cube of product counts, distinct brands and mean plausible sugars and salt by country, category and grade.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for country, 2 for category and 1 for grade. Products
    are pre-aggregated by brand within each cell, so only those aggregates are expanded into the eight grouping sets.
    """
    amounts = {
        metric: null_if_out_of_range(name, PLAUSIBLE_MAXIMUM[name])
        for metric, name in _CUBE_MEANS.items()
    }
    brand_totals = (
        mart.read(PRODUCT)
        .groupBy("country_id", "category_id", "nutriscore_grade", "brand_id")
        .agg(
            F.count("*").alias("products"),
            *(
                F.sum(amount).alias(f"{metric}_sum")
                for metric, amount in amounts.items()
            ),
            *(
                F.count(amount).alias(f"{metric}_count")
                for metric, amount in amounts.items()
            ),
        )
    )
    for table in (DIM_COUNTRY, DIM_CATEGORY):
        brand_totals = lookup_join(
            brand_totals, mart.read(table), [table.id_column], spread_by="brand_id"
        )
    dimensions = ["country_code", "category_code", "nutriscore_grade"]
    cube = brand_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.sum("products").alias("products"),
        F.count_distinct("brand_id").alias("brands"),
        *(
            F.try_divide(F.sum(f"{metric}_sum"), F.sum(f"{metric}_count")).alias(metric)
            for metric in amounts
        ),
    )
    return cube.select("total_level", *dimensions, "products", "brands", *amounts)


def category_statistics(mart: MartReader) -> DataFrame:
    """Compute count, min, max, mean and exact median and p90 of plausible values per category and nutrient."""
    products = lookup_join(
        mart.read(PRODUCT),
        mart.read(DIM_CATEGORY),
        ["category_id"],
        spread_by="product_id",
        how="inner",
    )
    plausible_amounts = {
        name: null_if_out_of_range(name, PLAUSIBLE_MAXIMUM[name]) for name in NUTRIENTS
    }
    group_keys = ["category_code", "nutrient"]
    distribution = cumulative_distribution(
        unpivot_non_null(products, ["category_code"], "nutrient", plausible_amounts),
        group_keys,
    )
    return distribution.groupBy(group_keys).agg(
        F.sum("rows").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.sum("mass") / F.sum("rows")).alias("mean_value"),
        interpolated_quantile(0.5).alias("median_value"),
        interpolated_quantile(0.9).alias("p90_value"),
    )


def sugar_ranks(mart: MartReader) -> DataFrame:
    """Rank each product by sugars within its category and its brand, and include each group's size and mean.

    Ranks are computed once per distinct value and joined back, to avoid sorting a whole group in one task.
    """
    products = mart.read(PRODUCT).filter(all_in_range(["sugars_100g"]))
    peer_columns = {name: [id_column] for name, id_column in _PEER_GROUPS.items()}
    peer_values = products.select(
        stack_variants("peers", ["peer_id"], peer_columns),
        F.col("sugars_100g").alias("value"),
    ).dropna()
    peer_ranks = materialize(
        cumulative_distribution(peer_values, ["peers", "peer_id"]).select(
            "peers",
            "peer_id",
            "value",
            (F.col("rows_total") - F.col("rows_running") + 1).alias("rank"),
            "rows_total",
            (F.col("mass_total") / F.col("rows_total")).alias("mean"),
        )
    )
    output_columns = ["product_code", "sugars_100g"]
    for name, id_column in _PEER_GROUPS.items():
        metric_columns = [f"{name}_rank", f"{name}_products", f"{name}_avg_sugars"]
        rank_lookup = (
            peer_ranks.filter(F.col("peers") == name)
            .drop("peers")
            .toDF(id_column, "sugars_100g", *metric_columns)
        )
        products = lookup_join(
            products, rank_lookup, [id_column, "sugars_100g"], spread_by="product_id"
        )
        output_columns += metric_columns
    return products.select(output_columns)


def yearly_percentiles(mart: MartReader) -> DataFrame:
    """Compute approximate percentiles of each nutrient's finite values for each year in the fact table."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    finite_amounts = {name: F.when(is_finite(name), F.col(name)) for name in NUTRIENTS}
    facts = with_date(mart.read(FACT), mart).withColumns(finite_amounts)
    yearly_stats = facts.groupBy(F.year("date_value").alias(YEAR_COLUMN)).agg(
        *(F.count(name).alias(f"{name}_count") for name in NUTRIENTS),
        *(
            F.percentile_approx(name, probabilities, _PERCENTILE_ACCURACY).alias(name)
            for name in NUTRIENTS
        ),
    )
    metric_columns = {name: [f"{name}_count", name] for name in NUTRIENTS}
    nutrient_stats = yearly_stats.select(
        YEAR_COLUMN,
        stack_variants("nutrient", ["value_count", "values"], metric_columns),
    )
    percentiles = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "values")
    ).alias("pct", "approx_value")
    return nutrient_stats.select("*", percentiles).select(
        YEAR_COLUMN, "nutrient", "pct", "value_count", "approx_value"
    )


def nutrition_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored star schema by country, category and grade for the dashboard.

    Distinct brand counts are not additive, so every subtotal is precomputed here.
    """
    return dashboard_cube(Extracts(spark, data_dir))


def category_nutrient_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics per category and nutrient.

    Provides a baseline for new entries. Implausible amounts are excluded so that they do not distort it.
    """
    return category_statistics(Extracts(spark, data_dir))


def sugar_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product by sugar content within its category and its brand.

    Rank 1 has the most sugar, and ties share a rank. Products with a missing or out-of-range amount are
    excluded.
    """
    return sugar_ranks(Extracts(spark, data_dir))


def approx_nutrient_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate yearly percentiles per nutrient, for monitoring drift and reviewing anomaly bounds.

    Out-of-range values are intentionally included. Every estimate is a value present in the data.
    """
    return yearly_percentiles(Extracts(spark, data_dir))
