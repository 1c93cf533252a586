"""Catalogue data quality scorecards by dimension member, missing-field pattern and week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.rules import is_anomalous
from starmart.model import BRAND, CATEGORY, COUNTRY
from starmart.operators.reshape import stack_variants
from starmart.plans.silver import (
    PRESENCE_FLAG_FIELDS,
    enrich_products,
    build_silver_from_export,
)

TREND_WEEKS = 4


def build_member_scorecard(silver: DataFrame) -> DataFrame:
    """Aggregate completeness and anomalies of enriched products by brand, country and category, including null keys."""
    member_keys = {
        dimension.name: [dimension.key_column]
        for dimension in (BRAND, COUNTRY, CATEGORY)
    }
    unpivoted = _with_anomaly_flag(silver).select(
        stack_variants("dimension", ["member_key"], member_keys),
        "completeness_score",
        "is_anomalous",
    )
    product_count, avg_completeness, anomalous_count = _quality_aggregates()
    complete_count = F.count_if(F.col("completeness_score") == 1).alias(
        "complete_products"
    )
    return unpivoted.groupBy("dimension", "member_key").agg(
        product_count, avg_completeness, complete_count, anomalous_count
    )


def count_missing_field_patterns(silver: DataFrame) -> DataFrame:
    """Return the count and ``share`` of scored products for each combination of presence flags."""
    patterns = silver.groupBy(*PRESENCE_FLAG_FIELDS, "completeness_score").agg(
        F.count("*").alias("products")
    )
    # The unpartitioned window is safe: five flags produce at most 32 rows.
    share = F.col("products") / F.sum("products").over(Window.partitionBy())
    return patterns.select(
        *PRESENCE_FLAG_FIELDS, "products", "completeness_score", share.alias("share")
    )


def compute_weekly_trend(silver: DataFrame) -> DataFrame:
    """Aggregate enriched product quality by last-modified week (Monday to Sunday), with a rolling anomaly rate."""
    dated_products = _with_anomaly_flag(silver).filter(F.isnotnull("date_value"))
    weekly_metrics = dated_products.groupBy(
        F.trunc("date_value", "week").alias("week_start")
    ).agg(*_quality_aggregates())
    # The unpartitioned windows are safe: there is one row per week, regardless of catalogue size.
    week_window = Window.orderBy(F.unix_date("week_start"))
    rolling_window = week_window.rangeBetween(-7 * (TREND_WEEKS - 1), Window.currentRow)
    return weekly_metrics.select(
        "*",
        (
            F.sum("anomalous_products").over(rolling_window)
            / F.sum("products").over(rolling_window)
        ).alias("anomaly_rate_4w"),
        F.sum("products").over(week_window).alias("running_products"),
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the export's completeness and anomalies per brand, country and category.

    Shows where contributors are most needed. Every product is counted once in each of the three dimensions.
    """
    return build_member_scorecard(
        enrich_products(build_silver_from_export(spark, data_dir))
    )


def completeness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export products by their combination of missing name, brand, category, country and nutrients.

    An average score hides whether missing values are scattered or come from one type of sparse record.
    """
    return count_missing_field_patterns(
        enrich_products(build_silver_from_export(spark, data_dir))
    )


def quality_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly product update counts and quality metrics for the export.

    A bad bulk import shows up as an outlier week. The rolling rate spans four calendar weeks, including
    weeks with no updates.
    """
    return compute_weekly_trend(
        enrich_products(build_silver_from_export(spark, data_dir))
    )


def _with_anomaly_flag(silver: DataFrame) -> DataFrame:
    return silver.withColumn("is_anomalous", is_anomalous())


def _quality_aggregates() -> tuple[Column, Column, Column]:
    return (
        F.count("*").alias("products"),
        F.avg("completeness_score").alias("avg_completeness"),
        F.count_if("is_anomalous").alias("anomalous_products"),
    )
