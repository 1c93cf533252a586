"""Nutrition anomaly detection: rule violations, salt and sodium diagnostics, and statistical outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import RECIPE_NUTRIENTS
from starmart.functions.numbers import any_of, is_finite, null_if_out_of_range
from starmart.functions.rules import (
    RATIO_RULE,
    RULES,
    SALT_PER_SODIUM,
    salt_sodium_ratio,
)
from starmart.model import PRODUCT
from starmart.operators.joins import lookup_join
from starmart.operators.quantiles import cumulative_distribution, nearest_rank_quantile
from starmart.operators.reshape import stack_variants, unpivot_non_null
from starmart.plans.silver import build_silver_from_export
from starmart.sources.extracts import Extracts
from starmart.sources.scratch import materialize
from starmart.sources.table import output_table

# Outliers lie more than this many interquartile ranges outside Q1 or Q3, in categories with a large enough sample.
IQR_MULTIPLIER = 3
MIN_CATEGORY_VALUES = 20
_TOLERANCE = 1e-6


def find_rule_violations(products: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per product and violated rule, with the ``observed`` value and the violated bound."""
    checks = {
        rule.name: [rule.observed(), F.lit(rule.low), F.lit(rule.high)]
        for rule in RULES
    }
    evaluated = products.select(
        "code",
        *extra_columns,
        stack_variants("rule_name", ["observed", "low", "high"], checks),
    )
    observed = F.col("observed")
    low = F.col("low")
    high = F.col("high")
    return evaluated.filter(~observed.between(low, high)).select(
        "code",
        "rule_name",
        *extra_columns,
        observed,
        F.when(observed < low, "below").otherwise("above").alias("side"),
        F.when(observed < low, low).otherwise(high).alias("limit_value"),
    )


def propose_salt_sodium_corrections(products: DataFrame) -> DataFrame:
    """Return a ``diagnosis`` and proposed values for products with missing or inconsistent salt or sodium.

    Errors are classified by the salt-to-sodium ratio they produce: the accepted range of 0.8 to 1.2 is
    scaled by 1/1000 or 1000 for values in milligrams, or divided by 2.5 squared for swapped values.
    """
    salt = F.col("salt_100g")
    sodium = F.col("sodium_100g")
    ratio = salt_sodium_ratio()
    null_value = F.lit(None).cast("double")
    cases = {
        "salt_missing": (salt.isNull(), sodium * SALT_PER_SODIUM, sodium),
        "sodium_missing": (sodium.isNull(), salt, salt / SALT_PER_SODIUM),
        "sodium_in_mg": (ratio.between(0.0008, 0.0012), salt, sodium / 1000),
        "salt_in_mg": (ratio.between(800, 1200), salt / 1000, sodium),
        "swapped": (ratio.between(0.128, 0.192), sodium, salt),
        "unexplained": (F.lit(True), null_value, null_value),
    }
    proposals = [
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("diagnosis"),
                new_salt.alias("proposed_salt"),
                new_sodium.alias("proposed_sodium"),
            ),
        )
        for name, (condition, new_salt, new_sodium) in cases.items()
    ]
    is_invalid = any_of((value < 0) | ~is_finite(value) for value in (salt, sodium))
    candidates = products.filter(
        ~is_invalid & ((salt.isNull() != sodium.isNull()) | RATIO_RULE.fires())
    )
    return candidates.withColumn("proposal", F.coalesce(*proposals)).select(
        "product_code", "proposal.*"
    )


def find_nutrient_outliers(products: DataFrame) -> DataFrame:
    """Return IQR outliers among in-range nutrient amounts, with their category's exact quartiles ``q1`` and ``q3``."""
    group_keys = ["category_id", "nutrient"]
    valid_values = {name: null_if_out_of_range(name) for name in RECIPE_NUTRIENTS}
    amounts = unpivot_non_null(
        products.dropna(subset="category_id"),
        ["product_code", "category_id"],
        "nutrient",
        valid_values,
    )
    distribution = cumulative_distribution(amounts, group_keys).filter(
        F.col("rows_total") >= MIN_CATEGORY_VALUES
    )
    quartiles = distribution.groupBy(group_keys).agg(
        nearest_rank_quantile(0.25).alias("q1"), nearest_rank_quantile(0.75).alias("q3")
    )

    amount = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = (q3 - q1) * IQR_MULTIPLIER
    joined = lookup_join(
        amounts,
        materialize(quartiles),
        group_keys,
        spread_by="product_code",
        how="inner",
    )
    outliers = joined.filter(
        (amount < q1 - margin - _TOLERANCE) | (amount > q3 + margin + _TOLERANCE)
    )
    return outliers.select(
        "product_code", "nutrient", "category_id", amount.alias("amount"), q1, q3
    )


def anomaly_register(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write each nutrition anomaly in the export with its product, source row, rule and offending value.

    The mart stores only one flag per product; this table provides the detail needed to correct anomalies.
    """
    return output_table(spark, location, "anomalies").replace(
        find_rule_violations(build_silver_from_export(spark, data_dir), "row_id")
    )


def salt_sodium_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose missing or inconsistent salt and sodium values in the stored products and propose corrections.

    Salt is 2.5 times sodium, so either can be derived from the other. Stored data is not modified, and
    unexplained cases have null proposals.
    """
    return propose_salt_sodium_corrections(Extracts(spark, data_dir).read(PRODUCT))


def category_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sugars, salt and fat values that pass the fixed rules but are outliers within their category.

    For example, 20 g of salt is plausible for a stock cube but not for a yoghurt. Categories with too few
    values are skipped.
    """
    return find_nutrient_outliers(Extracts(spark, data_dir).read(PRODUCT))
