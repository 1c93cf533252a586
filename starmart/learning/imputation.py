"""Imputation of missing product grades, categories and energy values.

Each model also makes predictions for labelled products. Those whose code ends in 0 or 5 are
held out of training, so the output can be used to evaluate prediction accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import NUTRIENTS, PLAUSIBLE_MAXIMUM
from starmart.functions.numbers import all_in_range, null_if_out_of_range
from starmart.functions.rules import GRADE_LETTERS, grade_letter, grade_number
from starmart.learning.names import apply_name_rules, fit_name_rules
from starmart.learning.regression import NutrientSplineModel
from starmart.model import CATEGORY, PRODUCT
from starmart.operators.joins import lookup_join
from starmart.plans.dimensions import with_natural_keys
from starmart.sources.extracts import Extracts
from starmart.sources.mart import MartReader
from starmart.sources.scratch import materialize

ENERGY = "energy_100g"
ENERGY_SOURCES = ("fat_100g", "sugars_100g", "proteins_100g")
OTHER_NUTRIENTS = tuple(name for name in NUTRIENTS if name != ENERGY)

# A category's energy correction gets a weight of 0.5 when it has this many training examples.
_CONFIDENCE_SMOOTHING = 2


def assign_split(products: DataFrame, label_col: str) -> DataFrame:
    """Add a ``row_role`` column with each row's split: unlabelled, holdout or train."""
    is_holdout = F.right("product_code", F.lit(1)).isin("0", "5")
    split = (
        F.when(F.isnull(label_col), "unlabelled")
        .when(is_holdout, "holdout")
        .otherwise("train")
    )
    return products.withColumn("row_role", split)


def propose_grades(products: DataFrame) -> DataFrame:
    """Predict the nutrition grade by rounding an additive nutrient model's score to the nearest grade."""
    valid_df = products.filter(
        all_in_range(["sugars_100g", "salt_100g", "saturated_fat_100g"])
    )
    df = assign_split(
        valid_df.withColumn("grade", grade_number("nutriscore_grade")), "grade"
    )
    scored_df = NutrientSplineModel.fit(
        _filter_training_rows(df), NUTRIENTS, "grade"
    ).predict(df, "score")
    rounded_score = _clamp(F.rint("score"), 1, len(GRADE_LETTERS)).cast("int")
    known = grade_letter(F.col("grade"))
    predicted = grade_letter(rounded_score)
    return scored_df.select(
        "product_code",
        "row_role",
        known.alias("known_grade"),
        predicted.alias("predicted_grade"),
    )


def predict_categories(mart: MartReader) -> DataFrame:
    """Predict each product's category from its name alone, skipping products with a null name."""
    products = with_natural_keys(
        mart.read(PRODUCT).dropna(subset="product_name"), mart, [CATEGORY]
    )
    known = F.col(CATEGORY.key_column).alias("known_category")
    df = assign_split(
        products.select("product_id", "product_code", "product_name", known),
        "known_category",
    )
    predictions_df = apply_name_rules(
        df,
        fit_name_rules(_filter_training_rows(df), "known_category"),
        "predicted_category",
    )
    return predictions_df.select(
        "product_code", "row_role", "known_category", "predicted_category"
    )


def propose_energy(products: DataFrame) -> DataFrame:
    """Predict energy from the other nutrients, with a per-category correction for unlisted ones such as starch."""
    known = null_if_out_of_range(ENERGY, PLAUSIBLE_MAXIMUM[ENERGY])
    df = assign_split(
        products.filter(all_in_range(ENERGY_SOURCES)).withColumn("known_energy", known),
        "known_energy",
    )
    estimates_df = NutrientSplineModel.fit(
        _filter_training_rows(df), OTHER_NUTRIENTS, "known_energy"
    ).predict(df, "estimate")

    median_residual = F.percentile_approx(
        F.col("known_energy") - F.col("estimate"), 0.5, 1000
    )
    weight = F.count("*") / (F.count("*") + _CONFIDENCE_SMOOTHING)
    corrections_df = (
        _filter_training_rows(estimates_df)
        .groupBy("category_id")
        .agg((median_residual * weight).alias("correction"))
    )
    joined_df = lookup_join(
        estimates_df,
        materialize(corrections_df),
        ["category_id"],
        spread_by="product_id",
    )
    energy = _clamp(
        F.col("estimate") + F.zeroifnull("correction"), 0.0, PLAUSIBLE_MAXIMUM[ENERGY]
    )
    return joined_df.select(
        "product_code", "row_role", "known_energy", energy.alias("predicted_energy")
    )


def learn_missing_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on nutrient values to predict missing nutrition grades for stored products.

    Only includes products with in-range amounts of sugars, salt and saturated fat, the main
    predictors of the grade.
    """
    return propose_grades(Extracts(spark, data_dir).read(PRODUCT))


def learn_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on product names to predict missing categories for stored products.

    Names with no known words fall back to the most common category.
    """
    return predict_categories(Extracts(spark, data_dir))


def learn_missing_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or out-of-range energy values from the other nutrients and the category.

    Only includes products with in-range amounts of fat, sugars and proteins. Predictions are clamped to the
    plausible range.
    """
    return propose_energy(Extracts(spark, data_dir).read(PRODUCT))


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("row_role") == "train")


def _clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
