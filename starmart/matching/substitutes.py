"""Healthier substitutes: better-graded products in the same category with a similar nutrient profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import PROFILE_NUTRIENTS
from starmart.functions.numbers import all_in_range
from starmart.functions.rules import GRADE_LETTERS, grade_number
from starmart.model import PRODUCT
from starmart.operators.joins import lookup_join
from starmart.operators.neighbours import GridSearch
from starmart.sources.extracts import Extracts

# Approximation bound: a substitute's distance is at most 1.2 times the nearest neighbour's, plus 0.5 g.
DEFAULT_SEARCH = GridSearch(PROFILE_NUTRIENTS, extent=100.0, factor=1.2, slack=0.5)


def find_healthier_substitutes(
    products: DataFrame, search: GridSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return each graded product's approximate nearest better-graded product in its category, if any, and its ``distance``."""
    graded = products.withColumn("grade", grade_number("nutriscore_grade")).dropna(
        subset=["category_id", "grade"]
    )
    eligible = graded.filter(all_in_range(search.axes))

    # Replicate each product as a candidate for every grade worse than its own.
    grade = F.col("grade")
    worst_grade = len(GRADE_LETTERS)
    candidates = eligible.filter(grade < worst_grade).withColumn(
        "grade", F.explode(F.sequence(grade + 1, F.lit(worst_grade)))
    )
    matches = search.nearest(
        eligible, candidates, ["category_id", "grade"], "product_id"
    )

    codes = products.select("product_id", "product_code")
    substitutes = lookup_join(
        matches.join(codes, "product_id"),
        codes.toDF("match", "substitute_code"),
        ["match"],
        "product_id",
    )
    return substitutes.select("product_code", "substitute_code", "distance")


def approx_healthier_substitute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a similar but better-graded product for each stored product that has one.

    Similarity is measured on fat, sugars, proteins and salt, within the same category.
    """
    return find_healthier_substitutes(Extracts(spark, data_dir).read(PRODUCT))
