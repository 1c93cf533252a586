"""An additive regression model with one linear spline per nutrient, fitted in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.fields import PLAUSIBLE_MAXIMUM
from starmart.functions.numbers import null_if_out_of_range

# Spline knot positions, as fractions of the nutrient's plausible range.
KNOTS = (0.01, 0.03, 0.1, 0.3, 1.0)

_RIDGE_PENALTY = 0.001


@dataclass(frozen=True)
class NutrientSplineModel:
    """A fitted model. Missing or implausible amounts use an indicator feature and never invalidate a prediction."""

    nutrients: Sequence[str]
    weights: Sequence[float]
    intercept: float | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, nutrients: Sequence[str], label_col: str
    ) -> NutrientSplineModel:
        """Fit a ridge regression using the normal equations. If ``train_df`` is empty, the model predicts null."""
        if train_df.isEmpty():
            return cls(nutrients, [], None)
        features = array_to_vector(
            F.expr(f"array({', '.join(_build_feature_terms(nutrients))})")
        )
        features_df = _with_plausible_amounts(train_df, nutrients).select(
            features.alias("features"), F.col(label_col).alias("label")
        )
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
            features_df
        )
        return cls(nutrients, model.coefficients.toArray().tolist(), model.intercept)

    def predict(self, products: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction, computed as a SQL arithmetic expression over the nutrient columns."""
        weighted_terms = [
            f"{weight!r}D * {term}"
            for weight, term in zip(self.weights, _build_feature_terms(self.nutrients))
        ]
        prediction = F.lit(self.intercept).cast("double") + F.expr(
            " + ".join(["0D", *weighted_terms])
        )
        return _with_plausible_amounts(products, self.nutrients).select(
            *products.columns, prediction.alias(output_col)
        )


def _with_plausible_amounts(products: DataFrame, nutrients: Sequence[str]) -> DataFrame:
    return products.withColumns(
        {
            f"_{name}": null_if_out_of_range(name, PLAUSIBLE_MAXIMUM[name])
            for name in nutrients
        }
    )


def _build_feature_terms(nutrients: Sequence[str]) -> list[str]:
    """Build SQL feature expressions for each nutrient: a missing-value indicator and its amount capped at each knot."""
    terms = []
    for name in nutrients:
        terms.append(f"double(_{name} IS NULL)")
        terms += [
            f"least(coalesce(_{name}, 0D), {knot * PLAUSIBLE_MAXIMUM[name]}D)"
            for knot in KNOTS
        ]
    return terms
