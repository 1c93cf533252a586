"""Unsupervised anomaly detection that ranks products by how likely they are to have data entry errors.

Baselines are learned from the catalogue. Every name token and every category gets a robust
profile of each nutrient, and a product's *kind* is the token with the lowest spread, such as
"chocolate" rather than "classic". The anomaly score has four components:

* ``nutrients_for_name``: a nutrient amount that is an outlier for this kind;
* ``nutrients_for_category``: a nutrient amount that is an outlier for this category;
* ``category_for_name``: a category that rarely co-occurs with this kind;
* ``energy_for_nutrients``: energy inconsistent with the other nutrients, such as kcal entered as kJ.

Each is a negative log-likelihood, so they can be compared and added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import NUTRIENTS, PLAUSIBLE_MAXIMUM
from starmart.functions.numbers import all_in_range, null_if_out_of_range, sum_of
from starmart.functions.rules import is_anomalous
from starmart.learning.imputation import ENERGY, ENERGY_SOURCES, OTHER_NUTRIENTS
from starmart.learning.names import tokenize_name
from starmart.learning.regression import NutrientSplineModel
from starmart.model import CATEGORY, PRODUCT
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import add_sequential_ids
from starmart.operators.ranking import first_per_key
from starmart.plans.dimensions import with_natural_keys
from starmart.sources.extracts import Extracts
from starmart.sources.mart import MartReader
from starmart.sources.scratch import materialize

# Amounts are scaled to the square root of their fraction of the plausible range to stabilize the
# variance. The minimum spread and the prior spread (assumed without data) are on that scale.
_MIN_SPREAD = 0.012
_PRIOR_SPREAD = 0.5

_SIGMAS_BETWEEN_DECILES = 2.56
_DEGREES_OF_FREEDOM = 4
_ENERGY_GAP = "energy_gap"
_MEASURES = (*NUTRIENTS, _ENERGY_GAP)

# Every product gets this token, so one without an informative name is compared with the whole catalogue.
_GLOBAL_PROFILE_KEY = ""


def rank_anomalies(mart: MartReader) -> DataFrame:
    """Return every product with its ``anomaly_score``, 1-based rank and the main reason for the score."""
    products = materialize(
        _with_scaled_measures(with_natural_keys(mart.read(PRODUCT), mart, [CATEGORY]))
    )
    profile_scores = materialize(
        _score_by_category(
            _score_by_kind(products), _compute_profiles(products, "category_code")
        )
    )
    components = {
        "nutrients_for_name": F.col("for_name.surprise"),
        "nutrients_for_category": F.col("for_category.surprise"),
        "category_for_name": F.col("mismatch"),
        "energy_for_nutrients": F.col("energy_surprise"),
    }
    components = {reason: F.zeroifnull(score) for reason, score in components.items()}
    scored = _with_mismatch(profile_scores).select(
        "product_code",
        "product_name",
        "category_code",
        sum_of(components.values()).alias("anomaly_score"),
        _name_if_anomalous(_max_named_score(components)).alias("main_reason"),
        _name_if_anomalous(F.greatest("for_name", "for_category")).alias(
            "oddest_nutrient"
        ),
        "breaks_fixed_rule",
    )
    return add_sequential_ids(
        materialize(scored), [F.desc("anomaly_score"), "product_code"], "anomaly_rank"
    )


def learn_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored products by how unusual their combination of name, category and nutrients is.

    The result is a review queue for moderators. Rows where ``breaks_fixed_rule`` is false would not be
    caught by the rule-based checks.
    """
    return rank_anomalies(Extracts(spark, data_dir))


def _with_scaled_measures(products: DataFrame) -> DataFrame:
    """Return the products with their nutrients and energy residual on a common scale."""
    has_valid_sources = all_in_range(ENERGY_SOURCES)
    training_rows = products.filter(
        has_valid_sources
        & null_if_out_of_range(ENERGY, PLAUSIBLE_MAXIMUM[ENERGY]).isNotNull()
    )
    estimated = NutrientSplineModel.fit(training_rows, OTHER_NUTRIENTS, ENERGY).predict(
        products, "estimate"
    )
    residual = F.when(
        has_valid_sources,
        _scale_amount(ENERGY, ENERGY)
        - _scale_amount(F.greatest("estimate", F.lit(0.0)), ENERGY),
    )
    return estimated.select(
        "product_id",
        "product_code",
        "product_name",
        "category_code",
        is_anomalous().alias("breaks_fixed_rule"),
        *(_scale_amount(name, name).alias(name) for name in NUTRIENTS),
        residual.alias(_ENERGY_GAP),
    )


def _scale_amount(amount: Column | str, nutrient: str) -> Column:
    """Apply signed square-root scaling, capping amounts (including NaN and infinity) at 100 times the range."""
    fraction = F.least(F.abs(amount) / PLAUSIBLE_MAXIMUM[nutrient], F.lit(100.0))
    return F.nanvl(F.signum(amount), F.lit(1.0)) * F.sqrt(fraction)


def _compute_profiles(products: DataFrame, key: str) -> DataFrame:
    """Compute the ``centre`` and ``spread`` of each measure per key. Small samples get a wider spread."""
    summaries = products.groupBy(key).agg(
        *(
            F.percentile_approx(name, [0.1, 0.5, 0.9], 200).alias(name)
            for name in _MEASURES
        ),
        *(F.count(name).alias(f"{name}_count") for name in _MEASURES),
    )
    centres, spreads = [], []
    for name in _MEASURES:
        observed_spread = (
            F.zeroifnull(summaries[name][2] - summaries[name][0])
            / _SIGMAS_BETWEEN_DECILES
        )
        centres.append(summaries[name][1].alias(name))
        spreads.append(
            (
                observed_spread
                + _MIN_SPREAD
                + _PRIOR_SPREAD / (summaries[f"{name}_count"] + 1)
            ).alias(name)
        )
    return materialize(
        summaries.select(
            key, F.struct(*centres).alias("centre"), F.struct(*spreads).alias("spread")
        )
    )


def _score_by_kind(products: DataFrame) -> DataFrame:
    tokens = F.array_union(
        F.array(F.lit(_GLOBAL_PROFILE_KEY)),
        tokenize_name(F.coalesce("product_name", F.lit(""))),
    )
    exploded = products.withColumn("kind", F.explode(tokens))
    profiles = _compute_profiles(exploded, "kind")
    dispersion = profiles.select(
        "kind", sum_of(F.log(f"spread.{name}") for name in NUTRIENTS).alias("looseness")
    )
    is_global = F.col("kind") == _GLOBAL_PROFILE_KEY
    candidates = lookup_join(
        exploded.filter(~is_global),
        dispersion,
        ["kind"],
        spread_by="product_id",
        how="inner",
    )
    # Every product can fall back on the global profile, which needs no join.
    fallback = {
        "kind": F.lit(_GLOBAL_PROFILE_KEY),
        "looseness": dispersion.filter(is_global).select("looseness").scalar(),
    }
    best_kinds = first_per_key(
        candidates.unionByName(products.withColumns(fallback)),
        ["product_id"],
        ["looseness", "kind"],
    )
    return lookup_join(
        best_kinds, profiles, ["kind"], spread_by="product_id", how="inner"
    ).select(
        *products.columns,
        "kind",
        _most_anomalous_nutrient().alias("for_name"),
        _anomaly_score(_ENERGY_GAP).alias("energy_surprise"),
    )


def _score_by_category(products: DataFrame, profiles: DataFrame) -> DataFrame:
    joined = lookup_join(products, profiles, ["category_code"], spread_by="product_id")
    return joined.withColumn("for_category", _most_anomalous_nutrient()).drop(
        "centre", "spread", *_MEASURES
    )


def _with_mismatch(products: DataFrame) -> DataFrame:
    """Score how rarely kind and category co-occur, relative to the rarer one so niche categories are not penalized."""
    pair_keys = ["kind", "category_code"]
    pair_counts = materialize(
        products.filter(F.col("kind") != _GLOBAL_PROFILE_KEY)
        .dropna(subset=pair_keys)
        .groupBy(pair_keys)
        .count()
    )
    with_totals = pair_counts
    for key, other_key in (pair_keys, pair_keys[::-1]):
        with_totals = lookup_join(
            with_totals,
            pair_counts.groupBy(key).agg(F.sum("count").alias(f"{key}_count")),
            [key],
            spread_by=other_key,
        )
    mismatch = F.log(
        (F.least("kind_count", "category_code_count") - 0.5) / (F.col("count") - 0.5)
    )
    return lookup_join(
        products,
        materialize(with_totals.select(*pair_keys, mismatch.alias("mismatch"))),
        pair_keys,
        spread_by="product_id",
    )


def _anomaly_score(measure: str) -> Column:
    """Return the negative log-density of a heavy-tailed t distribution, relative to the profile's centre."""
    deviation = (F.col(measure) - F.col(f"centre.{measure}")) / F.col(
        f"spread.{measure}"
    )
    return F.log1p(F.pow(deviation, 2) / _DEGREES_OF_FREEDOM) * (
        (_DEGREES_OF_FREEDOM + 1) / 2
    )


def _most_anomalous_nutrient() -> Column:
    return _max_named_score({name: _anomaly_score(name) for name in NUTRIENTS})


def _max_named_score(scores: dict[str, Column]) -> Column:
    """Return a struct of the highest score (``surprise``) and its ``name``."""
    named_scores = [
        F.struct(score.alias("surprise"), F.lit(name).alias("name"))
        for name, score in scores.items()
    ]
    return F.greatest(*named_scores)


def _name_if_anomalous(top_score: Column) -> Column:
    return F.when(top_score["surprise"] > 0, top_score["name"])
