"""A decision list classifier that predicts a product's category from its name.

Each unigram and bigram defines a rule that predicts its most frequent category, and each name is
classified by its most reliable matching rule. The model is a table with one row per phrase, so training
is a count aggregation and prediction is one lookup join, regardless of the number of words and categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.operators.ranking import first_per_key, most_frequent
from starmart.operators.reshape import union_all
from starmart.sources.scratch import materialize

# Pseudocount of failures added to every rule, so that a phrase seen only once has low reliability.
_RELIABILITY_SMOOTHING = 3

# The rule for the empty phrase predicts the most common category and is the fallback for every name.
_FALLBACK_PHRASE = ""


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase alphanumeric tokens, in any Unicode script."""
    return F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def fit_name_rules(train_df: DataFrame, label_col: str) -> DataFrame:
    """Fit one rule per ``phrase`` in ``product_name``, with its predicted label (``verdict``) and ``reliability``."""
    counts_df = (
        _explode_phrases(train_df, _FALLBACK_PHRASE)
        .groupBy("phrase", label_col)
        .count()
    )
    rules_df = counts_df.groupBy("phrase").agg(
        most_frequent(label_col, "count").alias("verdict"),
        (F.max("count") / (F.sum("count") + _RELIABILITY_SMOOTHING)).alias(
            "reliability"
        ),
    )
    return materialize(rules_df, "name-rules")


def apply_name_rules(
    products: DataFrame, rules_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the label predicted by each product name's most reliable rule, or null if ``rules_df`` is empty."""
    phrases_df = _explode_phrases(products).select("product_id", "phrase")
    matches_df = lookup_join(
        phrases_df, rules_df, ["phrase"], spread_by="product_id", how="inner"
    )
    fallback_rule = (
        rules_df.filter(F.col("phrase") == _FALLBACK_PHRASE)
        .select(F.struct("verdict", "reliability"))
        .scalar()
    )
    fallback_df = products.select("product_id", fallback_rule.alias("rule")).select(
        "product_id", "rule.*"
    )
    best_rules_df = first_per_key(
        union_all([matches_df, fallback_df]),
        ["product_id"],
        [F.desc("reliability"), "verdict"],
    )
    return products.join(
        best_rules_df.select("product_id", F.col("verdict").alias(output_col)),
        "product_id",
        "left",
    )


def _explode_phrases(products: DataFrame, *extra_phrases: str) -> DataFrame:
    unigrams = F.col("_words")
    bigrams = F.transform(
        unigrams,
        lambda word, index: F.concat(word, F.lit(" "), F.get(unigrams, index + 1)),
    )
    phrases = F.array_distinct(
        F.concat(
            F.array(*map(F.lit, extra_phrases)), unigrams, F.array_compact(bigrams)
        )
    )
    tokenized_df = products.withColumn("_words", tokenize_name("product_name"))
    return tokenized_df.select(*products.columns, F.explode(phrases).alias("phrase"))
