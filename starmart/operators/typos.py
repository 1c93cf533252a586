"""Fuzzy matching of strings at edit distance 1, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.reshape import union_all


def find_single_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Given distinct, non-empty strings, return all pairs ``a`` < ``b`` at edit distance 1 with their ``edit_type``.

    Generates every single-character deletion variant of each string. Two strings differ by a substitution
    if they share a variant at the same position, and by an insertion if one is a variant of the other.
    The number of strings sharing a variant and position is bounded by the alphabet size, and every
    match is a result. Variants are shuffled as hashes, and only the matches are compared as strings.
    """
    text, position = F.col("text"), F.col("place")
    strings = df.select(F.col(column).alias("text"))
    positions = strings.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length(text)))
    )
    variant = F.overlay(text, F.lit(""), position, 1)

    variants = positions.select(text, F.xxhash64(variant, position).alias("hash"))
    # Spark estimates the variants' size from the far fewer input strings and would broadcast them without the hints.
    substitutions = variants.join(
        variants.withColumnRenamed("text", "other").hint("merge"), "hash"
    ).filter(text < F.col("other"))

    # Deleting any character in a run of repeats gives the same variant, so delete only the last one.
    run_ends = positions.filter(
        F.substring(text, position, 1) != F.substring(text, position + 1, 1)
    )
    string_hashes = strings.select(text.alias("other"), F.xxhash64(text).alias("hash"))
    insertions = run_ends.select(text, F.xxhash64(variant).alias("hash")).join(
        string_hashes.hint("merge"), "hash"
    )

    # Every variant also matches itself, and Spark may evaluate the distance before filtering out self-matches.
    distance = F.when(text != F.col("other"), F.levenshtein("text", "other", 1))
    matches = union_all([substitutions, insertions]).filter(distance == 1)
    edit_type = F.when(F.length("text") == F.length("other"), "replace").otherwise(
        "insert_delete"
    )
    return matches.select(
        F.least("text", "other"), F.greatest("text", "other"), edit_type
    ).toDF("a", "b", "edit_type")
