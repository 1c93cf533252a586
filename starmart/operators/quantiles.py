"""Exact ranks and quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.ordered import add_running_totals


def cumulative_distribution(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct ``value``, with cumulative totals in ascending value order.

    ``rows`` is the value's frequency and ``mass`` is value times frequency. Each gets a ``_running`` and a
    ``_total`` column from ``add_running_totals``. Group columns and values must not be null.
    """
    value_counts = df.groupBy(*group_by, "value").agg(F.count("*").alias("rows"))
    weighted = value_counts.withColumn("mass", F.col("value") * F.col("rows"))
    return add_running_totals(weighted, group_by, ["value"], ["rows", "mass"])


def value_at_rank(rank: Column) -> Column:
    """Aggregate a group's cumulative distribution to the value at the 1-based ``rank``."""
    return F.min(F.when(F.col("rows_running") >= rank, F.col("value")))


def nearest_rank_quantile(probability: float) -> Column:
    """Aggregate a group's distribution to the smallest value whose cumulative row fraction reaches ``probability``."""
    return value_at_rank(F.col("rows_total") * probability)


def interpolated_quantile(probability: float) -> Column:
    """Aggregate a group's distribution to a quantile, interpolating linearly between the two adjacent values."""
    position = (F.col("rows_total") - 1) * probability
    lower = value_at_rank(F.floor(position) + 1)
    upper = value_at_rank(F.ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - F.floor(position))
