"""Top-N rows per key.

Filtering on ``row_number`` lets Spark limit each key to its top rows in every input
partition *before* the shuffle. Even a skewed key with a third of the input therefore shuffles
only a few rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, ordered by ``order_by`` and ranked from 1 in ``rank_column``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls rank lowest.

    End ``order_by`` with a unique tiebreaker column; otherwise ties are broken arbitrarily.
    """
    return first_per_key(df, keys, [F.desc_nulls_last(name) for name in order_by])


def most_frequent(value_column: str, count_column: str) -> Column:
    """Aggregate value counts to their mode. Ties prefer null, then the smallest value."""
    return F.min(F.struct(F.negative(count_column), value_column))[value_column]
