"""Database constraint checks, written as queries that report every violation instead of failing on the first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.reshape import stack_variants, union_all


def count_nulls(df: DataFrame, columns: Sequence[str], id_column: str) -> DataFrame:
    """Return ``rows_checked``, ``null_rows`` and the lowest id with a null (``first_row_id``) for each column."""
    # Group by null pattern first so that an expensive column is evaluated only once per row.
    null_patterns = df.groupBy(*(F.isnull(name).alias(name) for name in columns)).agg(
        F.count("*").alias("_rows"), F.min(id_column).alias("_first")
    )
    total_rows = F.zeroifnull(F.sum("_rows"))
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            total_rows.alias("rows_checked"),
            F.zeroifnull(F.sum(F.when(F.col(name), F.col("_rows")))).alias("null_rows"),
            F.min(F.when(F.col(name), F.col("_first"))).alias("first_row_id"),
        )
        for name in columns
    ]
    return null_patterns.agg(F.array(*column_stats).alias("findings")).select(
        F.inline("findings")
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``. Keys containing a null are ignored."""
    key_counts = (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.filter(F.col("row_count") > 1)


def find_orphan_foreign_keys(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign key values with no parent row, as ``column_name``, ``missing_id`` and ``row_count``.

    ``parents`` maps each foreign key column to a single-column DataFrame of valid ids. ``df`` is
    scanned once and aggregated by id before the join.
    """
    references = df.select(
        stack_variants(
            "column_name", ["missing_id"], {name: [name] for name in parents}
        )
    ).dropna()
    reference_counts = references.groupBy("column_name", "missing_id").agg(
        F.count("*").alias("row_count")
    )
    valid_ids = union_all(
        ids.toDF("missing_id").withColumn("column_name", F.lit(name))
        for name, ids in parents.items()
    )
    return reference_counts.join(valid_ids, ["column_name", "missing_id"], "anti")


def find_length_violations(
    df: DataFrame, max_lengths: Mapping[str, int], key_column: str
) -> DataFrame:
    """Return one row per value that exceeds its column's maximum length in characters."""
    lengths = {
        name: [F.lit(max_length), F.length(name)]
        for name, max_length in max_lengths.items()
    }
    lengths_df = df.select(
        key_column,
        stack_variants("column_name", ["max_length", "actual_length"], lengths),
    )
    return lengths_df.filter(F.col("actual_length") > F.col("max_length"))
