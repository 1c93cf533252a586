"""Helpers for unioning DataFrames and unpivoting columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_variants(
    label_column: str,
    value_columns: Sequence[str],
    variants: Mapping[str, Sequence[Column | str]],
) -> Column:
    """Generate one row per variant, with its name in ``label_column`` and its values in ``value_columns``.

    This lets several aggregations share one scan and one shuffle.
    """
    stack_args = [
        arg for variant, values in variants.items() for arg in (F.lit(variant), *values)
    ]
    return F.stack(F.lit(len(variants)), *stack_args).alias(
        label_column, *value_columns
    )


def explode_non_null(value: Column) -> Column:
    """Return a generator expression that emits ``value`` and drops the row if it is null.

    Equivalent to a filter, but Spark inlines the expression into a filter and would evaluate an expensive value twice.
    """
    return F.explode(F.array_except(F.array(value), F.array(F.lit(None))))


def create_labels_df(
    spark: SparkSession, label_column: str, labels: Sequence[str]
) -> DataFrame:
    """Create one row per label. Union these into an aggregation's input to keep empty groups in the result."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_column)
    )


def count_rows_by_label(
    label_column: str, measures: Mapping[str, Mapping[str, DataFrame]]
) -> DataFrame:
    """Count the rows of several DataFrames in one query, returning a column per measure and a row per label.

    ``measures`` maps each output column to the DataFrame to count for each label. Missing combinations are 0.
    """
    inputs = [
        (measure, label, df)
        for measure, dfs in measures.items()
        for label, df in dfs.items()
    ]
    tagged_dfs = [
        df.select(F.lit(label).alias(label_column), F.lit(measure).alias("_measure"))
        for measure, label, df in inputs
    ]
    labels_df = create_labels_df(
        tagged_dfs[0].sparkSession,
        label_column,
        sorted({label for _, label, _ in inputs}),
    )
    counts = [
        F.count_if(F.col("_measure") == measure).alias(measure) for measure in measures
    ]
    return union_all([*tagged_dfs, labels_df]).groupBy(label_column).agg(*counts)


def unpivot_non_null(
    df: DataFrame,
    id_columns: Sequence[Column | str],
    label_column: str,
    values: Mapping[str, Column | str],
) -> DataFrame:
    """Unpivot ``values`` to long format, with names in ``label_column`` and values in ``value``, dropping nulls."""
    variants = {name: [value] for name, value in values.items()}
    return df.select(
        *id_columns, stack_variants(label_column, ["value"], variants)
    ).filter(F.isnotnull("value"))
