"""Row numbering, running totals and lag, without moving a whole group into a single task.

Rows are range partitioned into roughly equal sizes, so a group may span several partitions.
Each partition is processed independently and needs only one or two summary rows from each
preceding partition. The partitions are materialized first, because Spark samples the data to pick
the range boundaries and two evaluations would not agree on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"


def add_sequential_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str, after: int = 0
) -> DataFrame:
    """Assign gapless ids ``after + 1``, ``after + 2``, ... to the rows, ordered by ``order_by``."""
    return add_sequential_ids_with_count(df, order_by, id_column, after)[0]


def add_sequential_ids_with_count(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Return the result of ``add_sequential_ids`` together with its row count."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        _SLICE_COLUMN: F.spark_partition_id(),
        _POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    partitioned = materialize(sorted_df.withColumns(position_columns))
    # Collects one row per partition, so the result is bounded by the number of shuffle partitions.
    partition_stats = sorted(
        partitioned.groupBy(_SLICE_COLUMN)
        .agg(F.min(_POSITION_COLUMN), F.count("*"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = after + 1 - first_position
        after += row_count
    offset = F.expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[{_SLICE_COLUMN}]"
    )
    numbered = partitioned.withColumn(id_column, F.col(_POSITION_COLUMN) + offset).drop(
        _SLICE_COLUMN, _POSITION_COLUMN
    )
    return numbered if partition_stats else numbered.limit(0), sum(
        row_count for _, _, row_count in partition_stats
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add each measure's inclusive cumulative sum, ``<measure>_running``, and its group total, ``<measure>_total``.

    The ``group_by`` columns must not be null, and ``order_by`` must be unique within a group.
    """
    partitioned = _range_partition(df, [*group_by, *order_by])
    local_keys = [_SLICE_COLUMN, *group_by]
    group_window = Window.partitionBy(*group_by)
    prior_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        partitioned.groupBy(*local_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *local_keys,
            F.count("*").over(group_window).alias("_pieces"),
            F.struct(
                *(F.sum(name).over(prior_window).alias(name) for name in measures)
            ).alias("_earlier"),
            F.struct(
                *(F.sum(name).over(group_window).alias(name) for name in measures)
            ).alias("_whole"),
        )
        .filter(F.col("_pieces") > 1)
    )
    local_window = Window.partitionBy(*local_keys).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name in measures:
        totals.append(
            (F.sum(name).over(running_window) + F.zeroifnull(f"_earlier.{name}")).alias(
                f"{name}_running"
            )
        )
        totals.append(
            F.coalesce(f"_whole.{name}", F.sum(name).over(total_window)).alias(
                f"{name}_total"
            )
        )
    # Only groups that span a partition boundary are broadcast: at most two rows per partition.
    return partitioned.join(F.broadcast(carryover), local_keys, "left").select(
        *df.columns, *totals
    )


def with_previous_row(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group, or null for the first row.

    The ``group_by`` columns must not be null, and ``order_by`` must be unique within a group.
    """
    partitioned = _range_partition(df, [*group_by, *order_by])
    local_keys = [_SLICE_COLUMN, *group_by]
    last_rows = partitioned.groupBy(*local_keys).agg(
        F.max_by(F.struct(*columns), F.struct(*order_by)).alias("_last")
    )
    boundary_lag = F.lag("_last").over(
        Window.partitionBy(*group_by).orderBy(_SLICE_COLUMN)
    )
    carryover = last_rows.select(*local_keys, boundary_lag.alias("_carried")).filter(
        F.isnotnull("_carried")
    )
    local_lag = F.lag(F.struct(*columns)).over(
        Window.partitionBy(*local_keys).orderBy(*order_by)
    )
    # Only groups that continue from the previous partition are broadcast: at most one row per partition.
    joined = partitioned.join(F.broadcast(carryover), local_keys, "left")
    return joined.select(
        *df.columns, F.coalesce(local_lag, "_carried").alias("previous")
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
