"""Operations on half-open integer intervals ``[start, end)`` that avoid a per-key cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.operators.reshape import union_all
from starmart.sources.scratch import materialize

# Sentinels for an unbounded start or end. Every bound and point must lie between them.
UNBOUNDED_START = -(2**31)
UNBOUNDED_END = 2**31

# Keys with at most this many intervals are matched by comparing every interval with every point.
MAX_SCANNED_INTERVALS = 256

_LEVELS = 32


def find_covering_interval(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    id_column: str,
    scan_threshold: int = MAX_SCANNED_INTERVALS,
) -> DataFrame:
    """Return the covering interval's id for each distinct ``key`` and ``point``, preferring the highest start, then id.

    Uncovered points are omitted. If a key has more than ``scan_threshold`` intervals, they are split
    into aligned power-of-two blocks, as in a segment tree. Each block keeps its top-ranked interval
    and each point looks up one block per level, so the cost stays linear.
    """
    non_empty = intervals.filter(F.col("start") < F.col("end")).withColumn(
        "choice", F.struct("start", id_column)
    )
    hot_keys = materialize(
        non_empty.groupBy(key)
        .count()
        .filter(F.col("count") > scan_threshold)
        .select(key)
    )
    if hot_keys.isEmpty():
        matches = _match_by_scan(points, non_empty, key)
    else:
        cold_intervals, hot_intervals = (
            lookup_join(non_empty, hot_keys, [key], id_column, how)
            for how in ("anti", "semi")
        )
        hot_points = lookup_join(points, hot_keys, [key], "point", "semi")
        matches = union_all(
            [
                _match_by_scan(points, cold_intervals, key),
                _match_by_blocks(hot_points, hot_intervals, key),
            ]
        )
    return matches.groupBy(key, "point").agg(
        F.max("choice")[id_column].alias(id_column)
    )


def count_active_members(
    intervals: DataFrame, group_by: Sequence[str], member_column: str
) -> DataFrame:
    """Count the distinct ``members`` with an interval covering each ``point``, per group.

    Each member's intervals are made disjoint and converted to +1 and -1 sweep-line events, so a long
    interval costs no more than a short one. Window partition size is bounded by the number of points,
    so keep the range of points small, e.g. calendar months.
    """
    is_non_empty = F.col("start") < F.col("end")
    by_start = (
        intervals.filter(is_non_empty)
        .groupBy(*group_by, member_column, "start")
        .agg(F.max("end").alias("end"))
    )
    prior_window = (
        Window.partitionBy(*group_by, member_column)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint = by_start.withColumn(
        "start", F.greatest("start", F.max("end").over(prior_window))
    )
    events = disjoint.filter(is_non_empty).select(
        *group_by,
        F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias("at", "step"),
    )
    event_window = Window.partitionBy(*group_by).orderBy("at")
    active_counts = (
        events.groupBy(*group_by, "at")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "members": F.sum("step").over(event_window),
                "until": F.lead("at").over(event_window),
            }
        )
    )
    point = F.explode(F.sequence("at", F.col("until") - 1))
    return active_counts.filter(F.col("members") > 0).select(
        *group_by, point.alias("point"), "members"
    )


def _match_by_scan(points: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    covers_point = (F.col("start") <= F.col("point")) & (F.col("point") < F.col("end"))
    return (
        points.join(intervals, key).filter(covers_point).select(key, "point", "choice")
    )


def _match_by_blocks(points: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    level = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1)))

    # Together, the first and last fully contained blocks at each level cover an interval exactly.
    first = -_block_index(-F.col("start"))
    last = _block_index(F.col("end")) - 1
    blocks = (
        intervals.withColumn("level", level)
        .filter(first <= last)
        .withColumn("block", F.explode(F.array(first, last)))
    )
    best_per_block = blocks.groupBy(key, "level", "block").agg(
        F.max("choice").alias("choice")
    )

    probes = points.withColumn("level", level).withColumn(
        "block", _block_index(F.col("point"))
    )
    return lookup_join(
        probes, best_per_block, [key, "level", "block"], "point", "inner"
    ).select(key, "point", "choice")


def _block_index(position: Column) -> Column:
    return F.call_function("shiftright", position.cast("bigint"), F.col("level"))
