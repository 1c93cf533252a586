"""Low-dimensional approximate nearest neighbour search with a guaranteed error bound and no cross join."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import euclidean_norm, sum_of
from starmart.operators.joins import lookup_join
from starmart.operators.reshape import union_all
from starmart.sources.scratch import materialize


@dataclass(frozen=True)
class GridSearch:
    """Finds a candidate whose Euclidean distance is at most ``factor`` times the minimum plus ``slack``.

    ``axes`` names the coordinate columns, each ranging from 0 to ``extent``. Candidates are indexed in
    a hierarchical grid whose cells store a bounding box and a representative point. All queries traverse
    the grid together, level by level, pruning cells that cannot improve their current best match by
    more than the tolerance. A cell has at most ``splits`` children per axis regardless of how many
    points it holds, so the cost per query does not grow with the size of its group.
    """

    axes: Sequence[str]
    extent: float
    factor: float
    slack: float
    splits: int = 5

    def nearest(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        group_by: Sequence[str],
        id_column: str,
    ) -> DataFrame:
        """Return the query id, neighbour id (``match``) and ``distance`` for each query whose group has candidates.

        ``id_column`` must be numeric and unique among the queries and among each group's candidates.
        """
        cells = materialize(
            self._cells(candidates.withColumnRenamed(id_column, "match"), group_by)
        )
        point_distance, box_distance = self._distances()
        could_improve = box_distance < (F.col("best_so_far") - self.slack) / self.factor
        query_columns = [id_column, *group_by, *self.axes]

        def join_children(frontier: DataFrame, level: int) -> DataFrame:
            children = cells.filter(F.col("level") == level)
            return lookup_join(
                frontier,
                children,
                [*group_by, "cell"],
                spread_by=id_column,
                how="inner",
            )

        frontier = queries.select(
            *query_columns,
            F.lit(0).cast("bigint").alias("cell"),
            F.lit(math.inf).alias("best_so_far"),
        )
        matches = []
        for level in range(self._levels() - 1):
            best = _select_nearest(
                join_children(frontier, level).withColumn("distance", point_distance),
                id_column,
            )
            with_bound = frontier.join(best.drop("match"), id_column)
            with_bound = with_bound.withColumn(
                "best_so_far", F.least("best_so_far", "distance")
            )
            to_visit = join_children(with_bound, level).filter(could_improve)
            state = materialize(
                union_all(
                    [
                        best,
                        to_visit.select(
                            *query_columns, F.col("child").alias("cell"), "best_so_far"
                        ),
                    ]
                )
            )
            matches.append(state.filter(F.isnull("cell")).select(best.columns))
            frontier = state.filter(F.isnotnull("cell")).select(frontier.columns)
        matches.append(
            join_children(frontier, self._levels() - 1).select(
                id_column, "match", point_distance.alias("distance")
            )
        )
        return _select_nearest(union_all(matches), id_column)

    def _levels(self) -> int:
        """Return the depth at which a cell's diagonal is within ``slack``, where every search terminates."""
        return math.ceil(
            math.log(
                self._root_side() * math.sqrt(len(self.axes)) / self.slack, self.splits
            )
        )

    def _root_side(self) -> float:
        return self.extent * 1.01

    def _cells(self, candidates: DataFrame, group_by: Sequence[str]) -> DataFrame:
        """Return one row per non-empty ``child`` of a ``cell``, with its bounding box and lowest-``match`` point."""
        with_levels = candidates.withColumn(
            "level", F.explode(F.lit(list(range(self._levels()))))
        )
        with_cells = with_levels.withColumns(
            {
                "cell": self._cell(F.col("level")),
                "child": self._cell(F.col("level") + 1),
            }
        )
        return with_cells.groupBy(*group_by, "level", "cell", "child").agg(
            F.min("match").alias("match"),
            *(F.min_by(axis, "match").alias(f"point_{axis}") for axis in self.axes),
            *(F.min(axis).alias(f"low_{axis}") for axis in self.axes),
            *(F.max(axis).alias(f"high_{axis}") for axis in self.axes),
        )

    def _cell(self, level: Column) -> Column:
        """Return the id of the cell that contains a point at the given level."""
        cell_size = F.lit(
            [
                self._root_side() / self.splits**depth
                for depth in range(self._levels() + 1)
            ]
        )[level]
        cells_per_axis = self.splits ** self._levels()
        return sum_of(
            F.floor(F.col(axis) / cell_size) * cells_per_axis**index
            for index, axis in enumerate(self.axes)
        )

    def _distances(self) -> tuple[Column, Column]:
        """Return the distances from a query to a child cell's representative point and to its bounding box."""
        point_offsets, box_offsets = [], []
        for axis in self.axes:
            query, point, low, high = (
                F.col(prefix + axis) for prefix in ("", "point_", "low_", "high_")
            )
            point_offsets.append(query - point)
            box_offsets.append(F.greatest(low - query, query - high, F.lit(0.0)))
        return euclidean_norm(point_offsets), euclidean_norm(box_offsets)


def _select_nearest(matches: DataFrame, id_column: str) -> DataFrame:
    aggregates = [
        F.min_by("match", "distance").alias("match"),
        F.min("distance").alias("distance"),
    ]
    return matches.groupBy(id_column).agg(*aggregates)
