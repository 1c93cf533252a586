"""Assign component ids to documents from edges between distinct contents, without enumerating all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize


class UnionFind:
    """Union-find over the rows of one task. Emits fewer edges than rows, regardless of how many are added."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        ancestors = self._parents[nodes]
        while (ancestors != (next_ancestors := self._parents[ancestors])).any():
            self._parents[ancestors] = self._parents[next_ancestors]
            ancestors = self._parents[ancestors]
        self._parents[nodes] = ancestors
        return ancestors

    def edges(self, node_ids: np.ndarray) -> pa.Table:
        """Return an edge ``a``-``b`` from each linked row's node id to that of its root."""
        root_ids = node_ids[self.roots(np.arange(len(node_ids)))]
        return pa.table(
            {"a": node_ids[node_ids != root_ids], "b": root_ids[node_ids != root_ids]}
        )


def assign_component_ids(contents: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Map each ``key`` to a ``component_id``, the minimum ``doc_id`` in its connected component.

    ``contents`` has one row per distinct ``key``, with that key's minimum ``doc_id``.
    """
    components = connected_components(edges).withColumnRenamed("node", key)
    members = materialize(contents.join(components, key, "left"))
    linked = members.filter(F.isnotnull("component"))
    component_ids = linked.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labelled = lookup_join(linked, component_ids, ["component"], spread_by=key).select(
        key, "component_id"
    )
    return materialize(
        labelled.union(members.filter(F.isnull("component")).select(key, "doc_id"))
    )
