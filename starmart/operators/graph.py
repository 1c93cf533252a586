"""Connected components and hierarchy rollups in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge ``a``-``b`` to another node with its ``component``, a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the node with the
    lowest hash within two hops, and the remaining edges between these groups form the next graph.
    The graph shrinks by a constant fraction regardless of topology, and any star collapses in one iteration.
    """
    contractions = []
    edges = materialize(_normalize_edges(edges))
    while not contractions or not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges = materialize(
            _normalize_edges(
                _relabel(
                    _relabel(edges, "a", "b", representatives),
                    "b",
                    "a",
                    representatives,
                )
            )
        )

    labels = contractions.pop()
    for representatives in reversed(contractions):
        labels = _relabel(representatives, "component", "node", labels)
    return materialize(labels) if contractions else labels


def roll_up_forest(nodes: DataFrame) -> DataFrame:
    """Compute each node's ``root``, ``depth`` and ``subtree_weight`` from ``node``, ``parent`` and ``weight``.

    Roots have a null parent, and every parent must exist as a node. All three results are null for nodes
    that are on or lead into a cycle. Uses pointer jumping, which doubles the hop count on each iteration.
    """
    ancestors = nodes.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        F.isnotnull("parent").cast("bigint").alias("depth"),
        F.col("weight").alias("subtree_weight"),
    )
    max_hops, active_count = 1, None
    while True:
        active_nodes = ancestors.filter(F.col("depth") == max_hops)
        # If no node reached its root in an iteration, no deeper node can reach one either.
        previous_count = active_count
        active_count = active_nodes.count()
        if active_count in (0, previous_count):
            break
        weight_deltas = active_nodes.groupBy(F.col("root").alias("node")).agg(
            F.sum("subtree_weight").alias("gain")
        )
        jumps = ancestors.select(
            F.col("node").alias("root"),
            F.col("root").alias("top"),
            F.col("depth").alias("rest"),
        )
        joined = lookup_join(ancestors, jumps, ["root"], spread_by="node").join(
            weight_deltas, "node", "left"
        )
        ancestors = materialize(
            joined.select(
                "node",
                F.col("top").alias("root"),
                (F.col("depth") + F.col("rest")).alias("depth"),
                (F.col("subtree_weight") + F.zeroifnull("gain")).alias(
                    "subtree_weight"
                ),
            )
        )
        max_hops *= 2
    has_root = F.col("depth") < max_hops
    return ancestors.select(
        "node",
        *(F.when(has_root, F.col(name)).alias(name) for name in ancestors.columns[1:]),
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a`` < ``b``, and deduplicate."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the node within two hops that has the lowest seeded hash."""

    def sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("id")
        )

    adjacency = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other")
    )
    one_hop = adjacency.groupBy("other").agg(
        F.min(F.least(sort_key("node"), sort_key("other"))).alias("first")
    )
    two_hops = lookup_join(adjacency, one_hop, ["other"], spread_by="node", how="inner")
    return two_hops.groupBy("node").agg(F.min("first")["id"].alias("component"))


def _relabel(
    df: DataFrame, column: str, spread_by: str, labels: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup_join(df, lookup_df, [column], spread_by)
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
