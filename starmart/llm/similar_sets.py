"""Exact Jaccard similarity and set similarity self-join, with length-based partitioning and pruning."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.classes import assign_component_ids
from starmart.operators.graph import connected_components
from starmart.operators.ids import generate_surrogate_id
from starmart.operators.joins import lookup_join, split_by_keys
from starmart.operators.ordered import add_running_totals
from starmart.sources.scratch import materialize


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two arrays of distinct values, or 0 if it is below ``threshold``.

    Two empty arrays have similarity 1. The intersection is skipped when the lengths alone rule out a match.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))

    def score_overlap(overlap: Column) -> Column:
        jaccard = overlap / (min_size + max_size - overlap)
        return F.when(jaccard >= threshold, jaccard).otherwise(0.0)

    similarity = F.transform(
        F.array(F.size(F.array_intersect(left, right))), score_overlap
    )[0]
    return (
        F.when(max_size == 0, 1.0)
        .when((min_size == 0) | (min_size / max_size < threshold), 0.0)
        .otherwise(similarity)
    )


def cluster_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Assign a ``component_id`` to rows of ``doc_id`` and ``members``, linking sets with similarity >= ``threshold``.

    Identical sets are deduplicated first, and sets with too many unique members to match any other are pruned.
    The rest are bucketed by length partition and rare member. A bucket's pairs are never fully enumerated: each
    pass compares a few pivots with the sets outside their cluster, and a bucket is finished once only one
    cluster remains in it. A million near-duplicates therefore cost a million comparisons.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    digest = F.unhex(F.md5(F.col("members").cast("string")))
    sets = materialize(
        sets.withColumns({"digest": digest, "set_id": generate_surrogate_id(0)})
    )
    min_ids = (F.min(name).alias(name) for name in ("set_id", "doc_id"))
    distinct_df = materialize(
        sets.groupBy("digest").agg(*min_ids, F.count("*").alias("copies"))
    )
    members = _explode_members(
        _deduplicate_sets(
            sets, distinct_df.filter(F.col("copies") > 1).select("digest")
        )
    )
    shared_members = materialize(
        members.groupBy("member").count().filter(F.col("count") > 1)
    )
    candidates = materialize(
        _filter_by_ids(sets, _find_candidate_ids(members, shared_members, threshold))
    )
    entries = _filter_multi_cluster_buckets(
        _assign_buckets(candidates, shared_members, threshold).withColumn(
            "class", F.col("set_id")
        )
    )
    edges = distinct_df.select(
        F.col("set_id").alias("a"), F.col("set_id").alias("b")
    ).limit(0)
    num_pivots = 1
    while not entries.isEmpty():
        # Pick pivots from the smallest clusters so the bucket quickly shrinks to just the largest one.
        ranked = add_running_totals(
            entries.withColumn("place", F.lit(1)),
            ["bucket"],
            ["class_size", "set_id"],
            ["place"],
        )
        ranked = materialize(
            ranked.select(
                "bucket", "set_id", "class", F.col("place_running").alias("place")
            )
        )
        new_edges = materialize(_verified(ranked, candidates, num_pivots, threshold))
        components = connected_components(new_edges).withColumnRenamed("node", "class")
        remaining = lookup_join(
            ranked.filter(F.col("place") > num_pivots),
            components,
            ["class"],
            spread_by="set_id",
        )
        entries = _filter_multi_cluster_buckets(
            remaining.select(
                "bucket", "set_id", F.coalesce("component", "class").alias("class")
            )
        )
        edges = edges.union(new_edges)
        num_pivots = 8 * num_pivots
    labels = assign_component_ids(
        distinct_df.select("set_id", "doc_id"), "set_id", edges
    )
    labels = distinct_df.join(labels.hint("merge"), "set_id").select(
        "digest", "component_id"
    )
    return lookup_join(
        sets.select("doc_id", "digest"), labels, ["digest"], spread_by="doc_id"
    ).drop("digest")


def _explode_members(sets: DataFrame) -> DataFrame:
    return sets.withColumn("length", F.size("members")).select(
        "set_id", "length", F.explode("members").alias("member")
    )


def _min_overlap(threshold: float) -> Column:
    """Return the minimum intersection size a set of the given ``length`` needs to reach ``threshold``."""
    return F.ceil(F.col("length") * threshold - 1e-9)


def _deduplicate_sets(sets: DataFrame, duplicate_digests: DataFrame) -> DataFrame:
    """Return each distinct set with its smallest ``set_id``, given the digests that occur more than once."""
    candidates, unique_sets = split_by_keys(sets, [sets["digest"]], duplicate_digests)
    deduplicated = candidates.groupBy("digest").agg(
        F.min("set_id").alias("set_id"), F.first("members").alias("members")
    )
    return unique_sets.select("set_id", "members").union(
        materialize(deduplicated.drop("digest"))
    )


def _find_candidate_ids(
    members: DataFrame, shared_members: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``set_id`` of every set with enough shared members to match another, plus a few false positives."""
    candidates, _ = split_by_keys(
        members, [members["member"]], shared_members.select("member")
    )
    shared_counts = candidates.groupBy("set_id", "length").count()
    return materialize(
        shared_counts.filter(F.col("count") >= _min_overlap(threshold)).select("set_id")
    )


def _filter_by_ids(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep sets whose ``set_id`` is in the materialized ``ids``, shuffling very few non-matching rows."""
    candidates, _ = split_by_keys(sets, [sets["set_id"]], ids)
    return candidates.select("set_id", "members").join(ids, "set_id", "semi")


def _assign_buckets(
    candidates: DataFrame, shared_members: DataFrame, threshold: float
) -> DataFrame:
    """Return ``bucket`` and ``set_id`` rows such that any two similar sets share a bucket.

    Similar sets share one of their rarest members (prefix filtering; Chaudhuri et al., 2006). The longer set is
    at most ``1 / threshold`` times as long, so it falls in the same length partition or the next. Members not in
    ``shared_members`` are the rarest of all and need no bucket.
    """
    # Use an outer join: Spark estimates the exploded size from the input sets and might broadcast it in an inner join.
    with_counts = lookup_join(
        _explode_members(candidates), shared_members, ["member"], spread_by="set_id"
    )
    by_frequency = with_counts.groupBy("set_id", "length").agg(
        F.sort_array(
            F.collect_list(F.when(F.isnotnull("count"), F.struct("count", "member")))
        ).alias("members")
    )
    prefix = F.slice(
        "members",
        1,
        F.greatest(F.size("members") - _min_overlap(threshold) + 1, F.lit(0)).cast(
            "int"
        ),
    )
    partition = F.floor(F.log("length") / math.log(1.001 / threshold))
    prefix_members = by_frequency.select(
        "set_id", partition.alias("partition"), F.inline(prefix)
    )
    buckets = F.array(
        *(F.xxhash64("member", F.col("partition") + offset) for offset in (0, 1))
    )
    return prefix_members.select(F.explode(buckets).alias("bucket"), "set_id")


def _filter_multi_cluster_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries in buckets with multiple clusters and add ``class_size``, the cluster's size within the bucket."""
    entries = materialize(entries)
    cluster_sizes = materialize(
        entries.groupBy("bucket", "class").agg(F.count("*").alias("class_size"))
    )
    multi_cluster_buckets = (
        cluster_sizes.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    cluster_sizes = lookup_join(
        cluster_sizes, multi_cluster_buckets, ["bucket"], spread_by="class", how="semi"
    )
    return materialize(
        lookup_join(
            entries, cluster_sizes, ["bucket", "class"], spread_by="set_id", how="inner"
        )
    )


def _verified(
    ranked: DataFrame, sets: DataFrame, num_pivots: int, threshold: float
) -> DataFrame:
    """Return edges ``a``-``b`` between the clusters of each pivot and the similar sets ranked after it in its bucket."""
    pivots = ranked.filter(F.col("place") <= num_pivots).toDF(
        "bucket", "pivot_id", "b", "pivot_place"
    )
    joined = lookup_join(
        ranked.withColumnRenamed("class", "a"),
        pivots,
        ["bucket"],
        spread_by="set_id",
        how="inner",
    )
    joined = joined.filter(
        (F.col("place") > F.col("pivot_place")) & (F.col("a") != F.col("b"))
    )
    pairs = materialize(joined.select("set_id", "pivot_id", "a", "b").distinct())
    # Later passes involve few sets, so prefilter to avoid shuffling the rest.
    candidate_sets, pivot_sets = (
        split_by_keys(sets, [sets["set_id"]], pairs.select(id_column))[0]
        for id_column in ("set_id", "pivot_id")
    )
    with_members = lookup_join(pairs, candidate_sets, ["set_id"], spread_by="pivot_id")
    with_members = lookup_join(
        with_members,
        pivot_sets.toDF("pivot_id", "pivot_members"),
        ["pivot_id"],
        spread_by="set_id",
        keys_from=pairs,
    )
    return (
        with_members.filter(
            jaccard_similarity("members", "pivot_members", threshold) > 0
        )
        .select("a", "b")
        .distinct()
    )
