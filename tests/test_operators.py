"""Test generic operators against brute-force results, including skewed data where one key has at least a third of the rows."""

from __future__ import annotations

import itertools
import random
import threading
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.concurrent import map_concurrently
from starmart.operators.graph import connected_components, roll_up_forest
from starmart.operators.intervals import (
    UNBOUNDED_END,
    UNBOUNDED_START,
    find_covering_interval,
    count_active_members,
)
from starmart.operators.joins import find_hot_keys, lookup_join, split_by_keys
from starmart.operators.neighbours import GridSearch
from starmart.operators.ordered import (
    add_sequential_ids,
    add_running_totals,
    with_previous_row,
)
from starmart.operators.quantiles import (
    cumulative_distribution,
    interpolated_quantile,
    nearest_rank_quantile,
)
from starmart.operators.typos import find_single_edit_pairs
from tests.support import assert_same_rows, columns, get_explain_output, tuples


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


@pytest.fixture
def skewed(cluster, draw):
    """Return 600 randomly ordered rows, about two thirds of which have key 0."""
    keys = [draw.choice([0, 0, draw.randrange(40)]) for _ in range(600)]
    return columns(
        cluster,
        id=draw.sample(range(600), 600),
        key=keys,
        value=[draw.randrange(90) / 2 for _ in keys],
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_regular_join(cluster, skewed, how):
    df = skewed.withColumn("key", F.when(F.col("id") % 4 > 0, F.col("key")))
    lookup_df = columns(cluster, key=[0, 0, 1, 2, 99, None], name=list("abcdef"))
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], "id", how), df.join(lookup_df, "key", how)
    )


def test_salted_lookup_join_matches_int_and_long_keys(cluster, skewed):
    lookup_df = cluster.range(40).select(F.col("id").cast("int").alias("key"))
    assert (
        lookup_join(skewed, lookup_df, ["key"], "id", "inner").count() == skewed.count()
    )


def test_lookup_join_distributes_hot_key_across_partitions(cluster, skewed):
    joined_df = lookup_join(
        skewed, columns(cluster, key=range(40)), ["key"], "id"
    ).withColumn("task", F.spark_partition_id())
    partition_ids = [
        partition_id
        for key, partition_id in tuples(joined_df.select("key", "task"))
        if key == 0
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < 0.6 * len(partition_ids)


def test_salt_bucket_count_scales_with_hot_key_frequency(cluster):
    keys_df = columns(cluster, key=[*range(1001)] * 21 + [0] * 79 + [-1] * 20)
    assert tuples(find_hot_keys(keys_df).groupBy("_pieces").count()) == [
        (2, 1000),
        (5, 1),
    ]


def test_lookup_join_broadcasts_only_known_small_tables(spark):
    df = spark.range(10).selectExpr("id", "id AS key")
    small_df, large_df = (spark.range(size).toDF("key") for size in (100, 10**12))
    assert "BroadcastHashJoin" in get_explain_output(
        lookup_join(df, small_df, ["key"], "id")
    )
    assert "Broadcast" not in get_explain_output(
        lookup_join(df, large_df, ["key"], "id")
    )


def test_split_by_keys_has_no_false_negatives_and_few_false_positives(spark):
    df = columns(spark, key=[*range(5000), None], _block=range(5001))
    target_keys = {*range(0, 5000, 10), None}
    keys_df = columns(spark, key=list(target_keys)).select(F.col("key").cast("int"))
    candidates, unmatched = map(tuples, split_by_keys(df, [df["key"]], keys_df))
    assert target_keys <= {key for key, _ in candidates} and len(candidates) < 750
    assert sorted(row_id for _, row_id in candidates + unmatched) == list(range(5001))
    assert [
        split_df.count()
        for split_df in split_by_keys(df, [df["key"]], keys_df.limit(0))
    ] == [0, 5001]


def test_sequential_ids_are_contiguous_regardless_of_partitioning(skewed):
    expected_df = skewed.withColumn(
        "number", F.row_number().over(Window.orderBy(F.desc("key"), "id")) + 10
    )
    for df in (skewed, skewed.repartition(7, "value")):
        assert_same_rows(
            add_sequential_ids(df, [F.desc("key"), "id"], "number", after=10),
            expected_df,
        )


def test_running_totals_continue_across_partitions(skewed):
    key_window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.sum("value").over(key_window.orderBy("id")),
        F.sum("value").over(key_window),
    )
    assert_same_rows(
        add_running_totals(skewed, ["key"], ["id"], ["value"]), expected_df
    )


def test_previous_row_matches_lag_across_partitions(skewed):
    expected_df = skewed.select(
        "id", F.lag("id").over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert_same_rows(
        with_previous_row(skewed, ["key"], ["value", "id"], ["id"]).select(
            "id", "previous.id"
        ),
        expected_df,
    )


def test_quantiles_are_exact(skewed):
    values_by_key = defaultdict(list)
    for _, key, value in tuples(skewed):
        values_by_key[key].append(value)
    quantiles_df = (
        cumulative_distribution(skewed, ["key"])
        .groupBy("key")
        .agg(interpolated_quantile(0.9), nearest_rank_quantile(0.25))
    )
    assert tuples(quantiles_df) == [
        (
            key,
            pytest.approx(np.quantile(values_by_key[key], 0.9)),
            np.quantile(values_by_key[key], 0.25, method="inverted_cdf"),
        )
        for key in sorted(values_by_key)
    ]


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain_edges = [(node, node + 1) for node in range(120)]
    star_edges = [(500, node) for node in range(400, 700)]
    cycle_edges = [(1000, 1001), (1001, 1002), (1002, 1000), (1001, 1000)]
    a, b = zip(*chain_edges, *star_edges, *cycle_edges, (2000, 2000))
    nodes_by_component = defaultdict(list)
    for node, component in tuples(
        connected_components(columns(spark, a=a, b=b)).select("node", "component")
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(121)),
        list(range(400, 700)),
        [1000, 1001, 1002],
    ]


def test_forest_rollup_aggregates_subtrees_and_returns_null_for_cycles(spark):
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 9)},
        20: 1,
        30: 31,
        31: 30,
        32: 31,
        40: 40,
    }
    nodes_df = columns(
        spark, node=parents.keys(), parent=parents.values(), weight=[1] * len(parents)
    )
    expected_chain = [(node, 0, node, 9 - node + (node <= 1)) for node in range(9)]
    expected_cyclic = [(node, None, None, None) for node in (30, 31, 32, 40)]
    assert tuples(roll_up_forest(nodes_df)) == [
        *expected_chain,
        (20, 0, 2, 1),
        *expected_cyclic,
    ]


@pytest.mark.parametrize("scanned", [5, 1000])
def test_selects_latest_covering_interval(spark, draw, scanned):
    intervals = []
    for interval_id in range(150):
        start = draw.randrange(-60, 60)
        bounds = draw.choice(
            [(start, start + draw.randrange(-2, 9))] * 30 + [(UNBOUNDED_START, start)]
        )
        intervals.append((draw.choice([0, draw.randrange(30)]), *bounds, interval_id))
    intervals.append((1, 50, UNBOUNDED_END, 150))
    query_points = list(itertools.product(range(4), range(-70, 70)))
    expected = []
    for key, point in query_points:
        covering = [
            (start, interval_id)
            for interval_key, start, end, interval_id in intervals
            if interval_key == key and start <= point < end
        ]
        if covering:
            expected.append((key, point, max(covering)[1]))

    points_df = columns(spark, **dict(zip(["key", "point"], zip(*query_points))))
    intervals_df = columns(
        spark, **dict(zip(["key", "start", "end", "id"], zip(*intervals)))
    )
    assert (
        tuples(find_covering_interval(points_df, intervals_df, "key", "id", scanned))
        == expected
    )


def test_member_with_overlapping_intervals_is_counted_once(spark, draw):
    intervals = [
        (draw.randrange(2), draw.randrange(6), draw.randrange(30), draw.randrange(30))
        for _ in range(40)
    ]
    active_members = defaultdict(set)
    for group, member, start, end in intervals:
        for point in range(start, end):
            active_members[group, point].add(member)
    intervals_df = columns(
        spark, **dict(zip(["group", "member", "start", "end"], zip(*intervals)))
    )
    expected = sorted((*key, len(members)) for key, members in active_members.items())
    assert tuples(count_active_members(intervals_df, ["group"], "member")) == expected


def test_all_single_edit_pairs_are_found_once(spark, draw):
    def get_deletion_variants(text: str) -> list[str]:
        return [text[:i] + text[i + 1 :] for i in range(len(text))]

    texts = sorted(
        {"".join(draw.choices("ab ", k=draw.randrange(1, 6))) for _ in range(200)}
    )
    expected = []
    for a, b in itertools.combinations(texts, 2):
        if len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1:
            expected.append((a, b, "replace"))
        elif a in get_deletion_variants(b) or b in get_deletion_variants(a):
            expected.append((a, b, "insert_delete"))
    assert (
        tuples(find_single_edit_pairs(columns(spark, name=texts), "name")) == expected
    )


def test_grid_search_meets_tight_error_bound_with_dense_and_duplicate_points(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.uniform(0, 10, (300, 2)), rng.normal(5, 0.05, (400, 2)), [[10, 0]] * 300]
    )
    points_df = columns(
        spark, id=range(1000), group=[0] * 1000, x=points[:, 0], y=points[:, 1]
    )
    search = GridSearch(["x", "y"], extent=10, factor=1.01, slack=0.02, splits=10)
    neighbours = tuples(
        search.nearest(
            points_df.filter("id % 2 = 0"),
            points_df.filter("id % 2 = 1"),
            ["group"],
            "id",
        )
    )
    assert [query_id for query_id, _, _ in neighbours] == list(range(0, 1000, 2))
    for query_id, match_id, distance in neighbours:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert match_id % 2 == 1 and distance == pytest.approx(distances[match_id])
        assert distance <= 1.01 * distances[1::2].min() + 0.02


def test_jobs_run_concurrently_and_all_finish_before_error_propagates(spark):
    barrier = threading.Barrier(3, timeout=60)
    results = []

    def run_job(divisor: int) -> None:
        barrier.wait()
        results.append(6 // divisor)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, [0, 2, 3], run_job)
    assert sorted(results) == [2, 3]
