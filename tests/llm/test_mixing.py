"""Test that source mixing meets its word-count targets, is unbiased by document size and is deterministic."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import (
    weights_by_name,
    fit_budget,
    round_robin_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    words_of,
)
from tests.support import tuples


def expected_allocations(sizes: Counter) -> dict:
    """Allocate the budget by weights 5, 2 and 1, capping each source at 3x its size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}, {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        allocations = {
            name: (sizes.total() - sum(capped.values()))
            * weight
            / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped_weights
                if allocations[name] > 3 * sizes[name]
            }
        ):
            return capped | allocations
        capped |= newly_capped


def test_targets_are_redistributed_and_met_regardless_of_partitioning(cluster, draw):
    sources = (
        ["hot"] * 300 + ["A"] * 12 + ["", "é", "￿", "🥝", None] * 50 + ["void"] * 3
    )
    texts = [
        random_text(draw, draw.choice([7, 7, draw.randrange(60)])) for _ in sources[:-3]
    ] + EDGE_CASE_TEXTS[:3]
    docs = create_documents_df(cluster, texts, source=sources)
    plan = plan_mix(docs, round_robin_weights([5, 2, 1])).orderBy("doc_id").collect()

    assert [row.size for row in plan] == [len(words_of(text)) for text in texts]
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    expected = expected_allocations(source_sizes)
    assert {row.source: row.target for row in plan} == pytest.approx(
        expected
    ) and expected["A"] == 3 * source_sizes["A"]
    assert dict(sampled_sizes) == pytest.approx(expected, abs=0.5)
    assert all(
        row.taken == row.size * row.copies
        and row.copies <= 3
        and row.source_size == source_sizes[row.source]
        for row in plan
    )
    assert (
        plan_mix(docs.repartition(5, "text"), round_robin_weights([5, 2, 1]))
        .orderBy("doc_id")
        .collect()
        == plan
    )


def test_upsampling_and_downsampling_preserve_columns(spark):
    docs = create_documents_df(
        spark,
        ["a b"] * 6,
        ids=[1, 1, None, 3, 4, 5],
        source=["books", "books", None, "web", "web", "spam"],
    )
    mixed_df = mix_sources(
        docs,
        weights_by_name({"books": 4, None: 1, "web": 1}),
        size=F.length("text"),
        seed=3,
    )
    assert mixed_df.columns == docs.columns
    assert tuples(mixed_df.groupBy("source").count()) == [
        (None, 1),
        ("books", 4),
        ("web", 1),
    ]


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(
        create_documents_df(spark, [], source=[]), round_robin_weights([1])
    ).isEmpty()


def test_oversized_budget_repeats_every_document_max_passes_times(spark):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS[3:], source=["a", "b"] * 3)
    assert {
        row.copies
        for row in plan_mix(
            docs, weights_by_name({}, default=1.0), budget_share=9, max_passes=2
        ).collect()
    } == {2}


def test_knapsack_matches_brute_force_optimum(draw):
    for _ in range(200):
        sizes = np.array(sorted(draw.sample(range(40), 4)))
        counts = np.array([draw.randrange(1, 5) for _ in sizes])
        budget = draw.randrange(sizes @ counts + 1)
        selected_counts = fit_budget(sizes, counts, budget)
        min_error = min(
            abs(sizes @ subset - budget)
            for subset in product(*(range(count + 1) for count in counts))
        )
        assert (
            abs(sizes @ selected_counts - budget) == min_error
            and (selected_counts <= counts).all()
        )


def test_large_budget_is_met_exactly_without_size_bias():
    sizes = np.arange(1, 20_001)
    counts = 10**9 // sizes**2 + 1
    budget = int(0.37 * (sizes @ counts))
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget and (selected_counts <= counts).all()
    for bucket in np.array_split(np.arange(len(sizes)), 5):
        assert sizes[bucket] @ selected_counts[bucket] / (
            sizes[bucket] @ counts[bucket]
        ) == pytest.approx(0.37, abs=0.01)
