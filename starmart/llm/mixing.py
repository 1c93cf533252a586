"""Mix data sources to target weights, using subset sums to meet each word budget.

Each source's target is met by full passes over all its documents plus one partial pass. For the partial pass,
documents are counted by exact size. Proportional allocation across sizes fills most of the budget, a bounded
knapsack fills the remainder, and a seeded ordering determines which documents of each size are sampled.
A single task only needs a source's size histogram: a source of ``n`` words has fewer than ``sqrt(2 n)`` distinct sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import literal_map
from starmart.llm.corpus import ship_library, word_count
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import add_sequential_ids, add_running_totals
from starmart.sources.scratch import materialize

# Maps a source's name and rank to its weight. Ranks are zero-based, in code point order with nulls last.
WeightFunction = Callable[[Column, Column], Column]

# Approximate budget reserved for the knapsack solver. Its dynamic programming table has twice as many entries.
_KNAPSACK_BUDGET = 1 << 16


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up sources by name, falling back to ``default``."""

    def get_weight(source: Column, rank: Column) -> Column:
        weight_map = literal_map(
            {
                name: float(weight)
                for name, weight in weights.items()
                if name is not None
            }
        )
        source_weight = F.try_element_at(weight_map.cast("map<string, double>"), source)
        return F.coalesce(
            F.when(source.isNull(), weights.get(None)).otherwise(source_weight),
            F.lit(default),
        )

    return get_weight


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles through ``weights`` in source name order."""
    return lambda source, rank: F.lit([float(weight) for weight in weights])[
        (rank % len(weights)).cast("int")
    ]


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget is ``budget_share`` of the total corpus size, allocated to sources by weight. Each target is capped
    at ``max_passes`` times the source's size, and the excess is redistributed to the other sources. ``size`` is
    the document length and defaults to the word count of ``text``; pass a token count column to mix by tokens.
    A source meets its rounded target if the documents available to the knapsack can sum to it, and gets the
    closest reachable sum otherwise.

    Returns one row per input row with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (size times
    copies), ``source`` and ``copies``. Null is a valid source, and null or negative sizes and weights count as 0.
    Documents of size 0 are only included in full passes. Duplicate rows count as separate documents. The result
    is deterministic for given rows and seed, regardless of row order or partitioning. Empty input returns no rows.
    """
    if budget_share < 0 or max_passes < 1:
        raise ValueError(
            "budget_share must not be negative, and max_passes must be at least 1"
        )
    ship_library(docs.sparkSession)
    doc_sizes = materialize(
        docs.select(*_document_key_columns(id_column, source_column, size))
    )
    # Build a non-null join key that also sorts the null source last.
    doc_sizes = doc_sizes.withColumn(
        "name", F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    )
    size_counts = materialize(
        doc_sizes.groupBy("name", "source", "size").agg(F.count("*").alias("documents"))
    )
    source_targets = _compute_source_targets(
        size_counts, weights, budget_share, max_passes
    )

    def compute_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        passes, budget = divmod(
            round(histogram["target"][0].as_py()),
            max(histogram["source_size"][0].as_py(), 1),
        )
        selected_counts = fit_budget(
            histogram["size"].to_numpy(),
            histogram["documents"].to_numpy(),
            budget,
            seed,
        )
        quota_columns = {
            "passes": np.full_like(selected_counts, passes),
            "chosen": selected_counts,
        }
        return pa.table(
            {
                name: histogram[name]
                for name in ("rank", "size", "source_size", "target")
            }
            | quota_columns
        )

    quota_schema = "rank long, size long, source_size long, target double, passes long, chosen long"
    quotas = materialize(
        lookup_join(size_counts, source_targets, ["name"], spread_by="size")
        .groupBy("rank")
        .applyInArrow(compute_quotas, quota_schema)
    )
    ranked = lookup_join(
        doc_sizes, source_targets.select("name", "rank"), ["name"], spread_by="doc_id"
    ).drop("name")
    sampling_columns = {"lot": F.xxhash64("doc_id", F.lit(seed)), "place": F.lit(1)}
    numbered = add_running_totals(
        ranked.withColumns(sampling_columns),
        ["rank", "size"],
        ["lot", "doc_id"],
        ["place"],
    )
    copies = F.col("passes") + (F.col("place_running") <= F.col("chosen")).cast("long")
    plan = lookup_join(
        numbered, quotas, ["rank", "size"], spread_by="doc_id", keys_from=ranked
    )
    plan = plan.withColumns({"copies": copies, "taken": copies * F.col("size")})
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    **plan_kwargs,
) -> DataFrame:
    """Resample ``docs`` to the copy counts from ``plan_mix``, preserving all columns.

    Rows with the same id, source and size are indistinguishable, so each gets their rounded mean copy count.
    """
    plan = plan_mix(
        docs,
        weights,
        size=size,
        id_column=id_column,
        source_column=source_column,
        **plan_kwargs,
    )
    join_key = F.struct("doc_id", "source", "size").alias("key")
    copy_counts = plan.groupBy(join_key).agg(F.round(F.avg("copies")).alias("copies"))
    keyed_docs = docs.select(
        F.struct(*_document_key_columns(id_column, source_column, size)).alias("key"),
        F.struct("*").alias("row"),
    )
    sampled = keyed_docs.join(copy_counts.filter(F.col("copies") > 0), "key")
    return sampled.select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    ).select("row.*")


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to select, up to ``counts``, for a total size close to ``budget``."""
    selected_counts = np.zeros(len(sizes), np.int64)
    order = [
        index
        for index in np.random.default_rng(seed).permutation(len(sizes)).tolist()
        if sizes[index]
    ]
    fraction = max(budget - _KNAPSACK_BUDGET, 0) / max(int(sizes @ counts), 1)
    carry = 0.0
    # Carry the rounding remainder to the next smaller size so that rare sizes are sampled proportionally too.
    for index in sorted(order, key=sizes.__getitem__, reverse=True):
        carry += fraction * sizes[index] * counts[index]
        selected_counts[index] = min(carry // sizes[index], counts[index])
        carry -= selected_counts[index] * sizes[index]
    remaining = budget - int(sizes @ selected_counts)
    for index in order:
        extra_count = min(
            max(remaining - 2 * _KNAPSACK_BUDGET, 0) // sizes[index],
            counts[index] - selected_counts[index],
        )
        selected_counts[index] += extra_count
        remaining -= extra_count * sizes[index]
    return selected_counts + _solve_knapsack(
        sizes, counts - selected_counts, remaining, order
    )


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, order: list[int]
) -> np.ndarray:
    """Return the counts per size whose total size is closest to ``budget``.

    Ties go to the smaller total. Sizes earlier in ``order`` are preferred.
    """
    # Binary splitting reduces this to a 0/1 knapsack: bundles of 1, 2, 4, ... plus a remainder can form any count.
    bundles = [
        (index, min(1 << power, int(counts[index]) + 1 - (1 << power)))
        for power in range(int(counts.max(initial=0)).bit_length())
        for index in order
        if counts[index] >> power
    ]
    reachable = np.zeros(2 * budget + 1, bool)
    last_bundle = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    for bundle_index, (index, doc_count) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = int(sizes[index]) * doc_count
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], last_bundle[new_sums] = True, bundle_index
    sums = np.flatnonzero(reachable)
    selected_counts = np.zeros(len(sizes), np.int64)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        index, doc_count = bundles[last_bundle[total]]
        selected_counts[index] += doc_count
        total -= sizes[index] * doc_count
    return selected_counts


def _document_key_columns(
    id_column: str, source_column: str, size: Column | None
) -> list[Column]:
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    source = F.col(source_column).cast("string")
    return [
        F.col(id_column).cast("long").alias("doc_id"),
        source.alias("source"),
        size.alias("size"),
    ]


def _compute_source_targets(
    size_counts: DataFrame,
    weights: WeightFunction,
    budget_share: float,
    max_passes: int,
) -> DataFrame:
    """Compute each source's ``rank``, ``source_size`` and ``target`` (weight times a common scale, up to its cap)."""
    totals = size_counts.groupBy("name", "source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    sources = add_sequential_ids(totals, ["name"], "rank", after=-1)
    weight = F.greatest(
        weights(F.col("source"), F.col("rank")).cast("double"), F.lit(0.0)
    )
    cap = F.col("source_size") * float(max_passes)
    scale = 0.0
    prev_capped_count = -1
    while True:
        is_capped = weight * scale > cap
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.select(
                "name",
                "rank",
                "source_size",
                F.least(weight * scale, cap).alias("target"),
            )
        scale = max(
            scale, (budget_share * total_size - (capped_size or 0)) / uncapped_weight
        )
        prev_capped_count = capped_count
