"""Near-duplicate detection using SimHash (Charikar, 2002) and a binary trie self-join.

Exact duplicates share a fingerprint, so only distinct fingerprints are joined. Two fingerprints within
Hamming distance ``k`` match on at least one of ``k + 1`` disjoint sets of bits. Those bits form the top
levels of a trie, where no mismatches are allowed, and Spark distributes the subtries below them. A subtrie
too large for one task is split again in the same way, without losing any pairs. Each task traverses its
subtries in node pairs, accumulates the Hamming distance between their paths, and prunes pairs that exceed ``k``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.classes import UnionFind, assign_component_ids
from starmart.llm.corpus import select_id_and_text, ship_library, shuffle_partitions
from starmart.operators.joins import fits_broadcast, lookup_join, split_by_keys
from starmart.sources.scratch import materialize

FINGERPRINT_BITS = 64
_SEED = 42

# Maximum number of node pairs the traversal expands at a time.
_FRONTIER_BATCH_SIZE = 1 << 15


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each row.

    A bit is set if it is set in the XXH64 hashes of more than half of the text's shingles, counting repeats,
    after ASCII lowercasing. A text shorter than ``shingle_words`` is a single shingle; a null or blank text
    has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    ship_library(docs.sparkSession)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = b"".join(
                _compute_simhash(text.as_buffer().to_pybytes(), shingle_words)
                for text in batch["text"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.frombuffer(fingerprints, ">i8").astype("i8"),
                }
            )

    return select_id_and_text(docs, id_column, text_column).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and the ``component_id`` assigned by ``cluster_fingerprints``.

    Null and blank texts form one cluster. Duplicate rows are preserved, a cluster with only null ids has a
    null ``component_id``, and empty input produces empty output.
    """
    return cluster_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words, id_column, text_column)),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows with a null id are dropped. Rows that share an id are kept or dropped together, then deduplicated on
    id and text. Unless there are duplicate ids, only a few of the retained texts are shuffled.
    """
    clusters = cluster_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    canonical_counts = clusters.groupBy("doc_id").agg(
        F.count_if(is_canonical).alias("firsts")
    )
    duplicates = materialize(canonical_counts.filter(F.col("firsts") != 1))
    dropped_ids = duplicates.filter(F.col("firsts") == 0).select("doc_id")
    doc_id = docs[id_column].cast("long")
    docs_with_id = docs.filter(doc_id.isNotNull())
    is_dropped = doc_id == dropped_ids["doc_id"]
    if fits_broadcast(dropped_ids):
        retained = docs_with_id.join(F.broadcast(dropped_ids), is_dropped, "anti")
    else:
        candidates, unmatched = split_by_keys(docs_with_id, [doc_id], dropped_ids)
        retained = unmatched.union(candidates.join(dropped_ids, is_dropped, "anti"))
    return (
        retained
        if duplicates.filter(F.col("firsts") > 1).isEmpty()
        else retained.dropDuplicates([id_column, text_column])
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, trie_leaves: int = 50_000
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``trie_leaves`` caps the
    number of fingerprints in any subtrie given to a task and does not affect the result.
    """
    if not 0 <= max_distance < math.log2(trie_leaves):
        raise ValueError(
            "max_distance must not be negative, and trie_leaves must exceed 2 to its power"
        )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    edges = _links(distinct_df.select("fingerprint"), max_distance, trie_leaves)
    labels = assign_component_ids(distinct_df, "fingerprint", edges)
    return lookup_join(
        fingerprints, labels, ["fingerprint"], spread_by="doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = b"".join(
        [xxhash.xxh64_digest(b" ".join(shingle), _SEED) for shingle in shingles]
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, FINGERPRINT_BITS)
    return np.packbits(bits.sum(axis=0, dtype=np.int32) > len(bits) // 2).tobytes()


def _links(distinct_df: DataFrame, max_distance: int, trie_leaves: int) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as all fingerprint pairs within ``max_distance``."""

    def join_subtries(leaves: pa.Table) -> pa.Table:
        subtries = leaves["subtrie"].to_numpy()
        fingerprints = leaves["fingerprint"].to_numpy()
        order = np.lexsort([fingerprints.view(np.uint64), subtries])
        subtries = subtries[order]
        fingerprints = fingerprints[order]
        union_find = UnionFind(len(fingerprints))
        for left, right in _trie_self_join(
            subtries, fingerprints.view(np.uint64), max_distance
        ):
            union_find.link(left, right)
        return union_find.edges(fingerprints)

    leaves = _partition_into_subtries(distinct_df, max_distance, trie_leaves)
    num_tasks = max(
        shuffle_partitions(distinct_df.sparkSession), leaves.count() // trie_leaves
    )
    return leaves.groupBy(F.pmod("subtrie", F.lit(num_tasks))).applyInArrow(
        join_subtries, "a long, b long"
    )


def _partition_into_subtries(
    distinct_df: DataFrame, max_distance: int, trie_leaves: int
) -> DataFrame:
    """Return ``subtrie`` and ``fingerprint`` rows, with at most ``trie_leaves`` rows per subtrie.

    Every pair of fingerprints within ``max_distance`` shares at least one subtrie.
    """
    completed, pending, masks = (
        None,
        distinct_df.withColumn("mask", F.lit(0).cast("long")),
        {0},
    )
    while True:
        refined_masks = {mask: _refine_mask(mask, max_distance) for mask in masks}
        map_args = [
            arg
            for mask in masks
            for arg in (
                _signed_long_literal(mask),
                F.array(*map(_signed_long_literal, refined_masks[mask])),
            )
        ]
        leaves = pending.select(
            "fingerprint",
            F.explode(F.create_map(*map_args)[F.col("mask")]).alias("mask"),
        )
        leaves = leaves.withColumn(
            "subtrie",
            F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))),
        )
        leaves = leaves if completed is None else leaves.distinct()
        oversized = materialize(
            leaves.groupBy("subtrie").count().filter(F.col("count") > trie_leaves)
        )
        if oversized.isEmpty():
            return (
                leaves if completed is None else completed.unionByName(leaves)
            ).select("subtrie", "fingerprint")
        within_limit = lookup_join(
            leaves, oversized, ["subtrie"], spread_by="fingerprint", how="anti"
        )
        completed = (
            within_limit if completed is None else completed.unionByName(within_limit)
        )
        pending = materialize(
            lookup_join(
                leaves, oversized, ["subtrie"], spread_by="fingerprint", how="semi"
            )
        )
        masks = {mask for child_masks in refined_masks.values() for mask in child_masks}


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split the unset bits into ``max_distance + 1`` disjoint bands and return ``mask`` extended by each band."""
    unset_bits = [1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    return [
        mask | sum(unset_bits[band :: max_distance + 1])
        for band in range(max_distance + 1)
    ]


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)).cast("long")


def _trie_self_join(
    subtries: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, the indices of all pairs within ``max_distance`` in each subtrie.

    Fingerprints are sorted within each subtrie, so a node is an index range that splits into its children at
    the first fingerprint whose next bit is 1. A frontier has one column per node pair, holding both ranges
    and the accumulated Hamming distance.
    """
    _, starts, sizes = np.unique(subtries, return_index=True, return_counts=True)
    bit_prefix_sums: dict[int, np.ndarray] = {}
    stack = [
        (
            0,
            np.stack(
                [starts, starts + sizes, starts, starts + sizes, 0 * starts]
            ).astype(np.int32),
        )
    ]
    while stack:
        depth, frontier = stack.pop()
        if frontier.shape[1] > _FRONTIER_BATCH_SIZE:
            stack.extend((depth, half) for half in np.array_split(frontier, 2, axis=1))
            continue
        # Two single-leaf nodes cannot branch further, so compare their fingerprints directly.
        left, left_end, right, right_end, _ = frontier
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1) | (
            depth == FINGERPRINT_BITS
        )
        left = left[is_leaf_pair]
        right = right[is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            if depth not in bit_prefix_sums:
                bit_prefix_sums[depth] = np.cumsum(
                    np.insert(fingerprints >> FINGERPRINT_BITS - 1 - depth & 1, 0, 0),
                    dtype=np.int32,
                )
            stack.append(
                (
                    depth + 1,
                    _expand_frontier(
                        frontier[:, ~is_leaf_pair], bit_prefix_sums[depth], max_distance
                    ),
                )
            )


def _expand_frontier(
    frontier: np.ndarray, bit_prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the pairs of non-empty child nodes within ``max_distance``, omitting symmetric duplicates."""
    left, left_end, right, right_end, distances = frontier
    left_split = left_end - (bit_prefix_sums[left_end] - bit_prefix_sums[left])
    right_split = right_end - (bit_prefix_sums[right_end] - bit_prefix_sums[right])
    pairs = np.hstack(
        [
            [left, left_split, right, right_split, distances],
            [left_split, left_end, right_split, right_end, distances],
            [left, left_split, right_split, right_end, distances + 1],
            [left_split, left_end, right, right_split, distances + 1],
        ]
    )
    left, left_end, right, right_end, distances = pairs
    return pairs[
        :,
        (distances <= max_distance)
        & (left < left_end)
        & (right < right_end)
        & (left <= right),
    ]
