"""Detect benchmark items in training documents with size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its distinct word shingles found in the document.
MinHash estimates Jaccard similarity instead, which for a given containment falls as the document gets
longer and the item shorter. So, as in LSH Ensemble (Zhu et al., 2016), both are partitioned by size,
and each pair of partitions gets the signature length that its worst case needs. Signatures are
one-permutation MinHash (Li et al., 2012): the minimum hash in each of ``2 ** bits`` bins, with one bin
per band. Pairs that collide in a band are candidates, and their containment is then computed exactly.

The documents are never shuffled. The benchmark is indexed in blocks of bounded size, and each block is
broadcast for one scan of the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import select_id_and_text, ship_library, total_text_bytes
from starmart.llm.words import (
    TokenizedTexts,
    chunk_by_size,
    offsets,
    places,
    deduplicate_per_text,
    chunk_texts,
)
from starmart.sources.scratch import materialize

_MATCHES_SCHEMA = "doc_id long, item_id long, shared_shingles long, item_shingles long"

# Candidates are verified in batches of about this many shingles.
_VERIFY_BATCH_SIZE = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-9,
    block_bytes: int = 16 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match documents to the ``benchmark`` rows (``item_id``, ``text``) whose containment is at least ``threshold``.

    Returns ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment`` for each matching
    pair of rows, including duplicates. Case and punctuation are ignored. A text that is null or has fewer
    than ``shingle_words`` words has no shingles and matches nothing. There are no false positives; a pair exactly
    at the threshold is missed with probability at most ``miss_rate``. A block holds about ``block_bytes`` of items.
    Null ids are preserved, and the result is empty if either input is empty.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and shingle_words >= 1):
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, and shingle_words must be positive"
        )
    ship_library(docs.sparkSession)
    texts = select_id_and_text(docs, id_column, text_column)
    items = select_id_and_text(benchmark, "item_id", "text")
    n_blocks = math.ceil(total_text_bytes(items) / block_bytes)
    blocks = [items]
    if n_blocks > 1:
        block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks))
        bucketed_items = materialize(items.withColumn("block", block))
        blocks = [
            bucketed_items.filter(F.col("block") == block_id)
            for block_id in range(n_blocks)
        ]
    indexes = (
        _ItemIndex(block.toArrow(), threshold, shingle_words, miss_rate)
        for block in blocks
    )
    matches = reduce(
        DataFrame.union, (_search_index(texts, index) for index in indexes)
    )
    return matches.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **search_options
) -> DataFrame:
    """Drop rows whose id is flagged by ``find_contamination``, using a null-safe anti join. Keeps all columns."""
    contaminated_ids = (
        find_contamination(docs, benchmark, id_column=id_column, **search_options)
        .select("doc_id")
        .distinct()
    )
    return docs.join(
        contaminated_ids, docs[id_column].eqNullSafe(contaminated_ids["doc_id"]), "anti"
    )


def signature_bits(
    document_size: int, item_size: int, threshold: float, miss_rate: float
) -> int:
    """Return the fewest bin index bits that keep the miss probability at the threshold within ``miss_rate``."""
    min_overlap = math.ceil(threshold * item_size - 1e-9)
    for bits in range(1, 64):
        # A shared shingle causes a band collision unless a smaller hash falls into the same bin.
        load_factor = (document_size + item_size) / 2**bits
        shingle_miss_prob = (
            load_factor / 2
            if load_factor < 1
            else 1 + math.expm1(-load_factor) / load_factor
        )
        if shingle_miss_prob**min_overlap <= miss_rate:
            return bits
    return 64


def _search_index(texts: DataFrame, index: _ItemIndex) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                yield from broadcast_index.value.matches(batch[chunk])

    matches = materialize(texts.mapInArrow(search_partition, _MATCHES_SCHEMA))
    broadcast_index.destroy()
    return matches


class _ShingleSets:
    """The sorted, distinct shingle hashes of each text, stored in one flat array."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, shingle_words: int):
        words = TokenizedTexts.folded(texts)
        counts = np.maximum(words.counts - shingle_words + 1, 0)
        self.hashes, self.sizes = deduplicate_per_text(
            words.shingles(shingle_words), counts
        )
        self.bounds = offsets(self.sizes)

    def partitions(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``min_size`` and each shingle's text index, hash and XOR delta, per size partition.

        A partition covers sizes in ``[min_size, 2 * min_size)``. The *XOR delta* is the XOR with the text's
        next smaller hash. A hash is the minimum of its bin if and only if its delta has a bin index bit set,
        so one array encodes the MinHash signatures of all lengths.
        """
        min_sizes = 2 ** np.frexp(self.sizes)[1].astype(np.int64) // 2
        for min_size in np.unique(min_sizes[min_sizes > 0]).tolist():
            members = np.flatnonzero(min_sizes == min_size)
            text_indices = np.repeat(members, self.sizes[members])
            ranks = places(self.sizes[members])
            hashes = self.hashes[self.bounds[text_indices] + ranks]
            yield min_size, text_indices, hashes, np.where(
                ranks > 0, hashes ^ np.roll(hashes, 1), ~np.uint64(0)
            )


class _ItemIndex:
    """Index of one benchmark block, with the MinHash values of each size partition sorted for lookup."""

    def __init__(
        self, items: pa.Table, threshold: float, shingle_words: int, miss_rate: float
    ):
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.miss_rate = miss_rate
        self.ids = items["doc_id"].combine_chunks()
        self.items = _ShingleSets(items["text"], shingle_words)
        self.partitions = []
        for min_size, item_indices, hashes, deltas in self.items.partitions():
            order = np.argsort(hashes)
            self.partitions.append(
                (
                    min_size,
                    item_indices[order].astype(np.int32),
                    hashes[order],
                    deltas[order],
                )
            )

    def matches(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        docs = _ShingleSets(batch["text"], self.shingle_words)
        verified = [
            self._verified(docs, doc_index, item_indices)
            for doc_index, item_indices in self._candidates(docs)
        ]
        if verified:
            doc_indices, item_indices, overlaps = np.hstack(verified)
            columns = [
                batch["doc_id"].take(doc_indices),
                self.ids.take(item_indices),
                overlaps,
                self.items.sizes[item_indices],
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "item_id", "shared_shingles", "item_shingles"]
            )

    def _candidates(self, docs: _ShingleSets) -> Iterator[tuple[int, np.ndarray]]:
        """Yield documents with the items whose signatures collide with theirs in any bin, without duplicate pairs."""
        for min_doc_size, doc_indices, hashes, deltas in docs.partitions():
            hash_order = np.argsort(hashes)
            doc_indices = doc_indices[hash_order]
            hashes = hashes[hash_order]
            deltas = deltas[hash_order]
            for (
                min_item_size,
                item_indices,
                item_hashes,
                item_deltas,
            ) in self.partitions:
                bin_shift = 64 - signature_bits(
                    2 * min_doc_size, min_item_size, self.threshold, self.miss_rate
                )
                minima = np.flatnonzero(deltas >> bin_shift)
                match_starts = np.searchsorted(item_hashes, hashes[minima])
                is_match = item_hashes.take(match_starts, mode="clip") == hashes[minima]
                doc_order = np.argsort(doc_indices[minima[is_match]])
                minima = minima[is_match][doc_order]
                match_starts = match_starts[is_match][doc_order]
                counts = (
                    np.searchsorted(item_hashes, hashes[minima], "right") - match_starts
                )
                for start, end in pairwise(
                    [
                        *np.flatnonzero(np.diff(doc_indices[minima], prepend=-1)),
                        len(minima),
                    ]
                ):
                    entries = np.repeat(
                        match_starts[start:end], counts[start:end]
                    ) + places(counts[start:end])
                    candidates = np.unique(
                        item_indices[entries[item_deltas[entries] >> bin_shift > 0]]
                    )
                    for chunk in chunk_by_size(
                        self.items.sizes[candidates], _VERIFY_BATCH_SIZE
                    ):
                        yield doc_indices[minima[start]], candidates[chunk]

    def _verified(
        self, docs: _ShingleSets, doc_index: int, item_indices: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that meet the threshold as three rows: document index, item index and overlap size."""
        doc_hashes = docs.hashes[docs.bounds[doc_index] : docs.bounds[doc_index + 1]]
        sizes = self.items.sizes[item_indices]
        item_hashes = self.items.hashes[
            np.repeat(self.items.bounds[item_indices], sizes) + places(sizes)
        ]
        is_present = (
            doc_hashes.take(np.searchsorted(doc_hashes, item_hashes), mode="clip")
            == item_hashes
        )
        overlaps = np.add.reduceat(is_present, offsets(sizes)[:-1], dtype=np.int64)
        return np.stack([np.full_like(overlaps, doc_index), item_indices, overlaps])[
            :, overlaps / sizes >= self.threshold
        ]
