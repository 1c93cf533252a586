"""Substring deduplication: remove repeated passages using difference-cover anchors.

A *difference cover* is a set of residues whose pairwise differences produce every residue modulo a period.
Wherever two identical windows start, both therefore reach a cover position at the same offset within one
period (Burkhardt and Kärkkäinen, 2003). The algorithm has three steps:

1. Hash only the short *anchors* that start at cover positions, and count them across the corpus.
2. Extend each repeated anchor left and right to the full windows that contain it.
3. Group identical windows by a 128-bit hash and remove all but the earliest from the texts.

Occurrences are never compared pairwise, so even a passage found in a third of all documents costs no more
than its length per occurrence.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import select_id_and_text
from starmart.llm.sharding import (
    MESSAGE_SCHEMA,
    Sharding,
    unpack_responses,
    reduce_by_slot,
    distinct,
    tokenize_block,
)
from starmart.llm.words import (
    HASH_MULTIPLIERS,
    TokenizedTexts,
    to_list_array,
    offsets,
    to_string_array,
)

# Periods that have a perfect difference cover, mapped to the size of that cover.
_COVER_SIZES = {1: 1, 3: 2, 7: 3, 13: 4, 21: 5, 31: 6}

_MAX_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the input.

    Occurrences are ordered by document id, then by position. Returns one row per input row with ``doc_id``,
    the remaining ``text``, ``n_words``, ``n_removed``, and the ``removed`` spans as end-exclusive word
    positions. Each word is removed with its trailing whitespace; all other text is preserved. Null texts become
    empty, and texts shorter than the window are unchanged. Rows that share an id are not deduplicated against
    each other, null ids sort last, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    # Cap the period: a longer one needs fewer anchors, but they get shorter and more likely to repeat by chance.
    period = max(period for period in _COVER_SIZES if period <= max(2 * window // 3, 1))
    anchor_words = window - period + 1
    in_cover = np.isin(np.arange(period), difference_cover(period))
    texts = select_id_and_text(docs, id_column, text_column)
    anchor_sharding = Sharding.of(texts)
    window_sharding = replace(
        anchor_sharding, lanes=len(HASH_MULTIPLIERS), combine=np.minimum
    )

    def extract_anchors(
        words: TokenizedTexts,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.flatnonzero(
            in_cover[words.place % period] & words.begins(anchor_words)
        )
        return starts, *distinct(words.shingles(anchor_words, starts)[None])

    def find_candidate_windows(
        words: TokenizedTexts, anchor_counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, _, slots = extract_anchors(words)
        repeated_starts = starts[unpack_responses(anchor_counts)[slots] > 1]
        is_candidate = _coverage_mask(
            len(words),
            repeated_starts - np.minimum(words.place[repeated_starts], period - 1),
            repeated_starts + 1,
        )
        starts = np.flatnonzero(is_candidate & words.begins(window))
        return starts, *distinct(
            np.stack(
                [
                    words.shingles(window, starts, multiplier)
                    for multiplier in HASH_MULTIPLIERS
                ]
            )
        )

    def count_anchors(block_key: tuple, block: pa.Table) -> pa.Table:
        _, keys, slots = extract_anchors(tokenize_block(block))
        return anchor_sharding.parcels(block_key[0].as_py(), keys, np.bincount(slots))

    def extend_anchors(
        block_key: tuple, block: pa.Table, anchor_counts: pa.Table
    ) -> pa.Table:
        words = tokenize_block(block)
        starts, keys, slots = find_candidate_windows(words, anchor_counts)
        return window_sharding.parcels(
            block_key[0].as_py(),
            keys,
            reduce_by_slot(np.minimum, slots, _ids(block)[words.owner[starts]]),
        )

    def remove_duplicates(block: pa.Table, responses: pa.Table) -> pa.Table:
        words = tokenize_block(block)
        is_anchor_response = responses["of_anchors"].to_numpy()
        starts, _, slots = find_candidate_windows(
            words, responses.filter(is_anchor_response)
        )
        text_indices = words.owner[starts].astype(np.int64)
        in_earlier_document = (
            unpack_responses(responses.filter(~is_anchor_response))[slots]
            < _ids(block)[text_indices]
        )
        _, per_doc_slots = distinct((text_indices << 32 | slots)[None])
        duplicate_starts = starts[
            in_earlier_document
            | (
                reduce_by_slot(np.minimum, per_doc_slots, starts)[per_doc_slots]
                < starts
            )
        ]
        return _remove_words(
            block,
            words,
            _coverage_mask(len(words), duplicate_starts, duplicate_starts + window),
        )

    blocks = anchor_sharding.blocks(texts)
    anchor_counts = anchor_sharding.totals(
        blocks.applyInArrow(count_anchors, MESSAGE_SCHEMA)
    )
    min_doc_ids = window_sharding.totals(
        blocks.cogroup(anchor_counts.groupBy("asker")).applyInArrow(
            extend_anchors, MESSAGE_SCHEMA
        )
    )
    responses = anchor_counts.withColumn("of_anchors", F.lit(True)).union(
        min_doc_ids.select("*", F.lit(False))
    )
    return blocks.cogroup(responses.groupBy("asker")).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return the lexicographically first minimum-size difference cover modulo ``period``."""
    candidates = combinations(range(period), _COVER_SIZES[period])
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _ids(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(_MAX_ID).to_numpy()


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any ``[start, end)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_words(
    block: pa.Table, words: TokenizedTexts, is_removed: np.ndarray
) -> pa.Table:
    """Remove the words flagged in ``is_removed`` and build the block's result rows."""
    is_last = ~words.begins(2)
    first_word_indices = np.flatnonzero(
        is_removed & ((words.place == 0) | ~np.roll(is_removed, 1))
    )
    last_word_indices = np.flatnonzero(
        is_removed & (is_last | ~np.roll(is_removed, -1))
    )
    text_indices = words.owner[first_word_indices]
    terminators = words.bounds[1:] - 1
    byte_starts = words.starts[first_word_indices]
    byte_ends = np.where(
        is_last[last_word_indices],
        terminators[text_indices],
        words.starts.take(last_word_indices + 1, mode="clip"),
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[terminators] = False
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False
    sizes = (
        np.diff(words.bounds)
        - 1
        - np.bincount(text_indices, byte_ends - byte_starts, len(block)).astype(
            np.int64
        )
    )
    bounds = [
        words.place[first_word_indices].astype(np.int64),
        words.place[last_word_indices].astype(np.int64) + 1,
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": to_string_array(words.data[keep_mask], offsets(sizes)).cast(
                pa.string()
            ),
            "n_words": words.counts,
            "n_removed": np.bincount(words.owner[is_removed], minlength=len(block)),
            "removed": to_list_array(
                spans, np.bincount(text_indices, minlength=len(block))
            ),
        }
    )
