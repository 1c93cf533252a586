"""Language model scoring with stupid backoff (Brants et al., 2007), to detect garbled and unusual documents.

No model is held in memory. The n-grams of a corpus are counted into a hash-partitioned table, the
exploded n-grams of the documents are joined to that table, and the scores are summed per
document. Hashes are shuffled in columnar batches, one row per document block and shard.

A word scores ``count(n-gram) / count(its context)`` for the longest known n-gram that ends in it, times
``alpha`` for every longer n-gram that its position allows. An out-of-vocabulary word backs off once more,
to one over the total word count. Words are compared without normalization.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.corpus import select_id_and_text
from starmart.llm.sharding import (
    MESSAGE_SCHEMA,
    Sharding,
    unpack_responses,
    distinct,
    tokenize_block,
)
from starmart.llm.words import TokenizedTexts, to_list_array

# Hash bits that distinguish n-grams within a shard. About one in a few hundred million collides.
_SHARD_KEY_BITS = 48

_SCORES_SCHEMA = "doc_id long, n_words long, log10_score double, perplexity double, words_by_order array<long>"


@dataclass(frozen=True)
class NgramCounts:
    """Counts of all n-grams of up to ``order`` words. ``table`` has one row per shard and can be persisted."""

    table: DataFrame
    order: int
    sharding: Sharding


def count_ngrams(
    docs: DataFrame,
    order: int = 3,
    min_count: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> NgramCounts:
    """Count the n-grams of all documents and keep those that occur at least ``min_count`` times."""
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = select_id_and_text(docs, id_column, text_column)
    sharding = Sharding.of(texts)
    sharding = replace(sharding, key_bits=min(sharding.bits + _SHARD_KEY_BITS, 64))
    return NgramCounts(
        sharding.table(_count_block_ngrams(texts, order, sharding), min_count),
        order,
        sharding,
    )


def score_documents(
    docs: DataFrame,
    counts: NgramCounts,
    alpha: float = 0.4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document against the n-gram counts of a reference corpus, such as one of trusted quality.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_words``, ``log10_score`` (summed over
    words), ``perplexity`` and ``words_by_order`` (how many words matched an n-gram of order 0, 1, ...).
    Null or empty text has score 0 and null perplexity. Empty input produces empty output, and with empty
    counts every word is out of vocabulary.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    if (bits := Sharding.of(texts).bits) > counts.sharding.bits:
        finer_sharding = replace(counts.sharding, bits=bits)
        counts = NgramCounts(
            finer_sharding.reshard(counts.table), counts.order, finer_sharding
        )
    return _score(texts, counts, alpha, leave_out_own=False)


def score_leave_one_out(
    docs: DataFrame,
    order: int = 3,
    alpha: float = 0.4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document against the counts of all other rows, so its own n-grams cannot inflate its score.

    The output format matches ``score_documents``. Duplicate rows still count towards each other's scores.
    """
    # An n-gram that occurs once is in no other document, so pruning it does not affect the scores.
    counts = count_ngrams(docs, order, 2, id_column, text_column)
    return _score(
        select_id_and_text(docs, id_column, text_column),
        counts,
        alpha,
        leave_out_own=True,
    )


def _score(
    texts: DataFrame, counts: NgramCounts, alpha: float, leave_out_own: bool
) -> DataFrame:
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be above 0 and at most 1")
    order, sharding = counts.order, counts.sharding

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        words = tokenize_block(block)
        position_counts = _ngram_counts_by_position(
            words, unpack_responses(responses), order, sharding, leave_out_own
        )
        word_scores, matched_orders = _word_scores(words, position_counts, alpha)
        doc_scores = np.bincount(words.owner, word_scores, len(block)).astype(float)
        words_by_order = np.bincount(
            words.owner * (order + 1) + matched_orders,
            minlength=len(block) * (order + 1),
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "log10_score": doc_scores,
                "perplexity": pa.array(
                    10 ** (-doc_scores / np.maximum(words.counts, 1)),
                    mask=words.counts == 0,
                ),
                "words_by_order": to_list_array(
                    words_by_order, np.full(len(block), order + 1)
                ),
            }
        )

    joined = sharding.join(_count_block_ngrams(texts, order, sharding), counts.table)
    return (
        sharding.blocks(texts)
        .cogroup(joined.groupBy("asker"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _count_block_ngrams(texts: DataFrame, order: int, sharding: Sharding) -> DataFrame:
    """Count each distinct n-gram per block. Key 0 is the empty n-gram, which occurs once per word."""

    def count_block(group_key: tuple, block: pa.Table) -> pa.Table:
        words = tokenize_block(block)
        keys, counts = np.unique(
            _ngram_keys(words, order, sharding), return_counts=True
        )
        return sharding.parcels(
            group_key[0].as_py(),
            np.insert(keys, 0, 0)[None],
            np.insert(counts, 0, len(words)),
        )

    return sharding.blocks(texts).applyInArrow(count_block, MESSAGE_SCHEMA)


def _ngram_keys(words: TokenizedTexts, order: int, sharding: Sharding) -> np.ndarray:
    """Return the hash keys of all unigrams, then all bigrams, and so on. Keys are never 0."""
    keys = np.concatenate([words.shingles(length) for length in range(1, order + 1)])
    keys >>= 64 - sharding.key_bits
    return np.maximum(keys, 1, out=keys)


def _ngram_counts_by_position(
    words: TokenizedTexts,
    corpus_counts: np.ndarray,
    order: int,
    sharding: Sharding,
    leave_out_own: bool,
) -> list[np.ndarray]:
    """Return the count of the n-gram starting at each word, for n = 0 to ``order``."""
    key_indices = distinct(_ngram_keys(words, order, sharding)[None])[1] + 1
    position_counts = [
        np.maximum(corpus_counts[0] - leave_out_own * words.counts, 1)[words.owner]
    ]
    for length in range(1, order + 1):
        is_start = words.begins(length)
        current_indices, key_indices = np.split(
            key_indices, [np.count_nonzero(is_start)]
        )
        counts = corpus_counts[current_indices]
        if leave_out_own:
            _, doc_ngram_ids = distinct(
                (words.owner[is_start].astype(np.int64) << 32 | current_indices)[None]
            )
            counts -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
        position_counts.append(np.zeros(len(words), np.int64))
        position_counts[length][is_start] = counts
    return position_counts


def _word_scores(
    words: TokenizedTexts, position_counts: list[np.ndarray], alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log10 score and the order of the n-gram it matched."""
    ratios = 1 / position_counts[0]
    matched_orders = np.zeros(len(words), np.int32)
    for length in range(1, len(position_counts)):
        starts = np.flatnonzero(position_counts[length] > 0)
        ratios[starts + length - 1] = (
            position_counts[length][starts]
            / np.maximum(position_counts[length - 1], position_counts[length])[starts]
        )
        matched_orders[starts + length - 1] = length
    backoffs = np.minimum(words.place + 1, len(position_counts) - 1) - matched_orders
    return np.log10(ratios) + backoffs * np.log10(alpha), matched_orders
