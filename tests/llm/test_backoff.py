"""Test n-gram backoff scores against a dictionary-based reference model."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from starmart.llm.backoff import count_ngrams, score_leave_one_out, score_documents
from starmart.llm.sharding import BLOCK_BYTES_SETTING
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    words_of,
)
from tests.support import tuples


def counted(texts: list, order: int) -> Counter:
    """Count n-grams up to the given order. The empty n-gram is counted once per word."""
    tokenized_texts = map(words_of, texts)
    return Counter(
        tuple(words[start : start + n])
        for words in tokenized_texts
        for start in range(len(words))
        for n in range(order + 1)
        if start + n <= len(words)
    )


def reference_log_score(text: str | None, counts: Counter, order: int) -> float:
    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = words_of(text)
    return sum(
        math.log10(score(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )


def test_leave_one_out_scores_match_reference(sharded, draw):
    shared_text = random_text(draw, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        shared_text,
        shared_text,
        *(
            f"{random_text(draw, draw.randrange(80), 25)} {shared_text}"
            for _ in range(40)
        ),
    ]
    scores = (
        score_leave_one_out(create_documents_df(sharded, texts))
        .orderBy("doc_id")
        .collect()
    )
    corpus_counts = counted(texts, 3)
    assert [row.n_words for row in scores] == [len(words_of(text)) for text in texts]
    assert [sum(row.words_by_order) for row in scores] == [
        row.n_words for row in scores
    ]
    expected = [
        reference_log_score(text, corpus_counts - counted([text], 3), 3)
        for text in texts
    ]
    assert [row.log10_score for row in scores] == pytest.approx(expected)
    assert [row.perplexity for row in scores[:3]] == [None] * 3


@pytest.mark.parametrize("order", [1, 4])
def test_scores_documents_with_counts_from_training_corpus(spark, draw, order):
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES_SETTING, "1500")
    train_texts = [random_text(draw, 200, 6) for _ in range(3)]
    texts = [*EDGE_CASE_TEXTS, *(random_text(draw, 50, 8) for _ in range(20))]
    scores_df = score_documents(
        create_documents_df(session, texts),
        count_ngrams(create_documents_df(session, train_texts), order),
    )
    expected = [
        reference_log_score(text, counted(train_texts, order), order) for text in texts
    ]
    assert [
        score for _, score in tuples(scores_df.select("doc_id", "log10_score"))
    ] == pytest.approx(expected)


def test_scores_match_known_values_with_duplicate_and_null_ids(spark):
    scores_df = score_leave_one_out(
        create_documents_df(spark, ["a b", "a b", "b c"], ids=[1, 1, None])
    )
    duplicate_row = (1, pytest.approx(1 / math.sqrt(1 / 4 * 1 / 1)), [0, 1, 1, 0])
    null_id_row = (
        None,
        pytest.approx(1 / math.sqrt(2 / 4 * 0.4 * 0.4 / 4)),
        [1, 1, 0, 0],
    )
    assert tuples(scores_df.select("doc_id", "perplexity", "words_by_order")) == [
        null_id_row,
        duplicate_row,
        duplicate_row,
    ]


def test_empty_corpus_has_no_scores_and_empty_vocabulary(spark):
    empty_df = create_documents_df(spark, [])
    assert score_leave_one_out(empty_df).isEmpty()
    assert score_documents(
        create_documents_df(spark, ["a b"]), count_ngrams(empty_df)
    ).first().words_by_order == [2, 0, 0, 0]
