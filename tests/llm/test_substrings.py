"""Test anchor-based substring deduplication against a brute-force scan of all word windows."""

from __future__ import annotations

import pytest

from starmart.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    words_of,
)
from tests.support import tuples


def expected_removed_positions(texts: list, window: int) -> list[set[int]]:
    seen, removed = set(), []
    for words in map(words_of, texts):
        removed.append(set())
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed[-1].update(range(start, start + window))
            seen.add(ngram)
    return removed


def assert_matches_brute_force(spark, texts: list, window: int) -> None:
    docs = create_documents_df(spark, texts, range(-5, len(texts) - 5))
    rows = remove_repeated_passages(docs, window).orderBy("doc_id").collect()
    for row, text, removed in zip(
        rows, texts, expected_removed_positions(texts, window), strict=True
    ):
        words = words_of(text)
        assert {
            pos for start, end in row.removed for pos in range(start, end)
        } == removed
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert removed or row.text == (text or "")


def test_finds_only_passages_of_at_least_twenty_words_at_any_offset(sharded, draw):
    texts = [*EDGE_CASE_TEXTS, random_text(draw, 20_000, 2)]
    for length in (19, 20, 21, 55):
        for offset in range(13):
            passage = random_text(draw, length)
            texts += [
                f"{random_text(draw, prefix_len)} {passage}\n{random_text(draw, draw.randrange(3))}"
                for prefix_len in (offset, draw.randrange(26))
            ]
    draw.shuffle(texts)
    assert_matches_brute_force(sharded, texts, 20)


@pytest.mark.parametrize("window", [1, 5, 11, 50])
def test_overlapping_passages_match_brute_force_across_window_sizes(
    spark, draw, window
):
    source_words = words_of(random_text(draw, 300))
    texts = [
        " ".join(source_words[start : start + draw.randrange(90)])
        + " "
        + random_text(draw, 30, 2)
        for start in range(0, 300, 7)
    ]
    draw.shuffle(texts)
    assert_matches_brute_force(spark, texts, window)


def test_preserves_whitespace_and_does_not_deduplicate_rows_with_same_id(spark):
    docs = create_documents_df(
        spark, ["a b c", "a b c", " x\ta b\n c  y\n", "z a b c\n"], ids=[1, 1, 2, None]
    )
    deduplicated_df = remove_repeated_passages(docs, window=3).select("doc_id", "text")
    assert tuples(deduplicated_df) == [
        (None, "z "),
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ty\n"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()


def test_difference_cover_modulo_thirteen_has_four_offsets():
    assert difference_cover(13) == (0, 1, 3, 9)
