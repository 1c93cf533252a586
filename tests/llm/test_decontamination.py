"""Test the containment search against a brute-force comparison of all documents and benchmark items."""

from __future__ import annotations

import re

import pytest

from starmart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    signature_bits,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_text
from tests.support import tuples


def shingles(text: str | None) -> set[tuple]:
    words = [word.lower() for word in re.findall(r"[^\W_]+", text or "")]
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def expected_containment(
    texts: list, items: list, threshold: float = 0.8
) -> list[tuple]:
    shingles_by_item = list(map(shingles, items))
    return [
        (
            doc_id,
            item_id,
            len(doc_shingles & item_shingles),
            len(item_shingles),
            len(doc_shingles & item_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(shingles_by_item)
        if item_shingles
        and len(doc_shingles & item_shingles) / len(item_shingles) >= threshold
    ]


def create_benchmark_df(spark, items: list):
    return (
        create_documents_df(spark, items)
        .drop("item_id")
        .withColumnRenamed("doc_id", "item_id")
    )


@pytest.mark.parametrize(("threshold", "block_bytes"), [(0.8, 1 << 20), (0.5, 20_000)])
def test_finds_short_items_in_documents_of_any_size(
    spark, draw, threshold, block_bytes
):
    items = [
        *EDGE_CASE_TEXTS,
        *(random_text(draw, length) for length in (4, 5, 6, 9, 14, 14, 30, 60, 300)),
    ]
    texts = list(EDGE_CASE_TEXTS)
    for item in items[len(EDGE_CASE_TEXTS) :]:
        for length in (0, 40, 700, 12_000):
            quoted_words = item.split()[draw.choice([0, 0, 1, 2, 3, 12]) :]
            texts.append(
                f"{random_text(draw, length)} “{', '.join(quoted_words).upper()}” {random_text(draw, length // 2)}"
            )
    matches_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        threshold,
        block_bytes=block_bytes,
    )
    expected = expected_containment(texts, items, threshold)
    assert tuples(matches_df) == expected and 15 < len(expected) < len(texts)


def test_threshold_is_inclusive_and_duplicate_rows_each_match(spark):
    item = "a b c d e f g h i"
    docs = create_documents_df(
        spark, [item[2:], item[2:], item[4:], item], ids=[1, 1, 2, None]
    )
    matches_df = find_contamination(docs, create_benchmark_df(spark, [item]))
    assert tuples(matches_df) == [(None, 0, 5, 5, 1.0), *[(1, 0, 4, 5, 0.8)] * 2]
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, [item, item]))
    assert clean_df.columns == docs.columns and tuples(clean_df.select("doc_id")) == [
        (2,)
    ]


def test_empty_inputs_have_no_contamination(spark):
    texts = ["one two three four five"]
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, texts)
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, texts), create_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_signature_bits_increase_with_document_size_and_decrease_with_item_size():
    short_doc_bits, long_doc_bits = (
        signature_bits(size, 16, 0.8, 1e-9) for size in (256, 65_536)
    )
    assert signature_bits(256, 128, 0.8, 1e-9) < short_doc_bits < long_doc_bits < 20
