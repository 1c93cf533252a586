"""Test SpotSigs signatures, Jaccard similarity and clustering against a reference built on sets of word tuples."""

from __future__ import annotations

import random
import re

import pytest

from starmart.llm.spotsigs import (
    STOP_WORDS,
    SpotSignatureConfig,
    compare_texts,
    cluster_similar_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    brute_force_components,
)
from tests.support import rows_shuffled, tuples


def chains(
    text: str | None, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower())
    following = [
        [word for word in words[pos + 1 :] if word not in spots.anchors]
        for pos in range(len(words))
    ]
    anchor_positions = [
        pos
        for pos, word in enumerate(words)
        if word in spots.anchors and following[pos]
    ] or range(len(words))
    return {
        (
            words[pos],
            *following[pos][spots.distance - 1 :: spots.distance][: spots.chain_length],
        )
        for pos in anchor_positions
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def random_sentence(rng: random.Random, length: int) -> list[str]:
    return [
        rng.choice(STOP_WORDS) if rng.random() < 0.4 else f"w{rng.randrange(300)}"
        for _ in range(length)
    ]


@pytest.mark.parametrize(
    ("spots", "threshold"),
    [
        (SpotSignatureConfig(), 0.0),
        (SpotSignatureConfig(("the", "a", "de"), 3, 2), 0.6),
    ],
)
def test_similarity_equals_jaccard_index_of_signatures(spark, draw, spots, threshold):
    originals = [random_sentence(draw, draw.randrange(150)) for _ in range(40)]
    texts = [*EDGE_CASE_TEXTS, "of the", *map(" ".join, originals)]
    other_texts = [
        *EDGE_CASE_TEXTS[::-1],
        "Of, THE!",
        *(
            " ".join(words[draw.randrange(60) :] + random_sentence(draw, 5))
            for words in originals
        ),
    ]
    rows = (
        compare_texts(
            create_documents_df(spark, texts, other=other_texts),
            ["other"],
            threshold,
            spots,
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, text, other_text in zip(rows, texts, other_texts, strict=True):
        expected = jaccard(chains(text, spots), chains(other_text, spots))
        assert row.near_other == pytest.approx(expected if expected >= threshold else 0)
        assert len(row.fingerprint) == 16 * len(chains(text, spots))
        assert (row.fingerprint == row.other_fingerprint) == (expected == 1)


def test_boilerplate_without_stop_words_does_not_change_fingerprint(spark):
    article = "The mayor opened a new bridge over the wide river."
    docs = create_documents_df(
        spark,
        [article],
        other=[f"Home | News | Login\n{article}\nShare Print Subscribe"],
    )
    assert compare_texts(docs, ["other"]).first().near_other == 1


def test_clusters_match_brute_force_with_many_near_duplicates(spark, draw):
    shared_prefix = random_sentence(draw, 150)
    source_words = random_sentence(draw, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(shared_prefix + random_sentence(draw, draw.choice([0, 4, 8, 60])))
            for _ in range(40)
        ),
    ]
    texts += [
        " ".join(source_words[start : start + draw.randrange(90, 130)])
        for start in range(0, 200, 10)
    ]
    draw.shuffle(texts)
    signatures = list(map(chains, texts))
    expected = brute_force_components(
        list(range(len(texts))),
        lambda a, b: jaccard(signatures[a], signatures[b]) >= 0.8,
    )
    assert (
        dict(tuples(cluster_similar_documents(create_documents_df(spark, texts))))
        == expected
    )


def test_handles_empty_input_and_duplicate_rows(spark):
    assert compare_texts(create_documents_df(spark, [], other=[]), ["other"]).isEmpty()
    assert cluster_similar_documents(create_documents_df(spark, [])).isEmpty()
    assert tuples(
        cluster_similar_documents(create_documents_df(spark, ["a b"] * 3, [2, 2, None]))
    ) == [(None, 2), (2, 2), (2, 2)]


def test_signatures_of_unrelated_texts_are_shuffled_only_for_counting(cluster, draw):
    texts = [" ".join(random_sentence(draw, 500)) for _ in range(100)]
    texts += [texts[0], f"{texts[1]} the very end"]
    with rows_shuffled(cluster, least_row_bytes=0) as shuffle_counts:
        component_ids = dict(
            tuples(cluster_similar_documents(create_documents_df(cluster, texts)))
        )
    assert component_ids == {doc_id: doc_id % 100 for doc_id in range(102)}
    assert 0 < sum(shuffle_counts) < 1.5 * sum(len(chains(text)) for text in texts)
