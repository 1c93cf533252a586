"""Test the SimHash trie self-join against a brute-force comparison of all fingerprint pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from starmart.llm.classes import UnionFind
from starmart.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    compute_fingerprints,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    brute_force_components,
    random_text,
    words_of,
)
from tests.support import columns, rows_shuffled, tuples


def simhash(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_match_reference_simhash(spark, draw):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C d",
        *(random_text(draw, length) for length in (3, 4, 5, 100, 5000)),
    ]
    actual = [
        value % 2**64
        for _, value in tuples(compute_fingerprints(create_documents_df(spark, texts)))
    ]
    assert actual == list(map(simhash, texts))


@pytest.mark.parametrize(
    ("distance", "trie_leaves"), [(3, 50_000), (3, 60), (0, 60), (5, 50_000)]
)
def test_clusters_match_brute_force_with_skewed_subtrie(
    cluster, draw, distance, trie_leaves
):
    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in draw.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, 2**63, *(draw.getrandbits(64) for _ in range(60))]
    fingerprints += [
        flip_random_bits(fingerprints[5], draw.randrange(7)) for _ in range(200)
    ]
    for _ in range(250):
        fingerprints.append(
            flip_random_bits(
                draw.choice(fingerprints[:60] + fingerprints[-30:]), draw.randrange(6)
            )
        )
    draw.shuffle(fingerprints)
    fingerprints_df = columns(
        cluster,
        doc_id=range(len(fingerprints)),
        fingerprint=np.array(fingerprints, np.uint64).view(np.int64),
    )
    actual = dict(
        tuples(
            cluster_fingerprints(fingerprints_df, distance, trie_leaves).select(
                "doc_id", "component_id"
            )
        )
    )
    assert actual == brute_force_components(
        list(actual),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance,
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark, draw):
    long_text = random_text(draw, 3000)
    short_text = random_text(draw, 50)
    docs = create_documents_df(
        spark,
        [
            f"{long_text} more",
            long_text.upper(),
            short_text,
            short_text,
            None,
            "",
            "alone",
        ],
        ids=[4, 3, 7, 7, 9, 8, None],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert tuples(deduplicated_df.select("doc_id", "fingerprint")) == [
        (doc_id, "fingerprint") for doc_id in (3, 7, 8)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_union_find_reduces_chain_and_clique_to_one_edge_per_non_root_node():
    union_find = UnionFind(3000)
    union_find.link(np.arange(1999), np.arange(1, 2000))
    union_find.link(*(indices + 2000 for indices in np.triu_indices(999, 1)))
    assert (
        union_find.edges(np.arange(3000))["b"].to_pylist() == [0] * 1999 + [2000] * 998
    )


def test_deduplicates_identical_rows(spark, draw):
    first = random_text(draw, 50)
    second = random_text(draw, 50)
    docs = create_documents_df(spark, [first, first, first, second], ids=[1, 1, 2, 3])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert tuples(deduplicated_df.select("doc_id", "text")) == [(1, first), (3, second)]


def test_retained_texts_are_not_shuffled_with_broadcast_disabled(cluster, draw):
    texts = [random_text(draw, 1000) for _ in range(100)]
    docs = create_documents_df(
        cluster, [*texts, *texts[:3], random_text(draw, 1000)], ids=[*range(103), None]
    )
    with rows_shuffled(cluster, least_row_bytes=1000) as shuffle_counts:
        deduplicated_df = drop_near_duplicates(docs)
        assert deduplicated_df.columns == docs.columns
        assert tuples(deduplicated_df.select("doc_id", "text")) == list(
            enumerate(texts)
        )
    assert sum(shuffle_counts) < 10
