"""Document fingerprints from spot signatures (SpotSigs; Theobald, Siddharth and Paepcke, 2008).

Articles and auxiliary verbs are common in prose but rare in menus, advertisements and tables. A *spot
signature* is one such *anchor* word plus a short chain of the content words after it, so a text's signature set
captures its prose and ignores boilerplate. Texts are compared by the Jaccard similarity of their signature sets.

Sets of very different lengths cannot be similar, so length is used both to prune comparisons and to partition
the all-pairs similarity search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import select_id_and_text, ship_library
from starmart.llm.similar_sets import jaccard_similarity, cluster_similar_sets
from starmart.llm.words import (
    HASH_MULTIPLIERS,
    TokenizedTexts,
    to_list_array,
    mix64,
    deduplicate_per_text,
    chunk_texts,
)

# Articles, auxiliary verbs and the most common function words in English, French, German and Spanish.
STOP_WORDS = tuple("""
    a an and are as be been by can did do does for from had has have in is it of on that the this to was were will with
    au aux avec dans de des du elle en est et il la le les ont par pour que qui sont sur un une
    auf das dem den der die ein eine für haben hat ist mit nicht sich sind und von war wird zu
    al con del el es ha las los no para por se son su una y
    """.split())


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Settings for spot signature extraction.

    A signature is one of the ``anchors`` followed by ``chain_length`` content words spaced ``distance`` apart.
    """

    anchors: tuple[str, ...] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1

    def __post_init__(self) -> None:
        if min(self.chain_length, self.distance) < 1:
            raise ValueError("chain_length and distance must be at least 1")

    def of_texts(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts.folded(texts)
        is_anchor = np.isin(
            words.hashes,
            TokenizedTexts.folded(pa.array(self.anchors, pa.string())).hashes,
            kind="sort",
        )
        content_indices = np.flatnonzero(~is_anchor)
        # Append a sentinel that belongs to no text to terminate chains that run past the last content word.
        hashes = np.append(words.hashes[content_indices], np.uint64(0))
        text_indices = np.append(words.owner[content_indices], -1)
        next_content = np.cumsum(~is_anchor)
        is_chain_start = is_anchor & (text_indices[next_content] == words.owner)
        needs_fallback = (
            np.bincount(words.owner[is_chain_start], minlength=len(texts)) == 0
        )
        starts = np.flatnonzero(is_chain_start | needs_fallback[words.owner])
        chain_hashes = words.hashes[starts]
        for step in range(1, self.chain_length + 1):
            positions = np.minimum(
                next_content[starts] + step * self.distance - 1, len(content_indices)
            )
            chain_hashes = chain_hashes * np.uint64(HASH_MULTIPLIERS[0]) + hashes[
                positions
            ] * (text_indices[positions] == words.owner[starts])
        return to_list_array(
            *deduplicate_per_text(
                mix64(chain_hashes).view(np.int64),
                np.bincount(words.owner[starts], minlength=len(texts)),
            )
        )


def compute_signatures(
    spark: SparkSession,
    text: Column | str,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> Column:
    """Return a text's spot signatures as distinct 64-bit hashes in ascending order.

    Case and punctuation are ignored, and chains are truncated at the end of the text. If no anchor is followed
    by a content word, as in unsupported languages, every word is treated as an anchor. A text that is null or
    has no words produces an empty set.
    """
    ship_library(spark)

    def extract_signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [config.of_texts(texts[chunk]) for chunk in chunk_texts(texts)]
        )

    return F.arrow_udf(extract_signatures, "array<long>")(text)


def signatures_to_hex(signature_set: Column | str) -> Column:
    """Encode a signature set as a single string with 16 hexadecimal digits per signature."""
    return F.lower(
        F.array_join(
            F.transform(signature_set, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def compare_texts(
    pairs: DataFrame,
    other_columns: Sequence[str],
    threshold: float = 0.0,
    config: SpotSignatureConfig = SpotSignatureConfig(),
    keep_columns: Sequence[Column | str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Compare each row's text with other text columns in the same row, such as its revisions.

    Returns one row per input row with ``keep_columns``, the text's ``fingerprint`` and, for each of
    ``other_columns``, its ``<name>_fingerprint`` and the similarity ``near_<name>`` (0 if below ``threshold``).
    Texts that are null or have no words get an empty fingerprint and match only each other.
    """
    text_columns = [text_column, *other_columns]
    set_columns = [f"set_{i}" for i in range(len(text_columns))]
    signature_sets = (
        compute_signatures(pairs.sparkSession, text, config).alias(name)
        for text, name in zip(text_columns, set_columns)
    )
    output_columns = [signatures_to_hex(set_columns[0]).alias("fingerprint")]
    for other, name in zip(other_columns, set_columns[1:]):
        output_columns.append(signatures_to_hex(name).alias(f"{other}_fingerprint"))
        output_columns.append(
            jaccard_similarity(set_columns[0], name, threshold).alias(f"near_{other}")
        )
    return pairs.select(F.struct(*keep_columns).alias("kept"), *signature_sets).select(
        "kept.*", *output_columns
    )


def cluster_similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    config: SpotSignatureConfig = SpotSignatureConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their similarity is at least ``threshold``. The search is exact. Texts that are
    null or have no words form one cluster. Duplicate rows are preserved, and empty input produces empty output.
    """
    ship_library(docs.sparkSession)

    def extract_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "members": config.of_texts(batch["text"][chunk]),
                    }
                )

    signature_sets = select_id_and_text(docs, id_column, text_column).mapInArrow(
        extract_signatures, "doc_id long, members array<long>"
    )
    return cluster_similar_sets(signature_sets, threshold)
