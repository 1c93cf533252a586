"""Test the jobs and the pipeline on sample documents against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import queries
from starmart.llm.token_files import TokenSequences
from starmart.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    brute_force_components,
    sample_folder,
    read_sample_rows,
    words_of,
)
from tests.llm.test_decontamination import expected_containment
from tests.llm.test_mixing import expected_allocations
from tests.llm.test_pii import STRICT_PII_RULES, find_strict_spans
from tests.llm.test_simhash import simhash
from tests.llm.test_token_files import ids_of
from tests.support import tuples


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return the sample texts indexed by doc_id, which starts at 0."""
    return [
        row["text"]
        for row in sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"])
    ]


@pytest.fixture(scope="module")
def items() -> list[str]:
    return [
        row["text"]
        for row in sorted(read_sample_rows("benchmark"), key=lambda row: row["item_id"])
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_token_rows(docs: list[tuple[int, str]]) -> list[tuple]:
    encoded = [np.array([*ids_of(text), queries.END_ID], "<u4") for _, text in docs]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc[0], offset, len(token_ids), zlib.crc32(token_ids))
        for doc, offset, token_ids in zip(docs, offsets, encoded)
    ]


def expected_simhash_clusters(texts: dict[int, str]) -> dict[int, int]:
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    return brute_force_components(
        list(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )


def test_benchmark_leaks(spark, texts, items):
    assert (
        tuples(queries.benchmark_leaks(spark, sample_folder()))
        == expected_containment(texts, items)
        != []
    )


def test_simhash_clusters(spark, texts):
    expected = [
        (doc_id, f"{simhash(texts[doc_id]):016x}", component_id)
        for doc_id, component_id in expected_simhash_clusters(
            dict(enumerate(texts))
        ).items()
    ]
    assert tuples(queries.simhash_clusters(spark, sample_folder())) == expected


def test_pii_report_lists_spans_and_leaves_clean_text_unchanged(spark, texts):
    for row in queries.pii_report(spark, sample_folder()).collect():
        text, spans = texts[row.doc_id], find_strict_spans(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans)) and set(
            formatted_spans
        ) <= set(row.spans.split(","))
        assert [row[f"n_{kind}"] for kind in STRICT_PII_RULES] == [
            sum(span[0] == kind for span in spans) for kind in STRICT_PII_RULES
        ]
        assert ("secret:" in row.spans) == ('token = "' in text.lower())
        assert spans or "secret:" in row.spans or row.redacted_sha256 == sha256(text)


def test_language_prediction_accuracy_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("documents", "sf0.01")
    }
    rows = queries.language_predictions(spark, sample_folder("sf0.01")).collect()
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % row.doc_id) % 3 == 1 for row in rows
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, items):
    docs = queries.read_table(spark, sample_folder(), "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result_df = materialize(stage(spark, docs, sample_folder()))
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        stage_outputs.append(tuples(docs.select("doc_id", "text", "source")))
    language_filtered, deduplicated, decontaminated, mixed = stage_outputs

    assert len(language_filtered) > 0.97 * len(read_sample_rows("documents"))
    canonical_ids = expected_simhash_clusters(
        {doc_id: text for doc_id, text, _ in language_filtered}
    ).values()
    assert (
        deduplicated
        == [row for row in language_filtered if row[0] in canonical_ids]
        != language_filtered
    )
    contaminated_indices = {
        index
        for index, *_ in expected_containment(
            [text for _, text, _ in deduplicated], items
        )
    }
    assert (
        decontaminated
        == [
            row
            for index, row in enumerate(deduplicated)
            if index not in contaminated_indices
        ]
        != deduplicated
    )
    source_sizes, sampled_sizes = (
        Counter(source for _, text, source in rows for _ in words_of(text))
        for rows in (decontaminated, mixed)
    )
    assert set(mixed) < set(decontaminated) and dict(sampled_sizes) == pytest.approx(
        expected_allocations(source_sizes), rel=0.05
    )
    assert tuples(
        corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, sample_folder())
    ) == expected_token_rows([row[:2] for row in mixed])


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS + EDGE_CASE_TEXTS], ids=["empty", "odd"]
)
def test_pipeline_handles_edge_case_and_empty_inputs(spark, tmp_path, texts):
    docs = create_documents_df(
        spark, texts, lang=["en", None] * (len(texts) // 2), source=[None] * len(texts)
    )
    # Deliberately corrupt row: a null ID and a single invalid UTF-8 byte as the text.
    corrupt_df = docs.limit(1).withColumns(
        {"doc_id": F.lit(None), "text": F.unhex(F.lit("ff")).cast("string")}
    )
    docs.union(corrupt_df).write.parquet(str(tmp_path / "documents.parquet"))
    spark.sql("SELECT 1L AS item_id, repeat('again ', 6) AS text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    token_rows = tuples(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens"))
    )
    assert token_rows == expected_token_rows(list(enumerate(texts))[3:8])
    sequences = TokenSequences(str(tmp_path / "tokens"))
    assert sum(mask.true_count for _, mask in sequences) == sum(
        row[2] for row in token_rows
    )
