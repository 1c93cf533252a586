"""The operators as jobs over a data folder that holds ``documents.parquet`` and ``benchmark.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.backoff import score_leave_one_out
from starmart.llm.decontamination import find_contamination
from starmart.llm.language import identify_languages, train_language_model
from starmart.llm.mixing import round_robin_weights, plan_mix
from starmart.llm.pii import detect_pii, train_span_classifier
from starmart.llm.pii_candidates import STRICT_GENERATORS, PII_KINDS
from starmart.llm.pii_examples import generate_synthetic_examples
from starmart.llm.simhash import cluster_near_duplicates
from starmart.llm.spotsigs import cluster_similar_documents
from starmart.llm.substrings import remove_repeated_passages
from starmart.llm.token_files import read_documents, write_token_files
from starmart.sources.scratch import create_scratch_folder

END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items when they contain at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def export_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all documents to token files and return a summary of each stored document."""
    return export_and_verify(read_table(spark, data_dir, "documents"), output_dir)


def export_and_verify(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum.

    If ``output_dir`` is not set, the files go to the checkpoint directory and last until the application ends.
    """
    output_dir = output_dir or create_scratch_folder(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, END_ID)
    stored = read_documents(docs.sparkSession, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with round-robin source weights of 5, 2 and 1 and at most three passes per source."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return score_leave_one_out(read_table(spark, data_dir, "documents"))


def simhash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first, and hash each document's remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a hash of the strict-format matches."""
    docs = read_table(spark, data_dir, "documents")
    detections = detect_pii(
        docs, train_span_classifier(generate_synthetic_examples(docs))
    )
    strict_spans = F.filter("spans", lambda span: span["certain"])
    return detections.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(strict_spans, generator.kind))
            .cast("long")
            .alias(f"n_{generator.kind}")
            for generator in STRICT_GENERATORS
        ),
        F.sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def spot_signature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by spot signature Jaccard similarity >= 0.8, labelling each cluster with its smallest id."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by kind and then start offset."""
    spans_by_kind = F.concat(
        *(_filter_spans_by_kind(spans, kind) for kind in PII_KINDS)
    )
    entries = F.transform(
        spans_by_kind,
        lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return F.array_join(entries, ",")
