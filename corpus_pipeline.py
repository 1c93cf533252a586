"""From raw documents to token files: language ID, near-deduplication, decontamination, mixing and encoding.

Each stage takes a session, the previous stage's output and the data directory. Its result is materialized
as Parquet, so losing an executor never requires recomputing more than part of one stage.

Every stage operates on full document texts and handles nulls, duplicate rows and empty input as documented
by its operator. All stages except the last pass through every input column, regardless of name.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.language import filter_by_language, train_language_model
from starmart.llm.mixing import round_robin_weights, mix_sources
from starmart.llm.queries import SOURCE_WEIGHTS, export_and_verify, read_table
from starmart.llm.simhash import drop_near_duplicates
from starmart.session import build_session
from starmart.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents with no letters or no confident match."""
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the 5-word shingles of any benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights of 5, 2 and 1, assigned round-robin. Upsampled copies keep their ID."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, location: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each document's position, length and checksum."""
    return export_and_verify(docs, location)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The token files are kept if a ``location`` is given.

    The first stage drops null and empty texts, or all texts if none has a language label. A null source is
    mixed like any other. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (write_stage_name, write_stage) = PIPELINE_STAGES
    for name, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return materialize(write_stage(spark, docs, sf_dir, location), write_stage_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_folder", help="gets the token files")
    options = parser.parse_args()
    written = run(
        build_session("corpus pipeline"), options.data_folder, options.output_folder
    )
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
