"""The data quality report written by each load."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.rules import RULES
from starmart.plans.bronze import read_export_records
from starmart.plans.silver import get_latest_products, with_quality_metrics
from starmart.sources.extracts import EXPORT_TABLE, Extracts
from starmart.sources.filesystem import Location
from starmart.sources.scratch import create_scratch_folder

METRICS_FILE = "quality_metrics.json"

_DOCUMENT_SCHEMA = (
    "input_path string, bronze_count bigint, silver_count bigint, duplicates_after_dedup bigint, "
    f"avg_completeness_score double, anomalies struct<{', '.join(f'{rule.name}: bigint' for rule in RULES)}>"
)


class DuplicateCodesError(RuntimeError):
    """Raised when Silver contains duplicate codes, which would propagate to the product table."""


def silver_summary(scored: DataFrame) -> DataFrame:
    """Compute the row count, duplicate code count, mean completeness and violations per rule in one pass.

    Grouping by code first detects duplicates, and needs no shuffle when run directly after deduplication.
    """
    per_code = scored.groupBy("code").agg(
        F.count("*").alias("rows"),
        F.sum("completeness_score").alias("score"),
        *(F.count_if(rule.fires()).alias(rule.name) for rule in RULES),
    )
    return per_code.agg(
        F.zeroifnull(F.sum("rows")).alias("silver_count"),
        F.count_if(F.col("rows") > 1).alias("duplicates_after_dedup"),
        F.try_divide(F.sum("score"), F.sum("rows")).alias("avg_completeness_score"),
        F.struct(
            *(F.zeroifnull(F.sum(rule.name)).alias(rule.name) for rule in RULES)
        ).alias("anomalies"),
    )


def write_metrics(
    input_path: str, bronze: DataFrame, scored: DataFrame, location: str
) -> dict:
    """Compute and return a run's metrics, overwriting the JSON report in ``location``.

    Raises ``DuplicateCodesError`` after writing the report if any code is duplicated.
    """
    summary = silver_summary(scored).first().asDict(recursive=True)
    metrics = {"input_path": input_path, "bronze_count": bronze.count(), **summary}
    metrics_json = json.dumps(metrics, indent=2, ensure_ascii=False)
    (Location(scored.sparkSession, location) / METRICS_FILE).replace_text(
        metrics_json + "\n"
    )
    if duplicate_count := summary["duplicates_after_dedup"]:
        raise DuplicateCodesError(
            f"{duplicate_count} codes occur more than once in the Silver table of {input_path}"
        )
    return metrics


def read_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Read the quality report in ``location`` as a single flattened row."""
    metrics = spark.read.schema(_DOCUMENT_SCHEMA).json(
        f"{location}/{METRICS_FILE}", multiLine=True
    )
    return metrics.select("*", "anomalies.*").drop("anomalies")


def quality_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the export's quality report and return its metrics.

    The report is used to compare runs. It contains row counts before and after cleaning, the duplicate
    code count, mean completeness and the number of products that violate each rule.
    """
    location = location or create_scratch_folder(spark, "metrics")
    records = read_export_records(spark, data_dir)
    scored = with_quality_metrics(get_latest_products(records, ["row_id"]))
    write_metrics(
        Extracts(spark, data_dir).path(EXPORT_TABLE), records, scored, location
    )
    return read_metrics(spark, location)
