"""File-level audits of the export: schema drift and malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import HEADER_ALIASES
from starmart.operators.reshape import stack_variants, explode_non_null
from starmart.sources.export_files import (
    extract_data_lines,
    extract_file_headers,
    header_position,
    has_unclosed_quote,
    parse_records,
    split_fields,
)
from starmart.sources.extracts import Extracts
from starmart.sources.table import output_table


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return the header match type, header position and non-null count for each file and product field."""
    headers = extract_file_headers(lines)
    records_by_file = parse_records(lines, headers, HEADER_ALIASES).groupBy("file_name")
    counts = records_by_file.agg(
        F.count("*").alias("records"),
        *(F.count(field).alias(field) for field in HEADER_ALIASES),
    )
    field_stats = {}
    for field, aliases in HEADER_ALIASES.items():
        position = header_position(aliases)
        resolution = F.when(F.array_contains("header", aliases[0]), "exact").when(
            position.isNotNull(), "fallback"
        )
        field_stats[aliases[0]] = [
            resolution.otherwise("missing"),
            position,
            "records",
            field,
        ]
    columns = ["resolution", "header_position", "record_count", "filled_count"]
    file_stats = headers.join(counts, "file_name", "left").fillna(0)
    return file_stats.select(
        "file_name", stack_variants("column_name", columns, field_stats)
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines with an unclosed quote or a field count that differs from the header's."""
    headers = extract_file_headers(lines).select(
        "file_name", "header_line", F.size("header").alias("header_count")
    )
    split_lines = extract_data_lines(lines, headers).withColumn(
        "fields", split_fields(F.col("line_text"))
    )
    with_field_count = split_lines.withColumn("field_count", F.size("fields"))
    reason = (
        F.when(has_unclosed_quote(F.element_at("fields", -1)), "unclosed_quote")
        .when(F.col("field_count") < F.col("header_count"), "too_few_fields")
        .when(F.col("field_count") > F.col("header_count"), "too_many_fields")
    )
    malformed = with_field_count.withColumn("reason", explode_non_null(reason))
    return malformed.select(
        "file_name", "line_no", "reason", "field_count", "header_count", "line_text"
    )


def file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each product field is present, read from a fallback column or missing in each archived export file.

    Detects renamed columns, which otherwise load silently as nulls.
    """
    return detect_schema_drift(Extracts(spark, data_dir).export_lines())


def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine archived export lines that have an unclosed quote, too few fields or too many fields.

    Bronze still loads these lines, possibly with values in the wrong columns. Each is stored unchanged
    with its ``reason`` for inspection.
    """
    malformed = find_malformed_lines(Extracts(spark, data_dir).export_lines())
    return output_table(spark, location, "malformed_lines").replace(malformed)
