"""Data loss audits from export to mart: dropped rows, cast failures, failed lookups and conflicting duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import LAST_MODIFIED_COLUMN, PRODUCT_FIELDS
from starmart.functions.keys import BRAND_WIDTH, brand_key, brand_name
from starmart.functions.text import blank_to_null, concat_matching_names
from starmart.model import DIMENSIONS
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import latest_per_key
from starmart.operators.reshape import stack_variants, unpivot_non_null
from starmart.plans.bronze import (
    NUMERIC_FIELDS,
    read_export_records,
    parsed,
    project_fields,
    cast_numeric_fields,
)
from starmart.plans.dimensions import list_dimension_members
from starmart.plans.silver import (
    clean_records,
    build_silver_from_export,
    has_content,
    get_latest_products,
    get_usable_records,
    with_dimension_keys,
)
from starmart.sources.extracts import Extracts
from starmart.sources.mart import MartReader
from starmart.sources.scratch import materialize
from starmart.sources.table import Table, output_table


class ReconciliationError(RuntimeError):
    """Raised when the kept and dropped row counts do not add up to the input row count."""


def quarantine_dropped_rows(export: DataFrame, quarantine: Table) -> DataFrame:
    """Quarantine each export row excluded from Silver with its ``reason``, ``kept_row_id`` and ``raw`` fields."""
    records = project_fields(export.withColumn("raw", F.struct("*")), "row_id", "raw")
    latest_products = get_latest_products(records, ["row_id"])
    retained = materialize(
        latest_products.select(
            "code",
            F.col("row_id").alias("kept_row_id"),
            F.col(LAST_MODIFIED_COLUMN).alias("kept_time"),
        )
    )

    cleaned = clean_records(records)
    typed = cast_numeric_fields(cleaned.withColumn("is_empty", ~has_content(cleaned)))
    joined = lookup_join(typed, retained, ["code"], spread_by="row_id")
    reason = (
        F.when(F.isnull("code"), "no_code")
        .when(F.col("is_empty"), "empty")
        .when(F.equal_null(LAST_MODIFIED_COLUMN, "kept_time"), "tied")
        .otherwise("older")
    )
    rejected = joined.filter(~F.equal_null("row_id", "kept_row_id"))
    dropped = quarantine.replace(
        rejected.select("row_id", "code", reason.alias("reason"), "kept_row_id", "raw")
    )

    input_count = export.count()
    retained_count = retained.count()
    dropped_count = dropped.count()
    if retained_count + dropped_count != input_count:
        raise ReconciliationError(
            f"{input_count} rows were read, but {retained_count} kept and {dropped_count} dropped"
        )
    return dropped


def find_cast_failures(records: DataFrame) -> DataFrame:
    """Return the raw values that cast to null in each numeric field, with their row count and first row id."""
    invalid_values = {
        field: F.when(parsed(field).isNull(), blank_to_null(field))
        for field in NUMERIC_FIELDS
    }
    failures = unpivot_non_null(records, ["row_id"], "column_name", invalid_values)
    return failures.groupBy("column_name", F.col("value").alias("raw_value")).agg(
        F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id")
    )


def count_lookup_outcomes(products: DataFrame, mart: MartReader) -> DataFrame:
    """Count keyed products by dimension and lookup outcome: missing, rejected, not_stored or resolved."""
    lookup_exprs = {
        d.name: [F.isnotnull(d.source), F.col(d.key_column).cast("string")]
        for d in DIMENSIONS
    }
    keys = products.select(
        stack_variants("dimension", ["has_source", "natural_key"], lookup_exprs)
    )
    members = (
        list_dimension_members(mart)
        .groupBy("dimension", "natural_key")
        .agg(F.min("member_id").alias("member_id"))
    )
    joined = (
        keys.groupBy(keys.columns)
        .count()
        .join(members, ["dimension", "natural_key"], "left")
    )
    outcome = (
        F.when(~F.col("has_source"), "missing")
        .when(F.isnull("natural_key"), "rejected")
        .when(F.isnull("member_id"), "not_stored")
        .otherwise("resolved")
    )
    return joined.groupBy("dimension", outcome.alias("outcome")).agg(
        F.sum("count").alias("products"), F.count("natural_key").alias("distinct_keys")
    )


def find_brand_key_mismatches(products: DataFrame) -> DataFrame:
    """Return products whose brand key differs from their brand's ``member_key`` in the dimension.

    The dimension derives its key from the truncated name, while the product uses the full text. The
    lookup for such a product either fails or matches a different brand.
    """
    brand_keys = products.filter(F.length("brands") > BRAND_WIDTH).select(
        "code",
        F.length("brands").alias("brand_length"),
        brand_key("brands").alias("product_key"),
        brand_key(brand_name("brands")).alias("member_key"),
    )
    return brand_keys.filter(~F.equal_null("product_key", "member_key"))


def find_timestamp_conflicts(usable_records: DataFrame) -> DataFrame:
    """Return codes whose latest usable records share a timestamp but differ, with the conflicting columns.

    A column conflicts if its min and max differ or it is null in only some records. Spark partially
    aggregates these values before the shuffle, so the check scales to any number of tied records.
    """
    conflicting_columns = concat_matching_names(
        {
            field: (F.min(field) != F.max(field))
            | F.count(field).between(1, F.count("*") - 1)
            for field in PRODUCT_FIELDS
            if field not in ("code", LAST_MODIFIED_COLUMN)
        }
    )
    revisions = usable_records.groupBy("code", LAST_MODIFIED_COLUMN).agg(
        F.count("*").alias("tied_rows"),
        conflicting_columns.alias("conflicting_columns"),
    )
    return latest_per_key(revisions, ["code"], [LAST_MODIFIED_COLUMN]).filter(
        F.col("conflicting_columns") != ""
    )


def dropped_row_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine every export row excluded from Silver and reconcile the row counts.

    ``reason`` is no_code, empty, older, or tied (same timestamp as the retained row).
    """
    quarantine = output_table(spark, location, "dropped_rows")
    return quarantine_dropped_rows(Extracts(spark, data_dir).export(), quarantine).drop(
        "raw"
    )


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that fail to cast in the export's numeric fields, with their frequency.

    Frequent failures, such as decimal commas, show which formats are worth fixing at the source. Blanks
    do not count as failures.
    """
    return find_cast_failures(read_export_records(spark, data_dir))


def unresolved_dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many export products resolve to an id in each stored dimension, and why the rest do not.

    Distinguishes absent source values (missing), invalid keys (rejected) and stale dimensions
    (not_stored).
    """
    return count_lookup_outcomes(
        with_dimension_keys(build_silver_from_export(spark, data_dir)),
        Extracts(spark, data_dir),
    )


def long_brand_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export products whose brand lookup breaks because the dimension truncates the brand name."""
    return find_brand_key_mismatches(build_silver_from_export(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export products whose latest records conflict, making deduplication ambiguous.

    Silver breaks timestamp ties by row order, which is deterministic but arbitrary. Exact duplicates
    do not count as conflicts.
    """
    return find_timestamp_conflicts(
        get_usable_records(read_export_records(spark, data_dir))
    )
