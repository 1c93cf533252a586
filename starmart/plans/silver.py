"""Silver layer: one cleaned record per product, with natural keys and quality metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import LAST_MODIFIED_COLUMN, PRODUCT_FIELDS, TEXT_FIELDS
from starmart.functions import rules
from starmart.functions.text import ascii_key, blank_to_null
from starmart.model import DIMENSIONS, KEY_COLUMNS, QUALITY_COLUMNS
from starmart.operators.ranking import latest_per_key
from starmart.plans.bronze import (
    read_export_records,
    cast_numeric_fields,
    pending_numeric_casts,
)
from starmart.sources.table import output_table

SILVER_TABLE = "silver_products"
NAME_COLUMN = "product_name_clean"

# Product attribute columns in Silver, excluding the code.
ATTRIBUTES = (NAME_COLUMN, *(field for field in PRODUCT_FIELDS if field != "code"))

# The five presence flags behind the completeness score. Records with none of these fields are dropped.
PRESENCE_FLAG_FIELDS = {
    "has_name": (NAME_COLUMN,),
    "has_brand": ("brands",),
    "has_category": ("categories_tags",),
    "has_country": ("countries_tags",),
    "has_nutrients": rules.KEY_NUTRIENTS,
}

PREVIEW_ROWS = 10
_PREVIEW_COLUMNS = (
    "code",
    NAME_COLUMN,
    "brands",
    "countries_tags",
    "nutriscore_grade",
    "sugars_100g",
    "salt_100g",
)


def clean_records(records: DataFrame) -> DataFrame:
    """Trim text fields except ``nova_group``, convert blanks to null and add the display name, preferring French."""
    return records.withColumns(_text_cleaning_exprs()).withColumn(
        NAME_COLUMN, F.coalesce("product_name_fr", "product_name")
    )


def has_content(cleaned: DataFrame) -> Column:
    """Check for a name, brand, category, country or key nutrient. Numeric fields may still be strings."""
    numeric_casts = pending_numeric_casts(cleaned)
    descriptions = F.coalesce(
        NAME_COLUMN, "brands", "categories_tags", "countries_tags"
    )
    nutrients = F.coalesce(
        *(numeric_casts.get(name, name) for name in rules.KEY_NUTRIENTS)
    )
    return F.isnotnull(descriptions) | F.isnotnull(nutrients)


def get_usable_records(records: DataFrame) -> DataFrame:
    """Clean and cast raw or Bronze records, dropping those that lack a code or content."""
    return cast_numeric_fields(_clean_and_filter(records))


def get_latest_products(records: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Return the latest usable record per code, breaking ties by the highest ``tie_breakers`` values.

    Empty records are dropped first, so a newer empty record never supersedes an older populated one.
    Nutrients are cast after deduplication, for the retained records only.
    """
    usable = _clean_and_filter(records)
    timestamped = usable.withColumn(
        LAST_MODIFIED_COLUMN,
        pending_numeric_casts(usable).get(
            LAST_MODIFIED_COLUMN, usable[LAST_MODIFIED_COLUMN]
        ),
    )
    return cast_numeric_fields(
        latest_per_key(timestamped, ["code"], [LAST_MODIFIED_COLUMN, *tie_breakers])
    )


def with_dimension_keys(products: DataFrame) -> DataFrame:
    """Add the natural key of each dimension, or null if it is missing or invalid."""
    return products.withColumns(_natural_key_exprs())


def with_quality_metrics(products: DataFrame) -> DataFrame:
    """Add the presence flags, the salt to sodium ratio, the completeness score and the anomaly flag."""
    return products.withColumns(_quality_exprs())


def enrich_products(products: DataFrame) -> DataFrame:
    """Add the dimension keys and quality metrics required by the mart loads."""
    return with_quality_metrics(with_dimension_keys(products))


def preview_products(scored: DataFrame) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` products ordered by code, for inspecting a load's output."""
    return (
        scored.select(*_PREVIEW_COLUMNS, *QUALITY_COLUMNS)
        .orderBy("code")
        .limit(PREVIEW_ROWS)
    )


def build_silver_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the export in ``data_dir``. It is not materialized, so reports benefit from column pruning."""
    return get_latest_products(read_export_records(spark, data_dir), ["row_id"])


def silver_products(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the latest cleaned record for each product in the export.

    Codes must be unique in the mart. All columns come from a single source record, identified by
    ``row_id``. Timestamp ties are broken by the highest ``row_id``.
    """
    products = build_silver_from_export(spark, data_dir).select(
        "code", "row_id", *ATTRIBUTES
    )
    return output_table(spark, location, SILVER_TABLE).replace(products)


def silver_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's presence flags, completeness score and nutrition anomaly flag.

    Anomalous products are flagged instead of dropped, so that analysts can decide what to trust.
    """
    return with_quality_metrics(build_silver_from_export(spark, data_dir)).select(
        "code", *PRESENCE_FLAG_FIELDS, rules.RATIO_COLUMN, *QUALITY_COLUMNS
    )


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten scored products in the export, ordered by code."""
    return preview_products(
        with_quality_metrics(build_silver_from_export(spark, data_dir))
    )


def dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's natural keys for brand, first country, first category and last modified date.

    These are the join keys to the dimension tables. A missing or invalid key is null, with no
    fallback from the first tag to later ones.
    """
    return with_dimension_keys(build_silver_from_export(spark, data_dir)).select(
        "code", *KEY_COLUMNS
    )


def ascii_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct brand spelling in the export with its ASCII match key.

    Spellings are not trimmed and keys are not truncated, to show why two brands are or are not
    merged.
    """
    spellings = (
        read_export_records(spark, data_dir)
        .select("brands")
        .filter(F.isnotnull("brands"))
        .distinct()
    )
    return spellings.withColumn("ascii_key", ascii_key("brands"))


def _clean_and_filter(records: DataFrame) -> DataFrame:
    cleaned = clean_records(records)
    return cleaned.filter(F.isnotnull("code") & has_content(cleaned))


@cache
def _text_cleaning_exprs() -> dict[str, Column]:
    return {
        field: blank_to_null(field) for field in TEXT_FIELDS if field != "nova_group"
    }


@cache
def _natural_key_exprs() -> dict[str, Column]:
    return {dimension.key_column: dimension.key() for dimension in DIMENSIONS}


@cache
def _quality_exprs() -> dict[str, Column]:
    flags = {
        flag: rules.presence_flag(*fields)
        for flag, fields in PRESENCE_FLAG_FIELDS.items()
    }
    return flags | {
        rules.RATIO_COLUMN: rules.salt_sodium_ratio(),
        "completeness_score": rules.completeness(flags.values()),
        "quality_issues_json": rules.issues_json(),
    }
