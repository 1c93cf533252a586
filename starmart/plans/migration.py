"""Migration from the star schema to the versioned layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import concat_matching_names
from starmart.model import (
    DIM_BRAND,
    DIM_CATEGORY,
    DIM_COUNTRY,
    DIM_TIME,
    FACT,
    PRODUCT,
    PRODUCT_VERSION,
    QUALITY_COLUMNS,
    VERSIONED_TABLES,
)
from starmart.operators.joins import lookup_join
from starmart.operators.reshape import union_all
from starmart.plans.facts import with_scores
from starmart.plans.versions import TRACKED_COLUMNS
from starmart.sources.extracts import Extracts
from starmart.sources.mart import Mart, MartReader
from starmart.sources.scratch import materialize
from starmart.sources.table import output_table

QUARANTINE_TABLE = "unmigrated_products"


def migrate_star(star: MartReader, mart: Mart) -> None:
    """Populate a new versioned mart with the star schema's dimensions and each product's initial version and fact.

    Brands are deduplicated by name, and those with a null name are dropped. Products with a value that exceeds
    its target column width are quarantined. Existing mart tables are skipped, so an interrupted migration can
    be resumed by rerunning it.
    """
    mart.start_from(star, [DIM_COUNTRY, DIM_CATEGORY, DIM_TIME])
    brands = star.read(DIM_BRAND)
    canonical_ids = brands.groupBy("brand_name").agg(
        F.min("brand_id").alias("brand_sk")
    )
    brand_mapping = materialize(
        lookup_join(
            brands, canonical_ids, ["brand_name"], spread_by="brand_id", how="inner"
        )
    )
    products = star.read(PRODUCT).withColumnsRenamed(
        {"product_id": "product_sk", "product_code": "code"}
    )
    width_limited_fields = [
        field for field in (*PRODUCT_VERSION.fields, *FACT.fields) if field.width
    ]
    oversized_columns = concat_matching_names(
        {
            field.name: F.length(field.name) > field.width
            for field in width_limited_fields
        }
    )
    rejected = products.withColumn("misfit_columns", oversized_columns).filter(
        oversized_columns != ""
    )
    output_table(mart.spark, mart.location, QUARANTINE_TABLE).replace(rejected)

    versions = materialize(
        _build_initial_versions(
            products.filter(oversized_columns == ""), brand_mapping, mart
        )
    )
    facts = versions.filter(F.isnotnull("effective_from")).withColumnRenamed(
        "time_id", "time_sk"
    )
    builders = {
        DIM_BRAND: lambda: brand_mapping.filter(F.col("brand_id") == F.col("brand_sk")),
        PRODUCT_VERSION: lambda: versions,
        FACT: lambda: with_scores(
            facts.withColumn("fact_id", F.col("product_sk")), mart
        ),
    }
    for spec, build_rows in builders.items():
        if not (table := mart.table(spec)).exists():
            table.replace(table.clustered(build_rows().select(spec.columns)))


def mart_layout_migration(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Migrate the stored star schema to a new versioned mart and return the outcome for each product.

    ``outcome`` is ``rejected``, ``version_only`` (the product has no date) or ``version_and_fact``.
    """
    mart = Mart(spark, location, VERSIONED_TABLES)
    migrate_star(Extracts(spark, data_dir), mart)
    outcome = F.when(F.isnull("fact_id"), "version_only").otherwise("version_and_fact")
    migrated = (
        mart.read(PRODUCT_VERSION)
        .join(mart.read(FACT), "product_sk", "left")
        .withColumn("outcome", outcome)
    )
    rejected = output_table(spark, mart.location, QUARANTINE_TABLE).read()
    products = union_all(
        [
            migrated,
            rejected.select("product_sk", "code", F.lit("rejected").alias("outcome")),
        ]
    )
    return products.select(
        "product_sk",
        "code",
        "outcome",
        *TRACKED_COLUMNS,
        "effective_from",
        "is_current",
        *QUALITY_COLUMNS,
    )


def _build_initial_versions(
    products: DataFrame, brand_mapping: DataFrame, mart: Mart
) -> DataFrame:
    """Build an open-ended version for each product, marking the highest ``product_sk`` per code as current."""
    lookups = [
        brand_mapping.select("brand_id", "brand_sk"),
        mart.read(DIM_CATEGORY).selectExpr(
            "category_id", "category_id AS primary_category_sk"
        ),
        mart.read(DIM_COUNTRY).selectExpr("country_id", "country_id AS country_sk"),
        mart.read(DIM_TIME).selectExpr("time_id", "date_value AS effective_from"),
        products.groupBy("code").agg(F.max("product_sk").alias("last_sk")),
    ]
    versions = products
    for lookup in lookups:
        versions = lookup_join(
            versions,
            lookup,
            lookup.columns[:1],
            spread_by="product_sk",
            keys_from=products,
        )
    is_current = F.col("product_sk") == F.col("last_sk")
    return versions.withColumns(
        {"effective_to": F.lit(None).cast("date"), "is_current": is_current}
    )
