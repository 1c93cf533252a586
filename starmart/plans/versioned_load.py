"""Create and load the versioned mart: dimensions, product versions and snapshot facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import FACT, PRODUCT_VERSION, VERSIONED_TABLES
from starmart.operators.reshape import count_rows_by_label
from starmart.plans.bronze import project_fields
from starmart.plans.dimensions import extend_dimensions
from starmart.plans.facts import append_facts
from starmart.plans.silver import get_latest_products
from starmart.plans.star_load import write_silver
from starmart.plans.versions import DEFAULT_LOAD_DATE, merge_versions
from starmart.sources.extracts import Extracts
from starmart.sources.mart import Mart


def load_versioned_mart(export: DataFrame, location: str, load_date: date) -> Mart:
    """Load a raw export, with a ``row_id`` per record, into the versioned mart at ``location``."""
    mart = Mart(export.sparkSession, location, VERSIONED_TABLES)
    products = get_latest_products(project_fields(export, "row_id"), ["row_id"])
    load_versions(mart, write_silver(mart, products), load_date)
    return mart


def load_versions(mart: Mart, silver: DataFrame, load_date: date) -> None:
    """Add new dimension members, merge the product versions and append the facts.

    Each step is idempotent and commits before the steps that depend on it. Rerunning therefore
    resumes an interrupted load and is a no-op after a completed one.
    """
    mart.create_missing()
    extend_dimensions(mart, silver)
    merge_versions(mart, silver, load_date)
    append_facts(mart, silver)


def mart_create_if_absent(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Seed a mart from the stored dimensions and versions, create any missing tables and report which were created.

    Safe to run before every load: missing tables are created empty with their declared schema, and
    existing tables are only read for row counts.
    """
    seed_tables = [spec for spec in VERSIONED_TABLES if spec is not FACT]
    mart = Mart(spark, location, VERSIONED_TABLES).start_from(
        Extracts(spark, data_dir), seed_tables
    )
    created = F.col("table_name").isin([spec.name for spec in mart.create_missing()])
    counts = count_rows_by_label(
        "table_name",
        {"row_count": {spec.name: mart.read(spec) for spec in VERSIONED_TABLES}},
    )
    return counts.select("table_name", created.alias("created"), "row_count")


def versioned_mart_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load the export into a copy of the stored versioned mart and count the rows added and versions closed.

    Runs ``load_versioned_mart`` end to end. Existing rows are never deleted, so operators can use the
    counts to verify the nightly run.
    """
    extracts = Extracts(spark, data_dir)
    initial_mart = Mart(spark, location, VERSIONED_TABLES).start_from(extracts)
    before = {spec.extract_name: initial_mart.read(spec) for spec in VERSIONED_TABLES}
    mart = load_versioned_mart(extracts.export(), initial_mart.location, load_date)
    after = {spec.extract_name: mart.read(spec) for spec in VERSIONED_TABLES}

    version_table = PRODUCT_VERSION.extract_name
    closed = (
        before[version_table]
        .filter("is_current")
        .join(after[version_table].filter("NOT is_current"), "product_sk", "semi")
    )
    counts = count_rows_by_label(
        "table_name",
        {
            "rows_before": before,
            "rows_after": after,
            "rows_closed": {version_table: closed},
        },
    )
    rows_added = F.col("rows_after") - F.col("rows_before")
    return counts.select(
        "table_name",
        "rows_before",
        "rows_after",
        rows_added.alias("rows_added"),
        "rows_closed",
    )
