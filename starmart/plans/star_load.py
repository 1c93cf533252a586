"""End-to-end load of the star schema, from export files to the product table.

Every step is atomic and idempotent, so an interrupted load can be resumed by rerunning it.
Reruns skip the expensive Bronze and Silver steps if the input files have not changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import GRADES, NUTRIENTS
from starmart.model import (
    BRAND,
    COUNTRY,
    DIMENSION_TABLES,
    KEY_COLUMNS,
    PRODUCT,
    QUALITY_COLUMNS,
    STAR_TABLES,
)
from starmart.operators.joins import lookup_join
from starmart.operators.reshape import stack_variants, count_rows_by_label, union_all
from starmart.plans.bronze import BRONZE_TABLE, ingest_files, restore_export_files
from starmart.plans.dimensions import extend_dimensions, with_natural_keys
from starmart.plans.metrics import write_metrics
from starmart.plans.products import load_products
from starmart.plans.silver import (
    SILVER_TABLE,
    enrich_products,
    build_silver_from_export,
    get_latest_products,
    preview_products,
)
from starmart.plans.silver_merge import silver_incremental_merge
from starmart.sources.extracts import EXPORT_TABLE, Extracts
from starmart.sources.filesystem import fingerprint
from starmart.sources.mart import Mart
from starmart.sources.table import DENSE_CODEC, output_table


def load_export_files(
    spark: SparkSession, input_path: str, location: str | None, reset: bool = False
) -> Mart:
    """Load a tab-separated export file, or a directory of them, into the mart at ``location``.

    Writes Bronze, Silver, the quality report, the dimensions and the product table, and shows a
    preview. Existing dimension members and products keep their ids unless ``reset`` is set.
    """
    mart = Mart(spark, location)
    silver = load_bronze_and_silver(input_path, mart)
    if reset:
        mart.reset()
    load_star(mart, silver)
    return mart


def load_bronze_and_silver(input_path: str, mart: Mart) -> DataFrame:
    """Write Bronze, Silver and the quality report to the mart's location, show a preview and return Silver.

    Raises ``FileNotFoundError`` if the input is empty but the mart or its Silver table has rows.
    """
    tables = [
        *map(mart.table, mart.existing()),
        output_table(mart.spark, mart.location, SILVER_TABLE),
    ]
    source_fingerprint = fingerprint(mart.spark, input_path)
    bronze = ingest_files(
        input_path,
        output_table(mart.spark, mart.location, BRONZE_TABLE),
        source_fingerprint,
    )
    if any(
        table.exists() and bronze.isEmpty() and not table.read().isEmpty()
        for table in tables
    ):
        raise FileNotFoundError(
            f"{input_path} holds no records; loading it would empty {mart.location}"
        )
    silver = write_silver(
        mart, get_latest_products(bronze, ["file_name", "line_no"]), source_fingerprint
    )
    write_metrics(input_path, bronze, silver, mart.location)
    preview_products(silver).show(truncate=False)
    return silver


def write_silver(
    mart: Mart, products: DataFrame, source_fingerprint: int | None = None
) -> DataFrame:
    """Enrich products and write them to the Silver table, so downstream steps read only the columns they need.

    If the existing table was built from input matching ``source_fingerprint``, it is returned instead.
    """
    table = output_table(mart.spark, mart.location, SILVER_TABLE, codec=DENSE_CODEC)
    return (
        table.read()
        if table.reflects(source_fingerprint)
        else table.replace(enrich_products(products), cursor=source_fingerprint or 0)
    )


def load_star(mart: Mart, silver: DataFrame) -> None:
    """Load the dimensions, then load the product table using their surrogate keys."""
    mart.create_missing()
    extend_dimensions(mart, silver)
    load_products(mart, silver)


def mart_full_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the archived export files into a mart, and return its products with natural keys in place of ids.

    Runs ``load_export_files`` end to end. Products with anomalies or oversized values are loaded
    like any others.
    """
    mart = load_export_files(
        spark, restore_export_files(Extracts(spark, data_dir)), location
    )
    return with_natural_keys(mart.read(PRODUCT), mart).select(
        "product_code",
        "product_id",
        "product_name",
        *KEY_COLUMNS,
        *GRADES,
        *NUTRIENTS,
        *QUALITY_COLUMNS,
    )


def mart_reset_reload(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Truncate a copy of the stored star schema, reload it from the export and return row counts before and after.

    Use this to remove obsolete dimension members and corrupt rows. After a successful reload, ``rows_after``
    equals ``distinct_keys`` for every table.
    """
    mart = Mart(spark, location).start_from(Extracts(spark, data_dir))
    before = {spec.name: mart.read(spec) for spec in STAR_TABLES}
    silver = write_silver(mart, build_silver_from_export(spark, data_dir))
    mart.reset()
    load_star(mart, silver)

    after = {spec.name: mart.read(spec) for spec in STAR_TABLES}
    keys = {
        spec.name: after[spec.name].select(spec.natural_key).distinct()
        for spec in STAR_TABLES
    }
    counts = count_rows_by_label(
        "table_name",
        {"rows_before": before, "rows_after": after, "distinct_keys": keys},
    )
    return counts.join(_count_linked_products(mart), "table_name", "left")


def mart_load_restart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Simulate a load interrupted after two dimensions, rerun it and report whether the ids are stable.

    The rerun relies only on the input and the mart's directory. ``ids_kept`` is true for each product
    whose brand and country ids match those from the first run.
    """

    def load_silver(mart: Mart) -> DataFrame:
        source_fingerprint = fingerprint(
            spark, Extracts(spark, data_dir).path(EXPORT_TABLE)
        )
        return write_silver(
            mart, build_silver_from_export(spark, data_dir), source_fingerprint
        )

    interrupted_mart = Mart(spark, location)
    interrupted_mart.create_missing()
    loaded_dimensions = (BRAND, COUNTRY)
    extend_dimensions(
        interrupted_mart, load_silver(interrupted_mart), dimensions=loaded_dimensions
    )
    first_run_members = {
        dimension: interrupted_mart.read(dimension.table)
        for dimension in loaded_dimensions
    }

    mart = Mart(spark, interrupted_mart.location)
    load_star(mart, load_silver(mart))

    products = with_natural_keys(mart.read(PRODUCT), mart).withColumn(
        "ids_kept", F.lit(True)
    )
    for dimension, members in first_run_members.items():
        first_run_ids = members.select(
            dimension.key_column, F.col(dimension.id_column).alias("first_id")
        )
        products = lookup_join(
            products, first_run_ids, [dimension.key_column], spread_by="product_id"
        )
        unchanged = F.equal_null("first_id", dimension.id_column)
        products = products.withColumn("ids_kept", F.col("ids_kept") & unchanged).drop(
            "first_id"
        )
    return products.select("product_code", *KEY_COLUMNS, "ids_kept")


def mart_refresh_stable_ids(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh a copy of the stored star schema three times and report which runs added and removed each product id.

    The runs load the full export, then only its products that were in the initial mart, then the export with
    the edit feed merged in. Ids are never reused, so a product that is deleted and reinserted gets a new one.
    """
    extracts = Extracts(spark, data_dir)
    initial_mart = Mart(spark, location).start_from(extracts)
    # All three inputs use the export, so clean it once and flag existing products while it is partitioned by code.
    existing_codes = (
        extracts.read(PRODUCT).select(F.col("product_code").alias("code")).distinct()
    )
    flagged = build_silver_from_export(spark, data_dir).join(
        existing_codes.withColumn("known", F.lit(True)).hint("merge"), "code", "left"
    )
    flagged = output_table(spark, None, "exported", codec=DENSE_CODEC).replace(flagged)
    exported = flagged.drop("known")
    existing_products = flagged.filter("known").drop("known")
    snapshots = [initial_mart.read(PRODUCT)]
    for products in (
        exported,
        existing_products,
        silver_incremental_merge(spark, data_dir, exported=exported),
    ):
        mart = Mart(spark, initial_mart.location)
        load_star(mart, write_silver(mart, products))
        snapshots.append(mart.read(PRODUCT))

    history = union_all(
        snapshot.withColumn("run", F.lit(run)) for run, snapshot in enumerate(snapshots)
    )
    run_ranges = history.groupBy("product_code", "product_id").agg(
        F.min("run").alias("added_in"), F.max("run").alias("last")
    )
    removed_in = F.nullif(F.col("last") + 1, F.lit(len(snapshots))).alias("removed_in")
    stored_id = F.when(F.col("added_in") == 0, F.col("product_id")).alias("stored_id")
    return run_ranges.select(
        "product_code", "added_in", removed_in, stored_id, "product_id"
    )


def _count_linked_products(mart: Mart) -> DataFrame:
    """For each dimension table, count the products whose foreign key matches a member."""
    products = with_natural_keys(mart.read(PRODUCT), mart)
    match_counts = products.agg(
        *(F.count(spec.natural_key).alias(spec.name) for spec in DIMENSION_TABLES)
    )
    return match_counts.select(
        stack_variants(
            "table_name",
            ["linked_products"],
            {name: [name] for name in match_counts.columns},
        )
    )
