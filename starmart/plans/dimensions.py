"""Member extraction, stable surrogate key assignment and key lookups for the four dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.functions.dates import calendar_parts
from starmart.model import (
    BRAND,
    CATEGORY,
    COUNTRY,
    DIMENSION_TABLES,
    DIMENSIONS,
    TIME,
    Dimension,
)
from starmart.operators.concurrent import map_concurrently
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import add_sequential_ids_with_count
from starmart.operators.reshape import union_all, explode_non_null
from starmart.plans.silver import build_silver_from_export, with_dimension_keys
from starmart.sources.extracts import Extracts
from starmart.sources.mart import Mart, MartReader
from starmart.sources.scratch import materialize

MemberSource = Callable[[DataFrame, Dimension], DataFrame]


def keyed_members(products: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one member, without a surrogate key, per distinct non-null natural key in ``products``."""
    key = dimension.key_column
    if dimension is BRAND:
        members = products.groupBy(key).agg(
            F.min(keys.brand_name("brands")).alias("brand_name")
        )
    else:
        members = products.select(key).distinct()
    members = members.withColumn(key, explode_non_null(F.col(key)))
    return members.withColumns(calendar_parts(key)) if dimension is TIME else members


def export_members(products: DataFrame, dimension: Dimension) -> DataFrame:
    """Extract dimension members from a full export's products, which must already have their natural keys.

    Brand keys are derived from the display name. They differ from the product's own key only when
    the brand is too long for the name column.
    """
    if dimension is BRAND:
        brand_names = products.select(
            keys.brand_name("brands").alias("brands")
        ).distinct()
        products = brand_names.withColumn(BRAND.key_column, BRAND.key())
    return keyed_members(products, dimension)


def append_members(mart: Mart, dimension: Dimension, candidates: DataFrame) -> None:
    """Insert the candidates with new natural keys, assigning ids in key order. Existing members are never updated."""
    key = dimension.key_column
    table = mart.table(dimension.table)
    new_members = candidates.join(table.read().select(key), key, "anti")
    max_id = mart.highest_id(dimension.table)
    numbered, new_count = add_sequential_ids_with_count(
        new_members, [key], dimension.id_column, after=max_id
    )
    if new_count:
        table.append(numbered, highest_id=max_id + new_count)
        table.compact()


def extend_dimensions(
    mart: Mart,
    products: DataFrame,
    get_members: MemberSource = export_members,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> None:
    """Append the new members found in ``products``. Materialize it first, as it is scanned once per dimension."""
    map_concurrently(
        mart.spark,
        dimensions,
        lambda dimension: append_members(
            mart, dimension, get_members(products, dimension)
        ),
    )


def with_surrogate_keys(
    products: DataFrame, mart: MartReader, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add the surrogate key for each natural key, or null if unmatched. No products are dropped or duplicated.

    Each large dimension triggers another scan of the product keys, so materialize ``products`` first.
    """
    resolved = products
    for dimension in dimensions:
        key = dimension.key_column
        id_column = dimension.id_column
        id_lookup = (
            mart.read(dimension.table)
            .groupBy(key)
            .agg(F.min(id_column).alias(id_column))
        )
        resolved = lookup_join(
            resolved, id_lookup, [key], spread_by="code", keys_from=products
        )
    return resolved


def with_natural_keys(
    products: DataFrame, mart: MartReader, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add the natural key for each surrogate key in the product table's rows, or null if unmatched."""
    resolved = products
    for dimension in dimensions:
        members = mart.read(dimension.table).select(
            dimension.id_column, dimension.key_column
        )
        resolved = lookup_join(
            resolved,
            members,
            [dimension.id_column],
            spread_by="product_id",
            keys_from=products,
        )
    return resolved


def list_dimension_members(mart: MartReader) -> DataFrame:
    """Return the members of all dimensions as ``dimension``, ``natural_key`` and ``member_id``."""
    return union_all(
        mart.read(dimension.table).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key_column).cast("string").alias("natural_key"),
            F.col(dimension.id_column).alias("member_id"),
        )
        for dimension in DIMENSIONS
    )


def dim_brand_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the brand dimension: one member per key, using the spelling that sorts first as its display name.

    Spellings that differ only in case, accents or punctuation map to one member, so reports do not
    split a brand.
    """
    return _build_dimension(spark, data_dir, location, BRAND)


def dim_country_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the country dimension from each product's first country tag.

    Only keys like 'en:north-vale' become members, which keeps free text out of the country reports.
    """
    return _build_dimension(spark, data_dir, location, COUNTRY)


def dim_category_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the category dimension from each product's first category tag.

    Keys of three characters or fewer are treated as noise and excluded.
    """
    return _build_dimension(spark, data_dir, location, CATEGORY)


def dim_time_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the time dimension from the UTC dates on which products were last modified.

    Each date has year, month, day and ISO week attributes for grouping. Dates with no modifications
    are not filled in.
    """
    return _build_dimension(spark, data_dir, location, TIME)


def dim_append_new(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the export's new members to copies of the existing dimensions and return all members with old and new ids.

    Existing ids never change, because stored products reference them. ``stored_id`` is null for new members.
    """
    extracts = Extracts(spark, data_dir)
    mart = Mart(spark, location, DIMENSION_TABLES).start_from(extracts)
    source_columns = [
        "brands",
        *(dimension.key_column for dimension in (COUNTRY, CATEGORY, TIME)),
    ]
    extend_dimensions(
        mart,
        materialize(
            with_dimension_keys(build_silver_from_export(spark, data_dir)).select(
                source_columns
            )
        ),
    )
    existing_members = list_dimension_members(extracts).withColumn(
        "stored_id", F.col("member_id")
    )
    members = list_dimension_members(mart).join(
        existing_members, ["dimension", "natural_key", "member_id"], "left"
    )
    return members.select("dimension", "natural_key", "stored_id", "member_id")


def _build_dimension(
    spark: SparkSession, data_dir: str, location: str | None, dimension: Dimension
) -> DataFrame:
    mart = Mart(spark, location, [dimension.table])
    mart.create_missing()
    append_members(
        mart,
        dimension,
        export_members(
            with_dimension_keys(build_silver_from_export(spark, data_dir)), dimension
        ),
    )
    other_columns = [
        name for name in dimension.table.columns if name != dimension.key_column
    ]
    return mart.read(dimension.table).select(dimension.key_column, *other_columns)
