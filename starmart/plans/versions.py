"""SCD Type 2 product dimension, with one row per product and validity interval."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.fields import LAST_MODIFIED_COLUMN
from starmart.model import BRAND, CATEGORY, COUNTRY, PRODUCT_VERSION
from starmart.operators.constraints import find_duplicate_keys
from starmart.operators.ids import generate_surrogate_id
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import latest_per_key
from starmart.operators.reshape import union_all
from starmart.plans.dimensions import with_surrogate_keys
from starmart.plans.silver import (
    NAME_COLUMN,
    build_silver_from_export,
    get_usable_records,
    with_dimension_keys,
)
from starmart.sources.extracts import Extracts
from starmart.sources.mart import Mart
from starmart.sources.scratch import materialize
from starmart.sources.table import output_table

DEFAULT_LOAD_DATE = date(2025, 1, 1)

# Columns that trigger a new version when they change, mapped to their source columns after surrogate key lookup.
TRACKED_COLUMNS = {
    "product_name": NAME_COLUMN,
    "brand_sk": BRAND.id_column,
    "primary_category_sk": CATEGORY.id_column,
    "country_sk": COUNTRY.id_column,
}
_TRACKED_DIMENSIONS = (BRAND, CATEGORY, COUNTRY)


def is_valid_on(as_of_date: Column) -> Column:
    """Check whether the date falls in ``[effective_from, effective_to)``, treating a null bound as unbounded."""
    start = F.col("effective_from")
    end = F.col("effective_to")
    return (start.isNull() | (start <= as_of_date)) & (
        end.isNull() | (as_of_date < end)
    )


def merge_versions(mart: Mart, products: DataFrame, load_date: date) -> None:
    """Apply an SCD2 merge so that each input product has exactly one current version matching its attributes.

    ``products`` must be materialized and include dimension keys. A matching current version is kept;
    any other current version of the code is closed. Closed and new rows are written in one commit.
    Only current versions in the buckets of changed codes are rewritten, and previously closed versions
    are neither read nor rewritten.
    """
    table = mart.table(PRODUCT_VERSION)
    versions = table.read_partitions(
        table.partitions_of(products.withColumn("is_current", F.lit(True)))
    )
    resolved = with_surrogate_keys(products, mart, _TRACKED_DIMENSIONS)
    incoming = resolved.select(
        "code", *(F.col(source).alias(name) for name, source in TRACKED_COLUMNS.items())
    )
    changes = materialize(
        _detect_version_changes(versions, incoming, mart.highest_id(PRODUCT_VERSION))
    )
    affected_partitions = table.partitions_of(
        changes.withColumn("is_current", F.lit(True))
    )
    if not affected_partitions:
        return

    surviving_keys = changes.select("code", F.col("product_sk").alias("surviving_sk"))
    current = lookup_join(
        table.read_partitions(affected_partitions),
        surviving_keys,
        ["code"],
        spread_by="product_sk",
    )
    should_close = F.coalesce(
        F.col("product_sk") != F.col("surviving_sk"), F.lit(False)
    )
    end = F.when(should_close, load_date).otherwise(F.col("effective_to"))
    updated = current.withColumns({"effective_to": end, "is_current": ~should_close})
    inserts = changes.filter("is_new").withColumns(
        {"effective_from": F.lit(load_date), "is_current": F.lit(True)}
    )
    table.replace_partitions(
        affected_partitions,
        table.clustered(union_all([updated, inserts]).select(PRODUCT_VERSION.columns)),
    )
    table.compact()


def validate_load_date(mart: Mart, load_date: date) -> None:
    """Reject a load date that could close a current version before its start date."""
    table = mart.table(PRODUCT_VERSION)
    latest_start = (
        table.read().filter("is_current").agg(F.max("effective_from")).first()[0]
        if table.exists()
        else None
    )
    if latest_start and load_date < latest_start:
        raise ValueError(
            f"{mart.location} has versions from {latest_start} on and cannot be loaded as of {load_date}"
        )


def with_next_start(versions: DataFrame) -> DataFrame:
    """Add ``next_start``, the start date of the code's next version, ordered by start date and surrogate key.

    Versions without a start date get null. All but the last version of a day are followed on the same
    day, so the window only needs one row per code and day, regardless of the number of versions.
    """
    start = F.col("effective_from")
    daily_versions = (
        versions.filter(start.isNotNull())
        .groupBy("code", start)
        .agg(F.max("product_sk").alias("product_sk"))
    )
    next_day = F.lead(start).over(Window.partitionBy("code").orderBy(start))
    last_of_day = daily_versions.select(
        "product_sk", F.struct(next_day.alias("start")).alias("next_day")
    )
    next_start = F.when(F.isnull("next_day"), start).otherwise(F.col("next_day.start"))
    return (
        versions.join(last_of_day, "product_sk", "left")
        .withColumn("next_start", next_start)
        .drop("next_day")
    )


def repair_history(mart: Mart) -> DataFrame:
    """Close each dated version at the next one's start, and mark only each code's latest open version as current.

    Returns all versions after the repair, with a ``changed`` flag. Affected partitions are replaced
    in one commit, after validating that no code has multiple current versions.
    """
    table = mart.table(PRODUCT_VERSION)
    start = F.col("effective_from")
    end = F.col("effective_to")
    state = F.struct("effective_to", "is_current")
    sort_key = F.struct("effective_from", "product_sk")
    new_end = F.coalesce("next_start", F.when(end < start, start), end)
    end_dated = materialize(
        with_next_start(table.read()).withColumns(
            {"stored": state, "effective_to": new_end}
        )
    )
    latest_open = (
        end_dated.filter(end.isNull())
        .groupBy("code")
        .agg(F.max(sort_key)["product_sk"].alias("current_sk"))
    )
    flagged = end_dated.join(
        latest_open.drop("code"), F.col("product_sk") == F.col("current_sk"), "left"
    )
    flagged = flagged.withColumn("is_current", F.isnotnull("current_sk"))
    repaired = materialize(
        flagged.withColumn("changed", ~F.equal_null(state, "stored"))
    )
    if not find_duplicate_keys(repaired.filter("is_current"), ["code"]).isEmpty():
        raise ValueError(
            f"versions in {table.path} share an id, so no single one can be made current"
        )

    changes = repaired.filter("changed")
    if affected_partitions := table.partitions_of(
        changes.select("code", "stored.is_current")
    ):
        unchanged = table.read_partitions(affected_partitions).join(
            changes, "product_sk", "anti"
        )
        table.replace_partitions(
            affected_partitions,
            table.clustered(unchanged.unionByName(changes.select(unchanged.columns))),
        )
    return repaired.select(*PRODUCT_VERSION.columns, "changed")


def build_version_history(edits: DataFrame) -> DataFrame:
    """Build each product's version history from raw edits, ordered by event time rather than arrival time.

    Edits are first deduplicated to one per product and day, which bounds the size of each window partition.
    """
    key_columns = [dimension.key_column for dimension in _TRACKED_DIMENSIONS]
    dated_edits = with_dimension_keys(get_usable_records(edits)).filter(
        F.isnotnull("date_value")
    )
    daily_edits = latest_per_key(
        dated_edits, ["code", "date_value"], [LAST_MODIFIED_COLUMN, "edit_id"]
    )
    snapshots = daily_edits.select(
        "code",
        F.col(NAME_COLUMN).alias("product_name"),
        *key_columns,
        F.col("date_value").alias("effective_from"),
    )
    return _collapse_into_periods(snapshots, ["product_name", *key_columns])


def scd2_merge(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Merge the export into a copy of the stored versions and return all versions.

    A change of name, brand, category or country closes the current version on ``load_date`` and inserts
    a new one, preserving history for point-in-time reports. ``stored_sk`` is null for new versions.
    """
    tables = [*(dimension.table for dimension in _TRACKED_DIMENSIONS), PRODUCT_VERSION]
    mart = Mart(spark, location, tables).start_from(Extracts(spark, data_dir))
    max_stored_sk = mart.highest_id(PRODUCT_VERSION)
    source_columns = [
        "code",
        NAME_COLUMN,
        *(dimension.key_column for dimension in _TRACKED_DIMENSIONS),
    ]
    merge_versions(
        mart,
        materialize(
            with_dimension_keys(build_silver_from_export(spark, data_dir)).select(
                source_columns
            )
        ),
        load_date,
    )
    stored_sk = F.when(F.col("product_sk") <= max_stored_sk, F.col("product_sk")).alias(
        "stored_sk"
    )
    return mart.read(PRODUCT_VERSION).select(
        "code", stored_sk, "product_sk", *PRODUCT_VERSION.columns[2:]
    )


def scd2_history_rebuild(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild and write all version histories from the edit feed, ordering late-arriving edits by event time.

    Corrects errors caused by merging in arrival order. Each code's versions are numbered from 1 and
    have no gaps or overlaps.
    """
    return output_table(spark, location, "product_history").replace(
        build_version_history(Extracts(spark, data_dir).edits())
    )


def version_history_repair(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Repair gaps and overlaps in a copy of the stored versions and return all versions.

    After the repair, each product has at most one valid version per day and at most one current version.
    Versions without a start date cannot be ordered and keep their end date.
    """
    repaired = repair_history(
        Mart(spark, location, [PRODUCT_VERSION]).start_from(Extracts(spark, data_dir))
    )
    return repaired.drop(*TRACKED_COLUMNS)


def _detect_version_changes(
    current_versions: DataFrame, incoming: DataFrame, max_id: int
) -> DataFrame:
    """Return the target current version and ``is_new`` flag for codes that are new, changed or have multiple current rows."""
    current = current_versions.groupBy("code").agg(
        F.max("product_sk").alias("stored_sk"),
        F.max_by(F.struct(*TRACKED_COLUMNS), "product_sk").alias("stored"),
        F.count("*").alias("current_rows"),
    )
    compared = incoming.join(current, "code", "left").withColumn(
        "is_new", ~F.equal_null(F.struct(*TRACKED_COLUMNS), "stored")
    )
    product_sk = F.when(F.col("is_new"), generate_surrogate_id(max_id)).otherwise(
        F.col("stored_sk")
    )
    changes = compared.filter(F.col("is_new") | (F.col("current_rows") > 1))
    return changes.select(
        product_sk.alias("product_sk"), "code", *TRACKED_COLUMNS, "is_new"
    )


def _collapse_into_periods(
    snapshots: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse each code's consecutive identical daily snapshots into numbered validity intervals."""
    window = Window.partitionBy("code").orderBy("effective_from")
    state = F.struct(*tracked_columns)
    change_points = snapshots.withColumn(
        "opens", ~F.equal_null(state, F.lag(state).over(window))
    ).filter("opens")
    end = F.lead("effective_from").over(window)
    return change_points.select(
        "code",
        F.row_number().over(window).alias("version_no"),
        *tracked_columns,
        "effective_from",
        end.alias("effective_to"),
        end.isNull().alias("is_current"),
    )
