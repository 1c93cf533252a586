"""Historical reports over product versions and snapshot facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.fields import RECIPE_NUTRIENTS
from starmart.functions.dates import ceil_month_index
from starmart.functions.numbers import null_if_out_of_range
from starmart.model import DIM_CATEGORY, DIM_COUNTRY, DIM_TIME, PRODUCT_VERSION
from starmart.operators.intervals import count_active_members
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import latest_per_key
from starmart.operators.reshape import stack_variants, union_all, unpivot_non_null
from starmart.plans.facts import read_product_facts, lookup_versions_as_of
from starmart.plans.versions import TRACKED_COLUMNS, is_valid_on
from starmart.sources.extracts import Extracts
from starmart.sources.mart import MartReader
from starmart.sources.scratch import materialize

DEFAULT_DAY = date(2022, 1, 1)

# Relative change in a nutrient amount above which a recipe counts as changed.
RECIPE_CHANGE_THRESHOLD = 0.1
_TOLERANCE = 1e-6

# Nutrients included in the monthly trend, with the maximum valid amount for each.
_TREND_LIMITS = {"sugars": 100.0, "salt": 25.0, "fat": 100.0}


def catalogue_on(mart: MartReader, day: date = DEFAULT_DAY) -> DataFrame:
    """Return each product's version valid on ``day``, with its latest fact across all versions as of that date."""
    valid_versions = mart.read(PRODUCT_VERSION).filter(is_valid_on(F.lit(day)))
    latest_versions = latest_per_key(
        valid_versions, ["code"], ["effective_from", "product_sk"]
    ).select("code", "product_sk", *TRACKED_COLUMNS)
    facts_to_date = (
        read_product_facts(mart)
        .filter(F.col("date_value") <= day)
        .withColumnRenamed("date_value", "snapshot_date")
    )
    latest_facts = latest_per_key(facts_to_date, ["code"], ["snapshot_date", "fact_id"])
    fact_columns = [
        "fact_id",
        "snapshot_date",
        "energy_100g",
        "sugars_100g",
        "salt_100g",
        "nutriscore_grade",
    ]
    return latest_versions.join(
        latest_facts.select("code", *fact_columns), "code", "left"
    )


def monthly_catalogue_size(mart: MartReader) -> DataFrame:
    """Count distinct active products and brands per country at each month start in the time dimension."""
    month_starts = mart.read(DIM_TIME).filter(F.dayofmonth("date_value") == 1)
    months = month_starts.select(
        F.col("date_value").alias("month_start"),
        ceil_month_index("date_value").alias("point"),
    )
    first_month, last_month = months.agg(
        F.zeroifnull(F.min("point")), F.zeroifnull(F.max("point"))
    ).first()

    countries = mart.read(DIM_COUNTRY).withColumnRenamed("country_id", "country_sk")
    versions = lookup_join(
        mart.read(PRODUCT_VERSION),
        countries,
        ["country_sk"],
        spread_by="product_sk",
        how="inner",
    )
    interval_bounds = [
        F.greatest(ceil_month_index("effective_from"), F.lit(first_month)).alias(
            "start"
        ),
        F.least(ceil_month_index("effective_to"), F.lit(last_month + 1)).alias("end"),
    ]
    metric_columns = {
        "products": F.col("code"),
        "brands": F.col("brand_sk").cast("string"),
    }
    intervals = unpivot_non_null(
        versions, ["country_code", *interval_bounds], "counted", metric_columns
    )
    active_counts = count_active_members(
        intervals, ["country_code", "counted"], "value"
    ).join(months.distinct(), "point")
    return active_counts.groupBy("month_start", "country_code").agg(
        *(
            F.sum(
                F.when(F.col("counted") == name, F.col("members")).otherwise(0)
            ).alias(name)
            for name in metric_columns
        )
    )


def monthly_category_nutrition(mart: MartReader) -> DataFrame:
    """Return product counts and nutrient means per category and month start, using latest facts as in ``catalogue_on``.

    A product is evaluated only in months where a version starts or ends or a new fact arrives. The intervals
    between these events are aggregated per category before being exploded into months.
    """
    months = (
        mart.read(DIM_TIME)
        .filter(F.dayofmonth("date_value") == 1)
        .select(F.col("date_value").alias("month_start"))
    )
    first_month, last_month = (
        F.lit(day).cast("date")
        for day in months.agg(F.min("month_start"), F.max("month_start")).first()
    )
    amounts = F.struct(
        *(
            null_if_out_of_range(f"{name}_100g", limit).alias(name)
            for name, limit in _TREND_LIMITS.items()
        )
    )
    facts = read_product_facts(mart).select(
        "code", "date_value", "fact_id", amounts.alias("amounts")
    )
    versions = mart.read(PRODUCT_VERSION)
    version_bounds = versions.select(
        "code", F.explode(F.array("effective_from", "effective_to")).alias("date_value")
    )
    interval_start = F.greatest(
        F.date_add(F.last_day(F.date_sub("date_value", 1)), 1), first_month
    )
    events = (
        union_all([facts, version_bounds])
        .withColumn("since", interval_start)
        .filter(F.col("since") <= last_month)
    )
    events = events.withColumn("is_fact", F.isnotnull("fact_id"))
    monthly_events = latest_per_key(
        events, ["code", "since"], ["is_fact", "date_value", "fact_id"]
    )

    product_window = Window.partitionBy("code").orderBy("since")
    interval_end = F.coalesce(
        F.add_months(F.lead("since").over(product_window), -1), last_month
    ).alias("until")
    filled_amounts = (
        F.last("amounts", ignorenulls=True).over(product_window).alias("amounts")
    )
    intervals = monthly_events.select(
        "code",
        "since",
        interval_end,
        filled_amounts,
        F.unix_date("since").alias("point"),
    )
    intervals = materialize(intervals.filter(F.isnotnull("amounts")))
    versioned_intervals = materialize(
        intervals.join(
            lookup_versions_as_of(intervals.select("code", "point"), mart),
            ["code", "point"],
        )
    )
    version_categories = versions.selectExpr(
        "product_sk AS valid_sk", "primary_category_sk AS category_id"
    )
    interval_totals = (
        versioned_intervals.join(version_categories, "valid_sk")
        .groupBy("category_id", "since", "until")
        .agg(
            F.count("*").alias("products"),
            *(F.sum(f"amounts.{name}").alias(f"{name}_sum") for name in _TREND_LIMITS),
            *(
                F.count(f"amounts.{name}").alias(f"{name}_count")
                for name in _TREND_LIMITS
            ),
        )
    )
    exploded = interval_totals.withColumn(
        "month_start",
        F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))),
    )
    with_category = exploded.join(months, "month_start", "semi").join(
        mart.read(DIM_CATEGORY), "category_id"
    )
    means = (
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"avg_{name}")
        for name in _TREND_LIMITS
    )
    return with_category.groupBy("month_start", "category_code").agg(
        F.sum("products").alias("products"), *means
    )


def recipe_changes(mart: MartReader) -> DataFrame:
    """Return snapshots where a product's sugars, salt or fat changed by over 10% from the previous valid value.

    Facts are first deduplicated by product and day, which bounds each window partition by the number of dates.
    """
    daily_facts = latest_per_key(
        read_product_facts(mart), ["code", "date_value"], ["fact_id"]
    )
    preceding_window = (
        Window.partitionBy("code")
        .orderBy("date_value")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    nutrient_structs = {}
    for name in RECIPE_NUTRIENTS:
        amount = null_if_out_of_range(name)
        previous_date = F.last(
            F.when(amount.isNotNull(), F.col("date_value")), ignorenulls=True
        ).over(preceding_window)
        previous_amount = F.last(amount, ignorenulls=True).over(preceding_window)
        nutrient_structs[name] = F.struct(
            amount.alias("amount"),
            previous_date.alias("previous_date"),
            previous_amount.alias("previous_amount"),
        )
    unpivoted = daily_facts.withColumns(nutrient_structs).select(
        "code",
        "date_value",
        stack_variants(
            "nutrient", ["step"], {name: [name] for name in nutrient_structs}
        ),
    )
    comparisons = unpivoted.select(
        "code", "nutrient", F.col("date_value").alias("snapshot_date"), "step.*"
    )
    baseline = F.col("previous_amount")
    return comparisons.filter(
        F.abs(F.col("amount") - baseline)
        > baseline * RECIPE_CHANGE_THRESHOLD + _TOLERANCE
    )


def catalog_as_of(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return a point-in-time view of the catalogue.

    Used to reproduce past reports. Versions are selected by validity period; their current flags are ignored.
    """
    return catalogue_on(Extracts(spark, data_dir), day)


def catalog_size_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active products and brands per country at the start of each month.

    Tracks catalogue growth. Counts are exact, and overlapping versions of a product count once per
    country.
    """
    return monthly_catalogue_size(Extracts(spark, data_dir))


def category_nutrition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sugars, salt and fat per category at the start of each month.

    Shows whether a category is getting healthier. Each active product's last known values are forward-filled,
    so products without a measurement in that month are included.
    """
    return monthly_category_nutrition(Extracts(spark, data_dir))


def reformulation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect recipe changes in the stored snapshots.

    Shows where manufacturers cut or raise sugars, salt and fat. Each product is tracked across all its versions.
    """
    return recipe_changes(Extracts(spark, data_dir))
