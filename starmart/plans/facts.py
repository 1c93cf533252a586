"""Snapshot facts: nutrition values per product version and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import rules
from starmart.model import DIM_TIME, FACT, PRODUCT_VERSION, QUALITY_COLUMNS, TIME
from starmart.operators.ids import generate_surrogate_id
from starmart.operators.intervals import (
    UNBOUNDED_END,
    UNBOUNDED_START,
    find_covering_interval,
)
from starmart.operators.joins import lookup_join
from starmart.plans.dimensions import append_members, keyed_members, with_surrogate_keys
from starmart.plans.silver import enrich_products, build_silver_from_export
from starmart.plans.versions import TRACKED_COLUMNS
from starmart.sources.extracts import Extracts
from starmart.sources.mart import Mart, MartReader
from starmart.sources.scratch import materialize
from starmart.sources.table import Table, output_table

YEAR_COLUMN = "snapshot_year"
_MEASURES = FACT.columns[3:]
_FACT_LAYOUT = (DIM_TIME, PRODUCT_VERSION, FACT)


def with_date(facts: DataFrame, mart: MartReader, how: str = "inner") -> DataFrame:
    """Add ``date_value`` from the time dimension. Unmatched facts are dropped unless ``how`` is ``"left"``."""
    dates = mart.read(DIM_TIME).select(F.col("time_id").alias("time_sk"), "date_value")
    return lookup_join(facts, dates, ["time_sk"], spread_by="fact_id", how=how)


def read_product_facts(mart: MartReader) -> DataFrame:
    """Read the facts that match both a date and a product version, adding ``date_value`` and ``code``."""
    codes = mart.read(PRODUCT_VERSION).select("product_sk", "code")
    return lookup_join(
        with_date(mart.read(FACT), mart),
        codes,
        ["product_sk"],
        spread_by="fact_id",
        how="inner",
    )


def append_facts(mart: Mart, silver: DataFrame) -> None:
    """Append a fact for each enriched product that has a date and a current version.

    Existing (version, date) pairs are skipped. Only the fact partitions for the incoming dates are read.
    """
    current_versions = mart.read(PRODUCT_VERSION).filter("is_current")
    current_versions = current_versions.groupBy("code").agg(
        F.max("product_sk").alias("product_sk")
    )
    grain = ["product_sk", "date_value"]
    table = mart.table(FACT)
    incoming = materialize(
        silver.filter(F.isnotnull("date_value"))
        .join(current_versions, "code")
        .select("code", *grain, *_MEASURES)
    )
    dates = mart.read(DIM_TIME).join(
        incoming.select("date_value").distinct(), "date_value", "semi"
    )
    existing = table.read_partitions(
        table.partitions_of(dates.withColumnRenamed("time_id", "time_sk"))
    )
    new_facts = materialize(
        incoming.join(with_date(existing, mart).select(grain).distinct(), grain, "anti")
    )
    if new_facts.isEmpty():
        return
    append_members(mart, TIME, keyed_members(new_facts, TIME))
    keyed_facts = table.clustered(
        with_surrogate_keys(new_facts, mart, [TIME]).withColumnRenamed(
            "time_id", "time_sk"
        )
    )
    table.append(
        keyed_facts.withColumn("fact_id", generate_surrogate_id(mart.highest_id(FACT)))
    )
    table.compact()


def with_scores(facts: DataFrame, mart: MartReader) -> DataFrame:
    """Compute each fact's completeness score and anomaly flag from its measures and stored product version."""
    flags = {f"has_{name}": rules.presence_flag(name) for name in TRACKED_COLUMNS}
    version_flags = (
        mart.read(PRODUCT_VERSION).withColumns(flags).select("product_sk", *flags)
    )
    score = rules.completeness(
        [*map(F.zeroifnull, flags), rules.presence_flag(*rules.KEY_NUTRIENTS)]
    )
    flagged = lookup_join(facts, version_flags, ["product_sk"], spread_by="fact_id")
    return flagged.withColumns(
        {"completeness_score": score, "quality_issues_json": rules.issues_json()}
    )


def read_scored_facts(mart: MartReader) -> DataFrame:
    """Read all facts, adding the snapshot year and recomputing the completeness score and anomaly flag."""
    scored = with_scores(with_date(mart.read(FACT), mart, "left"), mart)
    return scored.select(*FACT.columns, F.year("date_value").alias(YEAR_COLUMN))


def scored_fact_table(spark: SparkSession, location: str | None) -> Table:
    """Return the scored fact table, partitioned by year with a null partition for undated facts."""
    return output_table(
        spark, location, "fact_nutrition_scored", partition_by=YEAR_COLUMN
    )


def rescore_year(mart: MartReader, scored_table: Table, year: int | None) -> None:
    """Rescore and overwrite only the partition for ``year``. Pass ``None`` to rescore undated facts."""
    scored_table.replace_partitions(
        [year], read_scored_facts(mart).filter(F.col(YEAR_COLUMN).eqNullSafe(year))
    )


def lookup_versions_as_of(points: DataFrame, mart: MartReader) -> DataFrame:
    """Look up the valid version (``valid_sk``) for each distinct ``code`` and ``point`` (days since the Unix epoch)."""
    intervals = mart.read(PRODUCT_VERSION).select(
        "code",
        F.col("product_sk").alias("valid_sk"),
        _to_epoch_day("effective_from", UNBOUNDED_START).alias("start"),
        _to_epoch_day("effective_to", UNBOUNDED_END).alias("end"),
    )
    return find_covering_interval(points, intervals, "code", "valid_sk")


def find_mislinked_facts(mart: MartReader) -> DataFrame:
    """Return facts not linked to the version valid on their date; ``valid_sk`` is null if there is none.

    If versions overlap, the one with the latest start date is used, with ties broken by the highest id.
    """
    facts = materialize(
        read_product_facts(mart).select(
            "fact_id",
            "code",
            "time_sk",
            "date_value",
            F.col("product_sk").alias("stored_sk"),
        )
    ).withColumn("point", F.unix_date("date_value"))
    valid_versions = lookup_versions_as_of(
        facts.select("code", "point").distinct(), mart
    )
    joined = lookup_join(facts, valid_versions, ["code", "point"], spread_by="fact_id")
    mislinked = joined.filter(~F.equal_null("stored_sk", "valid_sk"))
    return mislinked.select(
        "fact_id", "code", "time_sk", "date_value", "stored_sk", "valid_sk"
    )


def repair_fact_links(mart: Mart) -> DataFrame:
    """Relink mislinked facts to their valid version, if one exists, and return all mislinked facts found.

    Only partitions that contain a relinked fact are rewritten.
    """
    mislinked = materialize(find_mislinked_facts(mart))
    table = mart.table(FACT)
    repairable = mislinked.filter(F.isnotnull("valid_sk"))
    if affected_partitions := table.partitions_of(repairable):
        facts = table.read_partitions(affected_partitions).join(
            repairable.select("fact_id", "valid_sk"), "fact_id", "left"
        )
        repaired = facts.withColumn("product_sk", F.coalesce("valid_sk", "product_sk"))
        table.replace_partitions(affected_partitions, table.clustered(repaired))
    return mislinked.drop("time_sk")


def deduplicate_facts(mart: Mart) -> DataFrame:
    """Deduplicate facts that differ only in id, keeping the highest, and return the dropped rows with ``kept_fact_id``.

    Conflicting facts for the same version and date are all kept to avoid losing information. Only facts that
    share a version and date are compared in full, and only partitions that contain duplicates are rewritten.
    """
    table = mart.table(FACT)
    grain = F.struct("product_sk", "time_sk").alias("grain")
    facts = table.read().select(
        "fact_id", grain, F.struct(FACT.columns[1:]).alias("content")
    )
    duplicate_keys = materialize(
        facts.groupBy("grain").count().filter(F.col("count") > 1)
    )
    candidates = materialize(
        lookup_join(
            facts, duplicate_keys, ["grain"], spread_by="fact_id", how="semi"
        ).drop("grain")
    )
    groups = candidates.groupBy("content").agg(
        F.max("fact_id").alias("kept_fact_id"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        candidates,
        groups.filter(F.col("copies") > 1),
        ["content"],
        spread_by="fact_id",
        how="inner",
    )
    redundant = duplicates.filter(F.col("fact_id") != F.col("kept_fact_id"))
    dropped = materialize(
        redundant.select(
            "fact_id", "content.product_sk", "content.time_sk", "kept_fact_id"
        )
    )
    if affected_partitions := table.partitions_of(dropped):
        deduplicated = table.read_partitions(affected_partitions).join(
            dropped, "fact_id", "anti"
        )
        table.replace_partitions(affected_partitions, table.clustered(deduplicated))
    return dropped


def fact_snapshot_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the export's nutrition values to a copy of the fact table and return the new facts.

    Products missing a current version or a date are skipped. New dates are added to the time
    dimension. The load is idempotent.
    """
    mart = Mart(spark, location, _FACT_LAYOUT).start_from(Extracts(spark, data_dir))
    previous_max_id = mart.highest_id(FACT)
    append_facts(mart, enrich_products(build_silver_from_export(spark, data_dir)))
    appended = mart.read(FACT).filter(F.col("fact_id") > previous_max_id)
    return with_date(appended, mart).select(
        "product_sk", "fact_id", "date_value", *_MEASURES
    )


def fact_quality_backfill(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all facts with a completeness score and anomaly flag, partitioned by year to allow single-year reruns.

    Older facts were loaded without these two columns. The presence of name, brand, category and country is
    checked on the fact's product version. Undated facts go to the null year partition.
    """
    scored = scored_fact_table(spark, location).replace(
        read_scored_facts(Extracts(spark, data_dir))
    )
    return scored.select("fact_id", YEAR_COLUMN, *QUALITY_COLUMNS)


def fact_version_repair(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Repair a copy of the fact table and return the facts that were linked to the wrong product version.

    Facts are loaded against the current version, which can be wrong for late-arriving facts. Facts with
    no valid version on their date are reported but left unchanged.
    """
    return repair_fact_links(
        Mart(spark, location, _FACT_LAYOUT).start_from(Extracts(spark, data_dir))
    )


def fact_deduplicate(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate a copy of the fact table to prevent double counting, and return the dropped facts."""
    return deduplicate_facts(
        Mart(spark, location, [FACT]).start_from(Extracts(spark, data_dir))
    )


def _to_epoch_day(date_column: str, default: int) -> Column:
    return F.coalesce(F.unix_date(date_column).cast("bigint"), F.lit(default))
