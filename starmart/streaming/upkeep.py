"""Consumers that incrementally maintain the catalogue: latest records, dimension members and the grade report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import LAST_MODIFIED_COLUMN
from starmart.model import (
    COUNTRY,
    DIMENSION_TABLES,
    KEY_COLUMNS,
    PRODUCT,
    QUALITY_COLUMNS,
)
from starmart.operators.reshape import union_all
from starmart.plans.dimensions import (
    extend_dimensions,
    keyed_members,
    list_dimension_members,
    with_natural_keys,
)
from starmart.plans.silver import (
    ATTRIBUTES,
    get_latest_products,
    get_usable_records,
    with_dimension_keys,
    with_quality_metrics,
)
from starmart.sources.extracts import Extracts
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.mart import Mart, MartReader
from starmart.sources.scratch import materialize, create_scratch_folder
from starmart.sources.table import Table, hash_bucket_expr
from starmart.streaming.feed import replay

_RECENCY_ORDER = (LAST_MODIFIED_COLUMN, "edit_id")
_GROUP_COLUMNS = ("country_code", "nutriscore_grade")


class LatestRecords:
    """Maintains each product's latest cleaned and scored record. A late-arriving edit never overwrites a newer one."""

    def __init__(self, spark: SparkSession, location: str):
        table = Table(
            spark, f"{location}/silver_edits", hash_bucket_expr(spark, "code")
        )
        self._products = KeyedTable(table, ["code"], _RECENCY_ORDER)

    def process(self, edits_df: DataFrame) -> None:
        scored_df = with_quality_metrics(get_latest_products(edits_df, ["edit_id"]))
        self._products.upsert(
            scored_df.select("code", "edit_id", *ATTRIBUTES, *QUALITY_COLUMNS)
        )

    def result(self) -> DataFrame:
        return self._products.read()


class DimensionMembers:
    """Assigns a stable surrogate key in the mart to each brand, country, category and date found in usable edits."""

    def __init__(self, mart: Mart):
        self._mart = mart
        mart.create_missing()

    def process(self, edits_df: DataFrame) -> None:
        candidates_df = materialize(
            with_dimension_keys(get_usable_records(edits_df)).select(
                "brands", *KEY_COLUMNS
            )
        )
        extend_dimensions(self._mart, candidates_df, keyed_members)

    def result(self) -> DataFrame:
        return list_dimension_members(self._mart)


class GradeReport:
    """Maintains product counts by country and grade, applying edits over a mart snapshot taken on the first run.

    An edit that becomes its product's latest is stored as a change record (a *move*) with the product's
    previous group. The report applies only unprocessed changes and is never fully recomputed. The baseline
    and changes are bucketed by code, and a batch reads only the buckets it affects.
    """

    def __init__(self, spark: SparkSession, location: str, mart: MartReader):
        code_bucket_expr = hash_bucket_expr(spark, "code")
        self._baseline = Table(spark, f"{location}/grade_baseline", code_bucket_expr)
        self._moves = KeyedTable(
            Table(spark, f"{location}/grade_moves", code_bucket_expr),
            ["code"],
            _RECENCY_ORDER,
        )
        self._report = Table(spark, f"{location}/grade_by_country")
        if not self._report.exists():
            products_df = with_natural_keys(mart.read(PRODUCT), mart, [COUNTRY])
            baseline_df = products_df.select(
                F.col("product_code").alias("code"), *_GROUP_COLUMNS
            )
            self._report.replace(
                _sum_weighted_counts(
                    [(self._baseline.replace(self._baseline.clustered(baseline_df)), 1)]
                )
            )

    def process(self, edits_df: DataFrame) -> None:
        self._catch_up()
        revision = (
            F.lit(self._moves.table.head().version + 1).cast("bigint").alias("revision")
        )
        latest_df = materialize(
            with_dimension_keys(get_latest_products(edits_df, ["edit_id"])).select(
                "code", *_RECENCY_ORDER, *_GROUP_COLUMNS, revision
            )
        )
        null_group = F.lit(None).cast(
            "struct<country_code: string, nutriscore_grade: string>"
        )
        self._moves.table.create_if_absent(
            latest_df.withColumn("left_cell", null_group).schema
        )
        existing_df = self._moves.beside(latest_df).select(
            "code",
            F.struct(*_RECENCY_ORDER).alias("recency"),
            F.struct(*_GROUP_COLUMNS).alias("left_cell"),
        )
        is_newer = F.isnull("recency") | (F.struct(*_RECENCY_ORDER) > F.col("recency"))
        self._moves.upsert(latest_df.join(existing_df, "code", "left").filter(is_newer))
        self._catch_up()

    def result(self) -> DataFrame:
        return self._report.read()

    def _catch_up(self) -> None:
        cursor = self._report.head().cursor
        if cursor == self._moves.table.head().version:
            return
        rewritten_df, version = self._moves.table.added_since(cursor)
        changes_df = rewritten_df.filter(F.col("revision") > cursor)
        first_changes_df = changes_df.filter(F.isnull("left_cell"))
        baseline_df = self._baseline.read_partitions(
            self._baseline.partitions_of(first_changes_df)
        )
        overridden_df = baseline_df.join(first_changes_df, "code", "semi")
        deltas = [
            (changes_df, 1),
            (changes_df.select("left_cell.*"), -1),
            (overridden_df, -1),
        ]
        self._report.replace(
            _sum_weighted_counts([(self._report.read(), F.col("total")), *deltas]),
            cursor=version,
        )


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert each product's latest record from the edit stream into a Silver table.

    Keeps products current between exports. Recency is based on event time, not arrival time.
    """
    return replay(
        Extracts(spark, data_dir),
        LatestRecords(spark, location or create_scratch_folder(spark, "stream")),
    )


def stream_dimension_members(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert new members from the edit stream into copies of the stored dimensions, and return those members.

    Downstream loads can then resolve every edit's keys immediately. A surrogate key never changes once assigned.
    """
    extracts = Extracts(spark, data_dir)
    members_df = replay(
        extracts,
        DimensionMembers(Mart(spark, location, DIMENSION_TABLES).start_from(extracts)),
    )
    return members_df.join(
        list_dimension_members(extracts), ["dimension", "natural_key"], "anti"
    )


def stream_grade_by_country(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Keep the grade-by-country report current as edits add products and move them between countries and grades.

    A product's latest usable edit always overrides its stored row, and the product counts in one cell
    at most.
    """
    extracts = Extracts(spark, data_dir)
    return replay(
        extracts,
        GradeReport(
            spark, location or create_scratch_folder(spark, "stream"), extracts
        ),
    )


def _sum_weighted_counts(weighted_dfs: list[tuple[DataFrame, object]]) -> DataFrame:
    """Sum row weights by country and grade, keeping groups with a non-null country and a positive total."""
    combined_df = union_all(
        df.select(*_GROUP_COLUMNS, F.lit(weight).cast("bigint").alias("total"))
        for df, weight in weighted_dfs
    )
    totals_df = (
        combined_df.filter(F.isnotnull("country_code"))
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("total").alias("total"))
    )
    return totals_df.filter(F.col("total") > 0)
