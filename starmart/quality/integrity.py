"""Validation of the mart's declared constraints on incoming data and stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import GRADES
from starmart.functions.keys import BRAND_WIDTH
from starmart.model import (
    CODE_WIDTH,
    FACT,
    GRADE_WIDTH,
    KEY_COLUMNS,
    NAME_WIDTH,
    PRODUCT,
    PRODUCT_VERSION,
    VERSIONED_TABLES,
    TableSpec,
)
from starmart.operators import constraints
from starmart.operators.reshape import (
    create_labels_df,
    stack_variants,
    union_all,
    unpivot_non_null,
)
from starmart.plans.bronze import bronze_typed, read_export_records
from starmart.plans.silver import (
    NAME_COLUMN,
    clean_records,
    build_silver_from_export,
    with_dimension_keys,
)
from starmart.plans.versions import with_next_start
from starmart.sources.extracts import Extracts
from starmart.sources.mart import MartReader

SILVER_WIDTHS = {
    "code": CODE_WIDTH,
    NAME_COLUMN: NAME_WIDTH,
    "brands": BRAND_WIDTH,
} | dict.fromkeys(GRADES, GRADE_WIDTH)


def find_foreign_key_violations(
    mart: MartReader, tables: Sequence[TableSpec]
) -> DataFrame:
    """Return the orphaned ids for every foreign key declared on the tables."""

    def find_orphans(table: TableSpec) -> DataFrame:
        parent_keys = {
            key.name: mart.read(key.refers_to).select(key.refers_to.id_column)
            for key in table.foreign_keys
        }
        return constraints.find_orphan_foreign_keys(
            mart.read(table), parent_keys
        ).select(_table_name(table), "*")

    return union_all(find_orphans(table) for table in tables if table.foreign_keys)


def build_constraint_report(mart: MartReader, tables: Sequence[TableSpec]) -> DataFrame:
    """Return every declared constraint with its ``violating_rows`` count, which is 0 in a valid mart.

    Parquet does not enforce constraints, so this check should pass before the mart is used.
    """
    keys = union_all(_unique_key_values(mart, table) for table in tables)
    violations = [
        constraints.find_duplicate_keys(keys, keys.columns),
        *(_find_column_violations(mart, table) for table in tables),
    ]
    if any(table.foreign_keys for table in tables):
        violations.append(
            find_foreign_key_violations(mart, tables).withColumn(
                "constraint_type", F.lit("foreign_key")
            )
        )

    labels = [
        f"{table.extract_name} {constraint_type} {column}"
        for table in tables
        for constraint_type, column in table.constraints
    ]
    parts = F.split("constraint", " ")
    group_keys = ["table_name", "constraint_type", "column_name"]
    all_constraints = (
        create_labels_df(keys.sparkSession, "constraint", labels)
        .select(parts[0], parts[1], parts[2])
        .toDF(*group_keys)
    )
    violating_rows = F.zeroifnull(F.sum("row_count")).alias("violating_rows")
    return (
        union_all([*violations, all_constraints])
        .groupBy(group_keys)
        .agg(violating_rows)
    )


def find_interval_issues(versions: DataFrame) -> DataFrame:
    """Return one row per version and ``issue``: no_start, reversed, gap, overlap or wrong_flag."""
    start = F.col("effective_from")
    end = F.col("effective_to")
    next_start = F.col("next_start")
    issues = {
        "no_start": [start.isNull()],
        "reversed": [end < start],
        "gap": [end < next_start],
        "overlap": [next_start.isNotNull() & (end.isNull() | (end > next_start))],
        "wrong_flag": [F.col("is_current") != end.isNull()],
    }
    intervals = with_next_start(versions)
    return (
        intervals.select(
            "product_sk", stack_variants("issue", ["found"], issues), "code"
        )
        .filter("found")
        .drop("found")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export rows that produce a null for each required key column of the mart.

    Rows are counted before filtering and deduplication. ``first_row_id`` identifies an example row.
    """
    keyed = with_dimension_keys(
        clean_records(bronze_typed(spark, data_dir))
    ).withColumnRenamed("code", PRODUCT.natural_key)
    return constraints.count_nulls(keyed, [PRODUCT.natural_key, *KEY_COLUMNS], "row_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate export codes, codes with multiple current versions, and duplicate facts per version and day.

    Each would cause join fan-out. ``check_name`` identifies the violated key; the other key columns
    are null.
    """
    extracts = Extracts(spark, data_dir)
    checks = {
        "export_code": constraints.find_duplicate_keys(
            clean_records(read_export_records(spark, data_dir)), ["code"]
        ),
        "current_version": constraints.find_duplicate_keys(
            extracts.read(PRODUCT_VERSION).filter("is_current"), ["code"]
        ),
        "fact_grain": constraints.find_duplicate_keys(
            extracts.read(FACT), ["product_sk", "time_sk"]
        ),
    }
    duplicates = union_all(
        df.withColumn("check_name", F.lit(name)) for name, df in checks.items()
    )
    return duplicates.select("check_name", "code", "product_sk", "time_sk", "row_count")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the stored products, versions and facts.

    Orphaned rows are silently dropped from every report that joins the dimension. Null foreign keys are
    allowed and not reported.
    """
    return find_foreign_key_violations(
        Extracts(spark, data_dir), [PRODUCT, PRODUCT_VERSION, FACT]
    )


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product values in the export that exceed their declared column width.

    A database would reject the entire batch containing them. Lengths are in characters, not bytes.
    """
    return constraints.find_length_violations(
        build_silver_from_export(spark, data_dir), SILVER_WIDTHS, "code"
    )


def check_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps, reversed intervals and incorrect current flags in the stored product versions.

    These issues make point-in-time lookups ambiguous. Returns no rows for a valid history.
    """
    return find_interval_issues(Extracts(spark, data_dir).read(PRODUCT_VERSION))


def check_mart_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each declared constraint of the stored tables."""
    return build_constraint_report(
        Extracts(spark, data_dir), [*VERSIONED_TABLES, PRODUCT]
    )


def _table_name(table: TableSpec) -> Column:
    return F.lit(table.extract_name).alias("table_name")


def _unique_key_values(mart: MartReader, table: TableSpec) -> DataFrame:
    """Unpivot the key values that must be unique across all rows or across current rows."""
    row_filters = {"unique": F.lit(True), "one_current": F.col("is_current")}
    stack_rows = [
        [
            F.lit(constraint_type),
            F.lit(column),
            F.when(row_filters[constraint_type], F.col(column).cast("string")),
        ]
        for constraint_type, column in table.constraints
        if constraint_type in row_filters
    ]
    values = F.stack(F.lit(len(stack_rows)), *chain(*stack_rows)).alias(
        "constraint_type", "column_name", "value"
    )
    return mart.read(table).select(_table_name(table), values)


def _find_column_violations(mart: MartReader, table: TableSpec) -> DataFrame:
    """Return one row per value that violates a not-null or width constraint."""
    violation_exprs = {}
    for field in table.fields:
        checks = [F.when(F.isnull(field.name), "not_null")] if field.required else []
        checks += (
            [F.when(F.length(field.name) > field.width, "width")] if field.width else []
        )
        if checks:
            violation_exprs[field.name] = F.coalesce(*checks)
    violations = unpivot_non_null(
        mart.read(table),
        [_table_name(table), F.lit(1).alias("row_count")],
        "column_name",
        violation_exprs,
    )
    return violations.withColumnRenamed("value", "constraint_type")
