"""Bronze layer: all input records, projected to the product fields and cast. No records are dropped."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.fields import (
    HEADER_ALIASES,
    LAST_MODIFIED_COLUMN,
    NUTRIENTS,
    PRODUCT_FIELDS,
)
from starmart.functions.numbers import parse_double, parse_long
from starmart.sources import export_files
from starmart.sources.extracts import Extracts
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.table import Table, output_table

BRONZE_TABLE = "bronze_products"
NUMERIC_FIELDS = (LAST_MODIFIED_COLUMN, *NUTRIENTS)


def project_fields(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and the product fields, resolving each field by exact name, then alias, else null."""

    def build_select_expr(field: str) -> str:
        matches = [
            name for name in (field, *HEADER_ALIASES[field]) if name in raw_df.columns
        ]
        return (
            f"`{matches[0]}` AS {field}"
            if matches
            else f"CAST(NULL AS string) AS {field}"
        )

    return raw_df.selectExpr(*extra_columns, *map(build_select_expr, PRODUCT_FIELDS))


@cache
def parsed(field: str) -> Column:
    """Parse a numeric field's string value, returning null if it is invalid."""
    return (parse_long if field == LAST_MODIFIED_COLUMN else parse_double)(F.col(field))


def pending_numeric_casts(records: DataFrame) -> dict[str, Column]:
    """Map each numeric field that is still a string to its cast expression."""
    string_columns = {
        column.name
        for column in records.schema
        if isinstance(column.dataType, StringType)
    }
    return {field: parsed(field) for field in NUMERIC_FIELDS if field in string_columns}


def cast_numeric_fields(records: DataFrame) -> DataFrame:
    """Cast the last-modified time and nutrients to numbers. Invalid values become null instead of failing the job."""
    return records.withColumns(pending_numeric_casts(records))


def ingest_files(path: str, table: Table, fingerprint: int | None = None) -> DataFrame:
    """Load export files into a Bronze table, with ``file_name`` and ``line_no`` as lineage columns.

    If the files' ``fingerprint`` is given and the table already reflects it, the load is skipped.
    """
    if table.reflects(fingerprint):
        return table.read()
    records = export_files.read_records(table.spark, path, HEADER_ALIASES)
    return table.replace(cast_numeric_fields(records), cursor=fingerprint or 0)


def restore_export_files(extracts: Extracts) -> str:
    """Unpack a data directory's line archive into a scratch folder of export files."""
    folder = f"{create_scratch_folder(extracts.spark, 'export')}/files"
    export_files.write_lines(extracts.export_lines(), folder)
    return folder


def read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export's ``row_id`` and product fields, leaving the fields as strings."""
    return project_fields(Extracts(spark, data_dir).export(), "row_id")


def bronze_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product fields of every export row, with the last-modified time and nutrients cast to numbers.

    All downstream steps start from this schema. Text is unchanged, unparseable numbers become null and
    no rows are dropped, so a bad value never fails a load.
    """
    return cast_numeric_fields(read_export_records(spark, data_dir))


def bronze_ingest_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest the archived export files into one Bronze table, parsing each file with its own header.

    Suppliers add, drop and reorder columns between files. Every data line produces one typed row with its
    ``file_name``, even if malformed; ``malformed_line_quarantine`` reports the suspect lines.
    """
    folder = restore_export_files(Extracts(spark, data_dir))
    return ingest_files(folder, output_table(spark, location, BRONZE_TABLE)).drop(
        "line_no"
    )
