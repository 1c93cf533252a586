"""Parquet extracts of the raw inputs and a stored mart, each saved as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.fields import PRODUCT_FIELDS
from starmart.model import TableSpec

EXPORT_TABLE = "product_export"
EDIT_SCHEMA = "edit_id bigint, published_at timestamp_ntz, " + ", ".join(
    f"{name} string" for name in PRODUCT_FIELDS
)
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


class Extracts:
    """Read-only access to a data directory. ``read`` matches ``Mart.read``, so reports run on either."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def export(self) -> DataFrame:
        """Read the full export: ``row_id`` plus whichever string columns were exported."""
        return self.spark.read.parquet(self.path(EXPORT_TABLE))

    def export_lines(self) -> DataFrame:
        """Read the archived lines of tab-separated export files."""
        return self.spark.read.schema(LINE_SCHEMA).parquet(self.path("export_lines"))

    def edits(self) -> DataFrame:
        """Read the change feed, where each row is the full product record after an edit."""
        return self.spark.read.schema(EDIT_SCHEMA).parquet(self.path("product_edits"))

    def read(self, table: TableSpec) -> DataFrame:
        """Read a table of the stored mart. Declared columns missing from the extract are null."""
        return self.spark.read.schema(table.schema).parquet(
            self.path(table.extract_name)
        )
