"""A data mart: a set of declared tables stored under one root folder."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.dates import calendar_parts
from starmart.model import DIM_TIME, STAR_TABLES, TableSpec
from starmart.operators.concurrent import map_concurrently
from starmart.operators.reshape import union_all
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.table import Table, bucket_count

# Number of consecutive day ids per partition in a new fact table.
PARTITION_DAYS_SETTING = "spark.starmart.partitionDays"
_PARTITION_DAYS = 128


class LayoutError(ValueError):
    """Raised when a stored mart does not match the layout it is opened with."""


class MartReader(Protocol):
    """A source of mart tables, such as a mart folder, Parquet extracts or a database."""

    def read(self, table: TableSpec) -> DataFrame: ...


class Mart:
    """The tables of ``layout`` in ``location``, or in a new scratch folder when no location is given."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        layout: Sequence[TableSpec] = STAR_TABLES,
    ):
        self.spark = spark
        self.location = location or create_scratch_folder(spark, "mart")
        self.layout = layout
        self._tables: dict[TableSpec, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        """Return the stored table, validating its id column because both layouts have a ``dim_product``."""
        if spec not in self._tables:
            partition_days = int(
                self.spark.conf.get(PARTITION_DAYS_SETTING, str(_PARTITION_DAYS))
            )
            partition_by = spec.partition_by and spec.partition_by.format(
                buckets=bucket_count(self.spark), days=partition_days
            )
            table = Table(
                self.spark, f"{self.location}/{spec.name}", partition_by, spec.id_column
            )
            if (
                schema := table.head().schema
            ) and spec.id_column not in StructType.fromJson(schema).names:
                raise LayoutError(
                    f"{table.path} has no {spec.id_column}, so it belongs to a mart of another layout"
                )
            self._tables[spec] = table
        return self._tables[spec]

    def read(self, table: TableSpec) -> DataFrame:
        return self.table(table).read()

    def existing(self) -> list[TableSpec]:
        """Return the layout's existing tables. Call this before writing to fail early on a layout mismatch."""
        return [spec for spec in self.layout if self.table(spec).exists()]

    def create_missing(
        self, tables: Sequence[TableSpec] | None = None
    ) -> list[TableSpec]:
        """Create missing tables as empty tables and return their specs. Existing tables are left unchanged."""
        missing_specs = [
            spec for spec in tables or self.layout if not self.table(spec).exists()
        ]
        return [
            spec
            for spec in missing_specs
            if self.table(spec).create_if_absent(spec.schema)
        ]

    def reset(self) -> None:
        """Drop and recreate all tables. Referencing tables are dropped first, so readers never see orphaned rows."""
        for spec in reversed(self.existing()):
            self.table(spec).drop()
        self.create_missing()

    def start_from(
        self, source: MartReader, tables: Sequence[TableSpec] | None = None
    ) -> Mart:
        """Seed missing tables by copying them from ``source``.

        Ids referenced by foreign keys in the source are reserved even if the referenced row is missing.
        Otherwise a new row could reuse such an id and match unrelated orphaned rows.
        """
        tables, existing_specs = tables or self.layout, self.existing()

        def copy_table(spec: TableSpec) -> None:
            id_columns = [
                (other, key.name)
                for other in tables
                for key in other.foreign_keys
                if key.refers_to is spec
            ]
            id_columns.append((spec, spec.id_column))
            ids_df = union_all(
                source.read(other).select(name).toDF("id") for other, name in id_columns
            )
            df, table = source.read(spec), self.table(spec)
            df = (
                df.withColumns(calendar_parts(spec.natural_key))
                if spec is DIM_TIME
                else df
            )
            table.replace(
                table.arranged(df), highest_id=ids_df.agg(F.max("id")).first()[0] or 0
            )

        map_concurrently(
            self.spark,
            [spec for spec in tables if spec not in existing_specs],
            copy_table,
        )
        return self

    def highest_id(self, spec: TableSpec) -> int:
        """Return the id high-water mark, above which new rows are numbered. It never decreases, so ids are not reused."""
        return self.table(spec).head().highest_id


def register_views(mart: MartReader, tables: Sequence[TableSpec]) -> None:
    """Register each table's current snapshot as a temporary view under its declared name."""
    for table in tables:
        mart.read(table).createOrReplaceTempView(table.name)
