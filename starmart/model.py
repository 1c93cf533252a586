"""Table definitions for the data mart.

Spark schemas, database DDL and constraint checks are all derived from these definitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starmart.fields import GRADES, LAST_MODIFIED_COLUMN, NUTRIENTS
from starmart.functions import keys
from starmart.functions.dates import utc_date
from starmart.functions.text import first_tag

CODE_WIDTH = 64
NAME_WIDTH = 500
GRADE_WIDTH = 16
FACT_GRADE_WIDTH = 10


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum length in characters; ``refers_to`` is the foreign key target."""

    name: str
    kind: DataType
    width: int | None = None
    required: bool = False
    refers_to: TableSpec | None = None


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition whose first field is the surrogate key.

    ``extract_name`` is the table's name in a directory of Parquet extracts. ``natural_key`` is unique
    across all rows, and ``current_key`` is unique among current rows. The ``searched_by`` columns are indexed
    in the database. ``partition_by`` is the expression that defines the Parquet partitions a load overwrites.
    """

    name: str
    extract_name: str
    fields: tuple[Field, ...]
    natural_key: str | None = None
    current_key: str | None = None
    searched_by: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.refers_to]

    @property
    def constraints(self) -> list[tuple[str, str]]:
        """The declared constraints as (constraint type, column) pairs."""
        return [
            *(
                ("unique", column)
                for column in (self.id_column, self.natural_key)
                if column
            ),
            *(("one_current", column) for column in (self.current_key,) if column),
            *(("not_null", field.name) for field in self.fields if field.required),
            *(("width", field.name) for field in self.fields if field.width),
            *(("foreign_key", field.name) for field in self.foreign_keys),
        ]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.kind) for field in self.fields]
        )


def _id_field(name: str) -> Field:
    return Field(name, LongType(), required=True)


def _foreign_key_field(name: str, table: TableSpec, required: bool = False) -> Field:
    return Field(name, LongType(), required=required, refers_to=table)


def _text(name: str, width: int | None = None, required: bool = False) -> Field:
    return Field(name, StringType(), width, required)


_NUTRIENT_FIELDS = tuple(Field(name, DoubleType()) for name in NUTRIENTS)
_QUALITY_FIELDS = (
    Field("completeness_score", DoubleType()),
    _text("quality_issues_json"),
)
QUALITY_COLUMNS = tuple(field.name for field in _QUALITY_FIELDS)

DIM_BRAND = TableSpec(
    "dim_brand",
    "mart_brand",
    (
        _id_field("brand_id"),
        _text("brand_name", keys.BRAND_WIDTH),
        _text("brand_key", keys.BRAND_WIDTH, required=True),
    ),
    natural_key="brand_key",
)
DIM_COUNTRY = TableSpec(
    "dim_country",
    "mart_country",
    (_id_field("country_id"), _text("country_code", keys.COUNTRY_WIDTH, required=True)),
    natural_key="country_code",
)
DIM_CATEGORY = TableSpec(
    "dim_category",
    "mart_category",
    (
        _id_field("category_id"),
        _text("category_code", keys.CATEGORY_WIDTH, required=True),
    ),
    natural_key="category_code",
)
DIM_TIME = TableSpec(
    "dim_time",
    "mart_time",
    (
        _id_field("time_id"),
        Field("date_value", DateType(), required=True),
        *(Field(part, IntegerType()) for part in ("year", "month", "day", "week")),
    ),
    natural_key="date_value",
)
PRODUCT = TableSpec(
    "dim_product",
    "mart_product",
    (
        _id_field("product_id"),
        _text("product_code", CODE_WIDTH, required=True),
        _text("product_name"),
        *(
            _foreign_key_field(table.id_column, table)
            for table in (DIM_BRAND, DIM_COUNTRY, DIM_CATEGORY, DIM_TIME)
        ),
        *(_text(name, GRADE_WIDTH) for name in GRADES),
        *_NUTRIENT_FIELDS,
        *_QUALITY_FIELDS,
    ),
    natural_key="product_code",
    partition_by="pmod(xxhash64(product_code), {buckets})",
)
PRODUCT_VERSION = TableSpec(
    "dim_product",
    "product_versions",
    (
        _id_field("product_sk"),
        _text("code", CODE_WIDTH, required=True),
        _text("product_name", NAME_WIDTH),
        _foreign_key_field("brand_sk", DIM_BRAND),
        _foreign_key_field("primary_category_sk", DIM_CATEGORY),
        _foreign_key_field("country_sk", DIM_COUNTRY),
        Field("effective_from", DateType()),
        Field("effective_to", DateType()),
        Field("is_current", BooleanType(), required=True),
    ),
    current_key="code",
    searched_by=("code",),
    # Expired versions go in a separate, append-only partition.
    partition_by="if(is_current, pmod(xxhash64(code), {buckets}), -1)",
)
FACT = TableSpec(
    "fact_nutrition_snapshot",
    "nutrition_snapshots",
    (
        _id_field("fact_id"),
        _foreign_key_field("product_sk", PRODUCT_VERSION, required=True),
        _foreign_key_field("time_sk", DIM_TIME, required=True),
        *_NUTRIENT_FIELDS,
        *(
            _text(name, FACT_GRADE_WIDTH)
            for name in ("nutriscore_grade", "nova_group", "ecoscore_grade")
        ),
        *_QUALITY_FIELDS,
    ),
    searched_by=("product_sk", "time_sk"),
    partition_by="time_sk div {days}",
)

# The two mart schemas (star and versioned), with tables in foreign key dependency order.
DIMENSION_TABLES = (DIM_BRAND, DIM_COUNTRY, DIM_CATEGORY, DIM_TIME)
STAR_TABLES = (*DIMENSION_TABLES, PRODUCT)
VERSIONED_TABLES = (*DIMENSION_TABLES, PRODUCT_VERSION, FACT)


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the function that derives its natural key from a product's cleaned ``source`` column."""

    name: str
    table: TableSpec
    source: str
    to_key: Callable[[Column], Column]

    @property
    def id_column(self) -> str:
        return self.table.id_column

    @property
    def key_column(self) -> str:
        return self.table.natural_key

    def key(self) -> Column:
        return self.to_key(F.col(self.source))


BRAND = Dimension("brand", DIM_BRAND, "brands", keys.brand_key)
COUNTRY = Dimension(
    "country",
    DIM_COUNTRY,
    "countries_tags",
    lambda tags: keys.country_code(first_tag(tags)),
)
CATEGORY = Dimension(
    "category",
    DIM_CATEGORY,
    "categories_tags",
    lambda tags: keys.category_code(first_tag(tags)),
)
TIME = Dimension("time", DIM_TIME, LAST_MODIFIED_COLUMN, utc_date)
DIMENSIONS = (BRAND, COUNTRY, CATEGORY, TIME)
KEY_COLUMNS = tuple(dimension.key_column for dimension in DIMENSIONS)
