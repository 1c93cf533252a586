"""Tests for JDBC publishing against an embedded database."""

from __future__ import annotations

from contextlib import closing

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from starmart.model import (
    DIM_BRAND,
    DIM_COUNTRY,
    FACT,
    PRODUCT,
    STAR_TABLES,
    VERSIONED_TABLES,
)
from starmart.plans.silver import enrich_products, get_latest_products
from starmart.reports.catalogue import top_brands
from starmart.sources.database import JDBC_SETTINGS_PREFIX, Database, embedded_database
from starmart.sources.scratch import materialize
from starmart.sources.table import Table
from tests.support import columns, create_table_df, tuples


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def build_silver(spark, records: list[dict]):
    export_df = create_table_df(
        spark,
        "product_export",
        [{"row_id": i, **record} for i, record in enumerate(records)],
    )
    return materialize(enrich_products(get_latest_products(export_df, ["row_id"])))


@pytest.mark.parametrize(
    ("table", "values", "refusal"),
    [
        (DIM_COUNTRY, {"country_code": ["en:vale", "en:vale"]}, "duplicate key"),
        (PRODUCT, {"product_code": ["1"], "brand_id": [5]}, "foreign key"),
        (DIM_BRAND, {"brand_name": ["Sun"]}, "NULL value"),
    ],
)
def test_database_enforces_declared_constraints(
    spark, database, table, values, refusal
):
    database.create_missing(STAR_TABLES)
    # Use one connection: Derby may fail concurrent first inserts with a lock error instead of a constraint violation.
    with pytest.raises(Py4JJavaError, match=refusal):
        Database(spark, database.url, connections=1).append(
            table, columns(spark, **values)
        )


def test_single_partition_input_uses_32_writers_and_read_committed_batches_of_2000(
    spark, database, monkeypatch
):
    database.create_missing(STAR_TABLES)
    captured = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: captured.update(options) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *_, **__: captured.update(
            tasks=writer._df.rdd.getNumPartitions()
        ),
    )
    Database(spark, database.url).append(
        PRODUCT, columns(spark, product_code=map(str, range(100))).coalesce(1)
    )
    assert captured == {
        "batchsize": 2000,
        "isolationLevel": "READ_COMMITTED",
        "numPartitions": 32,
        "tasks": 32,
    }


def test_versioned_tables_are_created_once_and_dropped_in_dependency_order(database):
    assert database.create_missing(VERSIONED_TABLES[:-1]) == list(VERSIONED_TABLES[:-1])
    assert database.create_missing(VERSIONED_TABLES) == [FACT]
    assert all(
        database.read(table).schema.simpleString() == table.schema.simpleString()
        for table in VERSIONED_TABLES
    )
    database.drop(VERSIONED_TABLES)
    database.drop(VERSIONED_TABLES)
    assert database.create_missing(STAR_TABLES) == list(STAR_TABLES)


def test_supports_legacy_table_with_int_ids_and_hyphenated_column(spark, database):
    legacy_schema = 'product_id INT GENERATED ALWAYS AS IDENTITY, product_code VARCHAR(64), "saturated-fat_100g" DOUBLE'
    with closing(database._connect(database.url)) as connection:
        connection.createStatement().executeUpdate(
            f"CREATE TABLE {PRODUCT.name} ({legacy_schema})"
        )
    database.append(
        PRODUCT, columns(spark, product_code=["1"], saturated_fat_100g=[2.5])
    )
    assert tuples(
        database.read(PRODUCT).select(
            "product_id", "product_code", "saturated_fat_100g"
        )
    ) == [(1, "1", 2.5)]


def test_reads_connection_settings_from_session_config(spark, database):
    session = spark.newSession()
    assert Database.from_settings(session) is None
    session.conf.set(f"{JDBC_SETTINGS_PREFIX}url", database.url)
    Database.from_settings(session).create_missing([DIM_COUNTRY])
    assert database.create_missing([DIM_COUNTRY]) == []
