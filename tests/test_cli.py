"""End-to-end tests of the CLI commands on a small export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.cli import main
from starmart.jobs import JOBS
from starmart.model import DIM_BRAND, PRODUCT_VERSION
from starmart.sources.database import embedded_database
from starmart.sources.mart import Mart
from starmart.sources.table import Table
from tests.odd_tables import write_tables
from tests.support import make_edit, create_table_df, tuples

EXPORT_TSV = """\
code\tproduct_name\tbrands\tcountries_tags\tnutriscore_grade\tlast_modified_t\tsugars_100g
1\tPlum jam\tSun\ten:vale\td\t1609459200\t55
2\tMint soup\tSun\ten:vale\ta\t1609459200\t2
"""


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def export(tmp_path):
    (tmp_path / "export.tsv").write_text(EXPORT_TSV)
    return tmp_path / "export.tsv"


def test_star_schema_commands_end_to_end(spark, run, export, tmp_path):
    mart_dir = tmp_path / "mart"
    assert "Plum jam" in run("load", export, mart_dir, "--reset")
    top_sugars_output = run("report", "top-sugars", mart_dir, "--limit", 1)
    assert "Plum jam" in top_sugars_output and "Mint soup" not in top_sugars_output

    grade_edit = make_edit(
        1, code="1", brands="Sun", countries_tags="en:vale", nutriscore_grade="a"
    )
    create_table_df(spark, "product_edits", [grade_edit]).write.parquet(
        str(tmp_path / "inbox")
    )
    run("stream", "grades", tmp_path / "inbox", mart_dir)
    assert tuples(Table(spark, f"{mart_dir}/grade_by_country").read()) == [
        ("en:vale", "a", 2)
    ]

    run("upsert", tmp_path / "inbox", mart_dir)
    query = "SELECT count(*) * 111 FROM dim_product JOIN dim_country USING (country_id) WHERE nutriscore_grade = 'a'"
    assert "222" in run("sql", mart_dir, query)

    run("release", mart_dir, tmp_path / "plain")
    assert spark.read.parquet(str(tmp_path / "plain" / "dim_product")).count() == 2
    run("migrate", mart_dir, tmp_path / "history")
    assert "Mint soup" not in run("repair-versions", tmp_path / "history")

    assert run("check", mart_dir) == "all constraints hold\n"
    brands = Mart(spark, str(mart_dir)).table(DIM_BRAND)
    brands.replace(brands.read().limit(0))
    with pytest.raises(
        SystemExit, match="dim_product.brand_id: 2 rows break foreign_key"
    ):
        run("check", mart_dir)
    assert len(run("unused", brands.path).splitlines()) == 1


def test_versioned_mart_commands_end_to_end(spark, run, export, tmp_path):
    mart_dir = tmp_path / "mart"
    assert "fact_nutrition_snapshot" in run("create", mart_dir, "--layout", "versioned")
    run("load-versioned", export, mart_dir, "2024-05-01")
    assert run("create", mart_dir, "--layout", "versioned") == "created: nothing\n"
    assert "Plum jam" in run("report", "as-of", mart_dir, "--day", "2024-05-01")
    assert "Plum jam" not in run("report", "as-of", mart_dir, "--day", "2024-04-30")
    assert "2021-01-01" in run("repair-facts", mart_dir)
    run("score-facts", mart_dir)
    run("score-facts", mart_dir, "--year", 2021)
    assert Table(spark, f"{mart_dir}/fact_nutrition_scored").read().count() == 2

    with pytest.raises(ValueError, match="cannot be loaded as of 2024-04-30"):
        run("load-versioned", export, mart_dir, "2024-04-30")
    assert run("check", mart_dir, "--layout", "versioned") == "all constraints hold\n"
    versions = Mart(spark, str(mart_dir)).table(PRODUCT_VERSION)
    versions.append(
        versions.read()
        .filter("code = '1'")
        .withColumn("product_sk", F.lit(-1).cast("bigint"))
    )
    with pytest.raises(SystemExit, match="dim_product.code: 2 rows break one_current"):
        run("check", mart_dir, "--layout", "versioned")


def test_publishes_star_schema_and_reports_from_database(spark, run, export, tmp_path):
    with embedded_database(spark) as database:
        run("publish", export, tmp_path / "mart", database.url)
        run("report", "grade-by-country", database.url, "--output", tmp_path / "report")
    assert tuples(spark.read.parquet(str(tmp_path / "report"))) == [
        ("en:vale", "a", 1),
        ("en:vale", "d", 1),
    ]


def test_job_writes_tables_to_given_location(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path, {"product_export": [{"row_id": 1, "code": "1", "brands": "Sun"}]}
    )
    assert "Sun" in run(
        "run", "silver_products", data_dir, "--location", tmp_path / "kept"
    )
    assert Table(spark, str(tmp_path / "kept" / "silver_products")).read().count() == 1
    with pytest.raises(SystemExit, match="takes no --location"):
        run("run", "silver_quality", data_dir, "--location", tmp_path / "kept")


def test_lists_all_jobs_with_descriptions(run):
    descriptions = dict(line.split(": ", 1) for line in run("jobs").splitlines())
    assert descriptions.keys() == JOBS.keys() and all(descriptions.values())


def test_ddl_declares_identity_columns_keys_and_indexes(run):
    ddl = run("ddl", "mysql", "--layout", "versioned")
    counts = {
        clause: ddl.count(clause)
        for clause in ("AUTO_INCREMENT", "UNIQUE", "FOREIGN KEY", "CREATE INDEX")
    }
    assert counts == {
        "AUTO_INCREMENT": 6,
        "UNIQUE": 4,
        "FOREIGN KEY": 5,
        "CREATE INDEX": 2,
    }
