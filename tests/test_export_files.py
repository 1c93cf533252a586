"""Tests for reading raw export files from disk. The truncated and misquoted lines are synthetic."""

from __future__ import annotations

import gzip

import pytest

from starmart.fields import HEADER_ALIASES
from starmart.plans.bronze import bronze_ingest_files, ingest_files, project_fields
from starmart.plans.silver import get_latest_products
from starmart.quality.files import file_schema_drift
from starmart.session import build_session
from starmart.sources.export_files import read_records
from starmart.sources.table import Table
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, columns, get_explain_output, tuples


def ingest(spark, base_dir, files: dict[str, bytes], only: str = ""):
    for name, content in files.items():
        (base_dir / "export" / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / "export" / name).write_bytes(content)
    return ingest_files(
        str(base_dir / "export" / only), Table(spark, str(base_dir / "bronze"))
    )


def test_uses_per_file_headers_for_plain_windows_and_gzip_files(spark, tmp_path):
    files = {
        "plain.tsv": b"code\tcountries_tags\tcountries\tsaturated-fat_100g\n1\t\tVale\t2.5\n",
        "windows 1+1.csv": "﻿countries\tCode\tcode\r\nCôte\tx\t2\r\n".encode(),
        "packed.tsv.gz": gzip.compress(b"\n \t\nsaturated_fat_100g\tcode\n7\t3"),
    }
    bronze_df = ingest(spark, tmp_path, files).select(
        "code", "file_name", "countries_tags", "saturated_fat_100g"
    )
    assert tuples(bronze_df) == [
        ("1", f"file:{tmp_path}/export/plain.tsv", None, 2.5),
        ("2", f"file:{tmp_path}/export/windows 1+1.csv", "Côte", None),
        ("3", f"file:{tmp_path}/export/packed.tsv.gz", None, None),
    ]


@pytest.mark.parametrize("only", ["*/all.tsv", ""])
def test_same_named_files_in_different_directories_use_own_headers(
    spark, tmp_path, only
):
    files = {
        "monday/all.tsv": b"code\tbrands\n1\tSun\n",
        "day={2}[b] 100%/all.tsv": b"brands\tcode\nMoon\t2\n",
    }
    bronze_df = ingest(spark, tmp_path, files, only)
    assert tuples(bronze_df.select("code", "brands")) == [("1", "Sun"), ("2", "Moon")]


def test_field_parsing_matches_spark_csv_reader(spark, tmp_path):
    lines = [
        "code\tproduct_name\tbrands",
        '1\t"tab\tinside"\t"say ""hi"""',
        '2\t""\t padded ',
        '3\t5" pizza\tback\\slash',
        "4",
        "5\ta\tb\tsurplus",
        '6\t"torn in',
        'two"\tc',
    ]
    bronze_df = ingest(
        spark, tmp_path, {"a.tsv": "\n".join(lines).encode()}, only="a.tsv"
    )
    expected_df = spark.read.csv(
        str(tmp_path / "export"), header=True, sep="\t", quote='"', escape='"'
    )
    assert_same_rows(bronze_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("block_bytes", [700, 2000, 10**6])
def test_file_split_across_tasks_preserves_header_and_line_order(
    spark, tmp_path, block_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 3)
    lines = [*[" "] * 500, "brands\tcode", *(f"line {i}\t{i % 3}" for i in range(3000))]
    content = "\n".join(lines).encode()
    bronze_df = ingest(session, tmp_path, {"large.tsv": content})
    assert (
        bronze_df.count() == 3000
        and bronze_df.select("line_no.block").distinct().count()
        >= len(content) // block_bytes
    )
    latest_df = get_latest_products(bronze_df, ["file_name", "line_no"]).select(
        "code", "brands"
    )
    assert tuples(latest_df) == [
        ("0", "line 2997"),
        ("1", "line 2998"),
        ("2", "line 2999"),
    ]


def test_reads_nested_files_without_shuffle_or_session_config_changes(
    cluster, tmp_path
):
    files = {
        "a.tsv": b"code\n1\ncode\n",
        "feb/b.tsv": b"brands\tcode\nSun\t2\n",
        "feb/late/c.tsv": b"code\n3\n",
    }
    original_conf = cluster.conf.getAll
    assert tuples(ingest(cluster, tmp_path, files).select("code")) == [
        ("1",),
        ("2",),
        ("3",),
        ("code",),
    ]
    plan = get_explain_output(
        read_records(cluster, str(tmp_path / "export"), HEADER_ALIASES)
    )
    assert plan.count("FileScan") == 2 and not any(
        operator in plan for operator in ("Sort", "Exchange", "Join")
    )
    assert cluster.conf.getAll == original_conf


def test_reads_files_when_session_is_reused_with_application_config(spark, tmp_path):
    reused_session = build_session(
        "joined later", {"spark.executor.heartbeatInterval": "10s"}
    )
    assert tuples(
        ingest(reused_session, tmp_path, {"a.tsv": b"code\n1\n"}).select("code")
    ) == [("1",)]


def test_header_detection_does_not_read_entire_file(spark, tmp_path):
    # The gzip files are deliberately truncated so that reading to EOF would fail.
    content = "".join(f"{value}\n" for value in ["code", *range(200_000)])
    for i in range(20):
        (tmp_path / f"{i}.tsv.gz").write_bytes(
            gzip.compress(content.encode(), compresslevel=1)[:-1000]
        )
    records_df = read_records(spark, str(tmp_path), HEADER_ALIASES)
    assert len(records_df.inputFiles()) == 20 and records_df.first()["code"] == "0"


def test_ingest_and_schema_drift_handle_long_file_name_and_bom(spark, tmp_path):
    name = "выгрузка_продуктов_январь/поставщик-" * 5 + ".tsv"
    lines = [
        {"file_name": name, "line_no": i, "line_text": text}
        for i, text in enumerate(["\ufeffcode", "1"])
    ]
    data_dir = write_tables(tmp_path, {"export_lines": lines})
    assert tuples(bronze_ingest_files(spark, data_dir).select("file_name", "code")) == [
        (name, "1")
    ]
    drift_df = file_schema_drift(spark, data_dir).filter("column_name = 'code'")
    assert tuples(drift_df) == [(name, "code", "exact", 1, 1, 1)]


def test_projection_uses_exact_name_then_alias_then_null(spark):
    source_df = columns(
        spark,
        **{
            "code": ["1"],
            "Brands": ["x"],
            "countries": ["Vale"],
            "saturated-fat_100g": ["2"],
        },
    )
    populated_fields = {
        name: value
        for name, value in project_fields(source_df).first().asDict().items()
        if value
    }
    assert populated_fields == {
        "code": "1",
        "countries_tags": "Vale",
        "saturated_fat_100g": "2",
    }
