"""Tests for atomic table writes, upserts, file fingerprints and the scratch directory location."""

from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.sources import scratch
from starmart.sources.filesystem import fingerprint
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.table import Table
from tests.support import columns, get_explain_output, rows_shuffled, tuples


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "numbers"))


def test_replace_from_same_table_preserves_reader_snapshot(spark, table):
    snapshot_df = table.replace(columns(spark, n=[1, 2]))
    table.replace(table.read().selectExpr("n * 10 AS n"))
    table.append(columns(spark, n=[3]))
    assert tuples(Table(spark, table.path).read()) == [(3,), (10,), (20,)]
    assert tuples(snapshot_df) == [(1,), (2,)]


def test_read_includes_commits_from_other_writers(spark, table):
    assert not table.exists()
    for number in (1, 2):
        Table(spark, table.path).append(columns(spark, n=[number]))
    assert tuples(table.read()) == [(1,), (2,)]


def test_failed_write_preserves_last_commit_and_leaves_unused_folder(spark, table):
    table.replace(columns(spark, n=[1]))
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.replace(
            spark.range(100).select(
                F.when(F.col("id") < 99, 0).otherwise(F.raise_error("stop")).alias("n")
            )
        )
    assert tuples(table.read()) == [(1,)]
    table.replace(columns(spark, n=[2]))
    assert len(table.unused_folders()) == 2


def test_create_if_absent_skips_existing_table_and_recreates_dropped_table(
    spark, table
):
    table.drop()
    assert table.create_if_absent("n bigint") and table.read().dtypes == [
        ("n", "bigint")
    ]
    table.append(columns(spark, n=[1]))
    assert not table.create_if_absent("n bigint") and table.read().count() == 1
    table.drop()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create_if_absent("n bigint") and table.read().count() == 0


def test_append_rejects_mismatched_column_type(spark, table):
    table.create_if_absent("n bigint")
    with pytest.raises(TypeError):
        table.append(columns(spark, n=["one"]))


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, table):
    for number in (1, 2):
        table.replace(columns(spark, n=[number]))
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_create_if_absent_rejects_existing_parquet_folder(spark, table):
    spark.range(52).write.parquet(table.path)
    with pytest.raises(FileExistsError):
        table.create_if_absent("id bigint")
    assert spark.read.parquet(table.path).count() == 52


@pytest.mark.parametrize("year", [2020, None])
def test_replace_partitions_preserves_other_partitions(spark, tmp_path, year):
    table = Table(spark, str(tmp_path), partition_by="year")
    years = [None, 2020, 2021]
    table.replace(columns(spark, year=years, state=["old"] * 3))
    table.replace_partitions(
        [year], table.read_partitions([year]).withColumn("state", F.lit("new"))
    )
    assert len(table.unused_folders()) == 1
    assert tuples(table.read()) == [
        (partition, "new" if partition == year else "old") for partition in years
    ]


def test_compaction_preserves_rows_and_is_excluded_from_incremental_reads(spark, table):
    for number in range(3):
        table.append(columns(spark, n=[number]))
    start_version = table.head().version
    table.compact(folder_limit=2)
    table.append(columns(spark, n=[3]))
    assert len(table.head().folders) == 2 and table.read().count() == 4
    assert tuples(table.added_since(start_version)[0]) == [(3,)]


def test_upsert_deduplicates_by_key_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    keyed_table = KeyedTable(
        Table(spark, str(tmp_path), "key % 2"), ["key"], ["revision"]
    )
    keyed_table.upsert(columns(spark, key=[1, 1], revision=[7, 8]))
    odd_files = set(keyed_table.read().inputFiles())
    for revision, max_revision in [(2, 2), (5, 5), (1, 5), (5, 5)]:
        keyed_table.upsert(columns(spark, key=[0], revision=[revision]))
        assert tuples(spark.read.parquet(*keyed_table.read().inputFiles())) == [
            (0, max_revision),
            (1, 8),
        ]
    assert odd_files < set(
        keyed_table.read().inputFiles()
    ) and "Window" not in get_explain_output(keyed_table.read())


def test_upsert_into_large_table_shuffles_few_existing_rows(cluster, tmp_path):
    keyed_table = KeyedTable(
        Table(cluster, str(tmp_path), "key % 2"), ["key"], ["revision"]
    )
    keyed_table.upsert(columns(cluster, key=[None, *range(2000)], revision=[5] * 2001))
    with rows_shuffled(cluster, least_row_bytes=0) as shuffle_row_counts:
        keyed_table.upsert(
            columns(cluster, key=[None, 0, 1, 2000], revision=[6, 6, 4, 1])
        )
    assert dict(tuples(keyed_table.read())) == dict.fromkeys(range(2000), 5) | {
        None: 6,
        0: 6,
        2000: 1,
    }
    assert keyed_table.read().count() == 2002 and 0 < sum(shuffle_row_counts) < 100


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("code\n1\n")
    initial_fingerprint = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "a.tsv").write_text("code\n12\n")
    assert fingerprint(spark, str(tmp_path)) != initial_fingerprint


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_folders(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    (tmp_path / "another job").mkdir()
    with scratch.scratch_scope():
        assert Path(scratch.create_scratch_folder(session, "test")).parent == tmp_path
        assert scratch.materialize(session.range(3)).count() == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["another job"]
