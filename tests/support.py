"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import io
import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.sources.table import Table
from starmart.statements import load_statement
from tests.odd_tables import SCHEMAS

FEED_START = datetime(2025, 1, 1)


def make_edit(edit_id: int, minute: int = 0, **fields: str) -> dict:
    """Build a valid edit record, for product code 1 unless overridden in ``fields``."""
    published_at = FEED_START + timedelta(minutes=minute)
    return {
        "edit_id": edit_id,
        "published_at": published_at,
        "code": "1",
        "product_name": "Jam",
        **fields,
    }


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    arrow_table = pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def columns(spark: SparkSession, **values: Iterable) -> DataFrame:
    """Create a DataFrame with one column per keyword argument."""
    return spark.createDataFrame(
        pa.table({name: list(column) for name, column in values.items()})
    )


def tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_order)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, load_statement(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual_rows = tuples(actual)
    expected_rows = tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_explain_output(result: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        result.explain(mode)
    return output.getvalue()


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query executed in the block."""
    plans: list[str] = []
    with _described(spark) as description:
        yield plans
    history = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(history)
    plans += [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == description
    ]


@contextmanager
def rows_shuffled(spark: SparkSession, least_row_bytes: int) -> Iterator[list[int]]:
    """Capture the row count of each shuffle in the block that averages at least ``least_row_bytes`` per row."""
    counts: list[int] = []
    with _described(spark) as group:
        yield counts
    tracker = spark.sparkContext.statusTracker()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            if (
                stage.shuffleWriteBytes()
                >= least_row_bytes * stage.shuffleWriteRecords()
            ):
                counts.append(stage.shuffleWriteRecords())


@contextmanager
def _described(spark: SparkSession) -> Iterator[str]:
    group_id = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group_id, group_id)
    try:
        yield group_id
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()


@contextmanager
def stop_before_commit(table_name: str) -> Iterator[None]:
    """Interrupt the block after it writes rows to the named table but before it commits them."""
    original_commit = Table._commit

    def failing_commit(table: Table, head, **changes) -> None:
        if table.path.endswith(f"/{table_name}") and "folders" in changes:
            raise InterruptedError(table_name)
        original_commit(table, head, **changes)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", failing_commit)
        yield


@contextmanager
def folders_read() -> Iterator[dict[str, set[str]]]:
    """Capture the table folders read in the block, keyed by table name."""
    folders_by_table = defaultdict(set)
    original_read = Table._read

    def spy_read(table: Table, head, folders: Iterable[str]) -> DataFrame:
        folders_by_table[table.path.rpartition("/")[2]].update(folders)
        return original_read(table, head, folders)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_read", spy_read)
        yield folders_by_table


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-13) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _order(row: tuple) -> tuple:
    exact_key = [
        (0, "") if value is None else (1, "" if isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [
        f"{value + 0.0:+.8e}" for value in row if isinstance(value, float)
    ]
