"""Test jobs that have a SQL equivalent against their reference queries on sample, edge-case and empty data."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm import queries
from starmart.statements import load_statement
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, sample_folder
from tests.support import assert_same_rows


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_folder("sf0.01")
    passage = random_text(random.Random(3), 40)
    texts = (
        2 * [*EDGE_CASE_TEXTS, passage, f"Before, {passage}\nafter."]
        if request.param == "odd"
        else []
    )
    path = tmp_path_factory.mktemp(request.param)
    for table, id_column in (("documents", "doc_id"), ("benchmark", "item_id")):
        columns = {
            id_column: pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
        pq.write_table(pa.table(columns), path / f"{table}.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_leaks, queries.backoff_scores, queries.repeated_passages],
)
def test_job_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(load_statement(query.__name__)).to_arrow_table()
    actual_df = query(spark, folder)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)
