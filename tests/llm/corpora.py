"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.corpus import WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words\n",
    "no break space\x85 and \x00 nul \x1f",
    "﻿ÉCOLE école İı ß 🥝🥝 北京 мир",
    "x" * 30_000,
    "again " * 300,
]

# Column names the operators use internally, included to catch name collisions.
COLLIDING_COLUMNS = (
    "block fingerprint component_id size copies rank name key row predicted lot spans shard members "
    "set_0 kept item_id score lang_pred count _salt"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_text(rng: random.Random, length: int, vocab_size: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns,
) -> DataFrame:
    """Create a documents DataFrame with any extra string columns and COLLIDING_COLUMNS. IDs start at 0 by default."""
    texts = pa.array(list(texts), pa.string())
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": texts,
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    columns |= {
        name: pa.array([name] * len(texts), pa.string()) for name in COLLIDING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def sample_folder(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_folder(scale)}/{table}.parquet").to_pylist()


def brute_force_components(ids: list[int], has_edge) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by checking all pairs."""
    component_ids = {node: node for node in ids}
    edges = [
        (src, dst) for src in ids for dst in ids if src < dst and has_edge(src, dst)
    ]
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
