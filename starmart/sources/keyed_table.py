"""A stored table with one row per key, kept up to date by upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.operators.joins import estimated_bytes, fits_broadcast, split_by_keys
from starmart.operators.ranking import latest_per_key
from starmart.sources.scratch import materialize
from starmart.sources.table import FOLDER_LIMIT, Table

_SMALL_FILE_BYTES = 4 << 20


class KeyedTable:
    """Stores the latest row per key according to ``order_by``. All rows for a key must share a partition.

    An upsert rewrites only the affected partitions, so the stored files always contain one row per key.
    Upserts are idempotent, and the result does not depend on batch order.
    """

    def __init__(self, table: Table, keys: Sequence[str], order_by: Sequence[str]):
        self.table = table
        self._keys = keys
        self._order = order_by

    def load(self, rows: DataFrame) -> None:
        """Upsert materialized rows with unique keys. If the table is new, append them without deduplicating."""
        if self.table.exists():
            self.upsert(rows)
        else:
            self.table.append(self.table.arranged(rows))

    def upsert(self, rows: DataFrame, cursor: int | None = None) -> None:
        """Upsert rows atomically. In a large table, existing rows with unmatched keys are copied without a shuffle."""
        self.table.create_if_absent(rows.schema)
        rows = materialize(rows)
        affected_partitions = self.table.partitions_of(rows)
        existing_df = self.table.read_partitions(affected_partitions)

        def merge_into(target_df: DataFrame) -> DataFrame:
            combined_df = target_df.union(rows.select(existing_df.columns))
            return self.table.clustered(
                latest_per_key(combined_df, self._keys, self._order)
            )

        if fits_broadcast(existing_df) or _needs_compaction(
            existing_df, len(affected_partitions)
        ):
            self.table.replace_partitions(
                affected_partitions, merge_into(existing_df), cursor
            )
        else:
            matched_df, unmatched_df = split_by_keys(
                existing_df,
                [existing_df[key] for key in self._keys],
                rows.select(*self._keys),
            )
            self.table.replace_partitions(
                affected_partitions, unmatched_df.union(merge_into(matched_df)), cursor
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def beside(self, rows: DataFrame) -> DataFrame:
        """Read only the table partitions that ``rows`` map to."""
        return self.table.read_partitions(self.table.partitions_of(rows))


def _needs_compaction(existing_df: DataFrame, num_partitions: int) -> bool:
    """Check whether upserts have left enough small files to justify compacting them with a full shuffle."""
    return (
        len(existing_df.inputFiles())
        > FOLDER_LIMIT * num_partitions
        + estimated_bytes(existing_df) // _SMALL_FILE_BYTES
    )
