"""Exactly-once ingestion of edits, used by the consumers that count or order them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import PRODUCT_FIELDS
from starmart.operators.ranking import first_per_key
from starmart.plans.bronze import cast_numeric_fields
from starmart.sources.extracts import Extracts
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.table import Table
from starmart.streaming.feed import replay

DATE_COLUMN = "published_date"
WEEK_PARTITION_EXPR = "floor(unix_date(CAST(published_at AS date)) / 7)"


class EditLedger:
    """An append-only table deduplicated on ``edit_id``, partitioned by publication week by default.

    Duplicates of an edit share a publication date, so a batch is checked against only its own weekly
    partitions, regardless of the ledger's size or how late a duplicate arrives.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str = WEEK_PARTITION_EXPR
    ):
        self.table = Table(spark, path, partition_by)

    def land(self, edits_df: DataFrame) -> None:
        """Deduplicate edits and append those not yet in the ledger. Requires ``edit_id`` and ``published_at``."""
        dated_df = edits_df.withColumn(DATE_COLUMN, F.col("published_at").cast("date"))
        self.table.create_if_absent(dated_df.schema)
        new_edits_df = first_per_key(dated_df, ["edit_id"], ["published_at"])
        if self.table.head().folders:
            existing_df = self.table.read_partitions(self.table.partitions_of(dated_df))
            new_edits_df = new_edits_df.join(
                existing_df.select("edit_id"), "edit_id", "anti"
            )
        self.table.append(self.table.clustered(new_edits_df))

    def feed(
        self, target: Table, apply_edits: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``apply_edits`` with the rows added since the target's cursor and the ledger's current version.

        ``apply_edits`` must commit that version as the target's cursor atomically with its rows, so that a
        failure at any point neither loses nor duplicates an edit. A ledger supports only one target.
        """
        new_edits_df, version = self.table.added_since(target.head().cursor)
        apply_edits(new_edits_df, version)
        self.table.compact()


class BronzeEdits:
    """The feed's Bronze table: edits that are deduplicated and typed but otherwise unchanged."""

    def __init__(self, spark: SparkSession, location: str):
        self._ledger = EditLedger(spark, f"{location}/bronze_edits")

    def process(self, edits_df: DataFrame) -> None:
        self._ledger.land(cast_numeric_fields(edits_df))
        self._ledger.table.compact()

    def result(self) -> DataFrame:
        return self._ledger.table.read().select("edit_id", DATE_COLUMN, *PRODUCT_FIELDS)


def stream_edit_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest the edit feed into a typed Bronze table exactly once, across redeliveries and restarts.

    This is the source of truth for rebuilding downstream tables, so edits without a code or content
    are retained too.
    """
    return replay(
        Extracts(spark, data_dir),
        BronzeEdits(spark, location or create_scratch_folder(spark, "stream")),
    )
