"""Read the edit feed as a stream and pass its micro-batches to a consumer."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.extracts import EDIT_SCHEMA, Extracts
from starmart.sources.filesystem import Location
from starmart.sources.scratch import create_scratch_folder, scratch_scope

REPLAY_DELIVERIES = 3


class EditConsumer(Protocol):
    """Incrementally maintains a persisted result from raw edits."""

    def process(self, edits_df: DataFrame) -> None:
        """Process a micro-batch. Must be idempotent, as some or all of its rows may be redelivered."""

    def result(self) -> DataFrame:
        """Return the result of all batches processed so far."""


def read_edit_stream(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream edits from the Parquet files that arrive in ``input_dir`` or its subfolders."""
    reader = spark.readStream.schema(EDIT_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def read_edit_batch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all edits currently under ``input_dir`` as one batch."""
    return spark.read.schema(EDIT_SCHEMA).parquet(input_dir, recursiveFileLookup=True)


def start(
    edits_df: DataFrame,
    consumer: EditConsumer,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``consumer``, resuming from ``checkpoint_dir``.

    With a ``trigger_interval`` such as '1 minute', the query runs until it is stopped. Without one, it
    terminates after processing the available data.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            consumer.process(batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        edits_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def replay(
    extracts: Extracts, consumer: EditConsumer, num_deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Stream all recorded edits through a consumer, as in a backfill, and return its result.

    The edits are split into several deliveries in their recorded order. The query stops after each
    delivery and restarts from its checkpoint for the next, like a scheduled job.
    """
    spark = extracts.spark
    replay_dir = Location(spark, create_scratch_folder(spark, "replay"))
    staging_dir = replay_dir / "waiting"
    input_dir = replay_dir / "inbox"
    checkpoint_dir = replay_dir / "progress"

    edits_df = extracts.edits()
    row_index = F.col("_metadata.row_index")
    max_rows_per_file = (edits_df.agg(F.max(row_index)).first()[0] or 0) + 1
    delivery_index = F.floor(row_index * num_deliveries / max_rows_per_file)
    edits_df.withColumn("delivery", delivery_index).write.parquet(
        str(staging_dir), partitionBy="delivery"
    )

    input_dir.make_folder()
    delivery_folders = [
        name for name in staging_dir.names() if name.startswith("delivery=")
    ]
    for name in delivery_folders:
        (staging_dir / name).move_to(input_dir / name)
        start(
            read_edit_stream(spark, str(input_dir)), consumer, str(checkpoint_dir)
        ).awaitTermination()
    if not delivery_folders:
        # An empty feed triggers no micro-batch, but the consumer's tables must still be created.
        consumer.process(edits_df)
    return consumer.result()
