"""Test that stream consumer results are independent of batching, arrival order, redelivery and interruptions."""

from __future__ import annotations

from datetime import timedelta

import pytest

from starmart.model import DIMENSION_TABLES
from starmart.operators.concurrent import map_concurrently
from starmart.sources.extracts import Extracts
from starmart.sources.mart import Mart
from starmart.sources.table import Table
from starmart.streaming import feed
from starmart.streaming.ledger import BronzeEdits
from starmart.streaming.monitoring import AnomalyAlerts, DailyQuality, EditSessions
from starmart.streaming.upkeep import DimensionMembers, GradeReport, LatestRecords
from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from tests.support import (
    FEED_START,
    assert_same_rows,
    make_edit,
    folders_read,
    create_table_df,
    run_reference_query,
    stop_before_commit,
    tuples,
)

# Job name -> (consumer class, table that the consumer commits last).
CONSUMERS = {
    "stream_edit_ingest": (BronzeEdits, "bronze_edits"),
    "stream_silver_upsert": (LatestRecords, "silver_edits"),
    "stream_grade_by_country": (GradeReport, "grade_by_country"),
    "stream_quality_metrics": (DailyQuality, "daily_quality"),
    "stream_anomaly_transitions": (AnomalyAlerts, "anomaly_alerts"),
    "stream_edit_sessions": (EditSessions, "edit_sessions"),
}


class RecordingConsumer:
    """Test consumer that records the edit IDs in each batch."""

    def __init__(self):
        self.batches = []

    def process(self, edits_df):
        self.batches.append(
            [edit_id for (edit_id,) in tuples(edits_df.select("edit_id"))]
        )

    def result(self):
        return self.batches


@pytest.mark.parametrize("name", CONSUMERS)
def test_consumer_recovers_from_interruption_with_overlapping_out_of_order_batches(
    spark, tmp_path, name
):
    tables = EdgeCaseTableGenerator(seed=2).build()
    extracts = Extracts(spark, write_tables(tmp_path, tables))
    consumer_cls, last_table = CONSUMERS[name]

    def create_consumer():
        return consumer_cls(
            spark,
            str(tmp_path / "state"),
            *([extracts] if consumer_cls is GradeReport else []),
        )

    edits = tables["product_edits"]
    earlier_df = create_table_df(spark, "product_edits", edits[:350])
    later_df = create_table_df(spark, "product_edits", edits[200:])
    interrupted_consumer = create_consumer()
    interrupted_consumer.process(later_df)
    with stop_before_commit(last_table):
        interrupted_consumer.process(earlier_df)
    resumed_consumer = create_consumer()
    resumed_consumer.process(earlier_df)
    assert_same_rows(
        resumed_consumer.result(), run_reference_query(extracts.data_dir, name)
    )


def test_consumers_match_reference_across_batches_with_compaction(
    spark, tmp_path, monkeypatch
):
    original_compact = Table.compact
    tables = EdgeCaseTableGenerator(seed=3).build()
    monkeypatch.setattr(
        Table, "compact", lambda table: original_compact(table, folder_limit=2)
    )
    extracts = Extracts(spark, write_tables(tmp_path, tables))

    def check_consumer(name: str) -> None:
        consumer_cls = CONSUMERS[name][0]
        consumer = consumer_cls(
            spark,
            str(tmp_path / name),
            *([extracts] if consumer_cls is GradeReport else []),
        )
        for batch_index in range(8):
            consumer.process(
                create_table_df(
                    spark, "product_edits", tables["product_edits"][batch_index::8]
                )
            )
        assert_same_rows(
            consumer.result(), run_reference_query(extracts.data_dir, name)
        )

    map_concurrently(spark, list(CONSUMERS), check_consumer)


@pytest.mark.parametrize(
    "kind", [LatestRecords, GradeReport, AnomalyAlerts, EditSessions]
)
def test_single_code_batch_reads_one_partition_per_table(spark, tmp_path, kind):
    products = [
        {"product_id": product_id, "product_code": str(product_id)}
        for product_id in range(40)
    ]
    extracts = Extracts(spark, write_tables(tmp_path, {"mart_product": products}))
    consumer = kind(
        spark, str(tmp_path / "state"), *([extracts] if kind is GradeReport else [])
    )
    historical_edits = [
        make_edit(edit_id, minute=400 * edit_id, code=str(edit_id % 20))
        for edit_id in range(100)
    ]
    consumer.process(create_table_df(spark, "product_edits", historical_edits))
    with folders_read() as scanned_folders:
        consumer.process(
            create_table_df(
                spark,
                "product_edits",
                [make_edit(100, minute=400 * 99, code="19", sugars_100g="150")],
            )
        )
    assert (
        max(
            len({folder.partition("/")[2] for folder in folders})
            for folders in scanned_folders.values()
        )
        == 1
    )


def test_replay_delivers_each_edit_once_in_arrival_order(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"product_edits": [make_edit(edit_id) for edit_id in (5, 6, 1, 2, 3, 4)]},
    )
    assert feed.replay(Extracts(spark, data_dir), RecordingConsumer()) == [
        [5, 6],
        [1, 2],
        [3, 4],
    ]


def test_dimension_surrogate_keys_are_stable_across_batches(spark, tmp_path):
    consumer = DimensionMembers(Mart(spark, str(tmp_path), DIMENSION_TABLES))
    for brands in (["Sun"], ["Aster", "SUN"], ["Sun"]):
        consumer.process(
            create_table_df(
                spark, "product_edits", [make_edit(1, brands=brand) for brand in brands]
            )
        )
    assert tuples(consumer.result()) == [("brand", "aster", 2), ("brand", "sun", 1)]


def test_late_arriving_edit_merges_two_sessions(spark, tmp_path):
    consumer = EditSessions(spark, str(tmp_path))
    consumer.process(
        create_table_df(
            spark, "product_edits", [make_edit(1, minute=0), make_edit(3, minute=60)]
        )
    )
    assert consumer.result().count() == 2
    consumer.process(create_table_df(spark, "product_edits", [make_edit(2, minute=30)]))
    assert tuples(consumer.result()) == [
        ("1", FEED_START, FEED_START + timedelta(hours=1), 3)
    ]


def test_alert_is_reattributed_to_late_arriving_edit(spark, tmp_path):
    consumer = AnomalyAlerts(spark, str(tmp_path))
    consumer.process(
        create_table_df(
            spark,
            "product_edits",
            [make_edit(2, minute=2, sugars_100g="150"), make_edit(3, minute=3)],
        )
    )
    alert_columns = ["edit_id", "transition", "previous_edit_id"]
    assert tuples(consumer.result().select(alert_columns)) == [
        (2, "raised", None),
        (3, "cleared", 2),
    ]
    consumer.process(
        create_table_df(
            spark, "product_edits", [make_edit(1, minute=1, salt_100g="30")]
        )
    )
    assert tuples(consumer.result().select(alert_columns)) == [
        (1, "raised", None),
        (3, "cleared", 2),
    ]
