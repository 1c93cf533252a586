"""Consumers that monitor the edit feed: daily quality metrics, anomaly alerts and sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.fields import LAST_MODIFIED_COLUMN
from starmart.functions.dates import SECONDS_PER_DAY, epoch_seconds
from starmart.functions.numbers import sum_of
from starmart.functions.rules import RULES, is_anomalous
from starmart.functions.text import blank_to_null
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import with_previous_row
from starmart.operators.ranking import latest_per_key
from starmart.operators.reshape import union_all
from starmart.plans.bronze import cast_numeric_fields
from starmart.plans.silver import (
    PRESENCE_FLAG_FIELDS,
    clean_records,
    has_content,
    get_usable_records,
    with_quality_metrics,
)
from starmart.sources.extracts import Extracts
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.scratch import materialize, create_scratch_folder
from starmart.sources.table import Table, bucket_count, hash_bucket_expr
from starmart.streaming.feed import replay
from starmart.streaming.ledger import DATE_COLUMN, WEEK_PARTITION_EXPR, EditLedger

LATE_AFTER_SECONDS = SECONDS_PER_DAY
SESSION_GAP_SECONDS = 30 * 60

_FEED_ORDER = ("published_at", "edit_id")
_ALERT_SCHEMA = "edit_id bigint, code string, published_at timestamp_ntz, transition string, previous_edit_id bigint"
_SESSION_SCHEMA = (
    "code string, session_start timestamp_ntz, session_end timestamp_ntz, edits bigint"
)


class DailyQuality:
    """Maintains quality metrics per publication date as running totals that count each edit exactly once."""

    def __init__(self, spark: SparkSession, location: str):
        self._ledger = EditLedger(spark, f"{location}/measured_edits")
        self._days = Table(spark, f"{location}/daily_quality")

    def process(self, edits_df: DataFrame) -> None:
        scored_df = with_quality_metrics(clean_records(cast_numeric_fields(edits_df)))
        is_usable = F.isnotnull("code") & has_content(scored_df)
        metric_exprs = {
            "usable_edits": F.lit(True),
            "late_edits": epoch_seconds(F.col("published_at")) - LATE_AFTER_SECONDS
            > F.col(LAST_MODIFIED_COLUMN),
            "flags_set": sum_of(map(F.col, PRESENCE_FLAG_FIELDS)),
            **{rule.name: rule.fires() for rule in RULES},
        }
        metric_columns = [
            F.when(is_usable, expr.cast("bigint")).alias(name)
            for name, expr in metric_exprs.items()
        ]
        self._ledger.land(
            scored_df.select(
                *_FEED_ORDER, F.lit(1).cast("bigint").alias("edits"), *metric_columns
            ).fillna(0)
        )
        self._ledger.feed(self._days, self._add)

    def result(self) -> DataFrame:
        mean_score = F.try_divide(
            "flags_set", F.col("usable_edits") * len(PRESENCE_FLAG_FIELDS)
        ).alias("avg_completeness_score")
        return self._days.read().select(
            DATE_COLUMN,
            "edits",
            "usable_edits",
            "late_edits",
            mean_score,
            *(rule.name for rule in RULES),
        )

    def _add(self, new_edits_df: DataFrame, version: int) -> None:
        counts_df = new_edits_df.drop(*_FEED_ORDER)
        self._days.create_if_absent(counts_df.schema)
        sum_exprs = [
            F.sum(name).alias(name) for name in counts_df.columns if name != DATE_COLUMN
        ]
        self._days.replace(
            union_all([self._days.read(), counts_df])
            .groupBy(DATE_COLUMN)
            .agg(*sum_exprs),
            cursor=version,
        )


class AnomalyAlerts:
    """Maintains an alert for each edit that changes its product's anomaly status, in publication order.

    A late-arriving edit can change the transitions of later edits. Each batch therefore recomputes its
    products from the week of their earliest new edit onward, and updates or retracts stale alerts.
    Each product's last edit per week is stored to seed that recomputation, so a batch reads only its
    own products' buckets, and only the affected weeks of edits and alerts.
    """

    def __init__(self, spark: SparkSession, location: str):
        code_bucket_expr = hash_bucket_expr(spark, "code")
        week_bucket_expr = (
            f"{WEEK_PARTITION_EXPR} * {bucket_count(spark)} + {code_bucket_expr}"
        )
        self._ledger = EditLedger(spark, f"{location}/judged_edits", week_bucket_expr)
        self._week_ends = KeyedTable(
            Table(spark, f"{location}/week_ends", code_bucket_expr),
            ["code", "week"],
            _FEED_ORDER,
        )
        self._alerts = KeyedTable(
            Table(spark, f"{location}/anomaly_alerts", week_bucket_expr),
            ["edit_id"],
            ["revision"],
        )
        self._alerts.table.create_if_absent(f"{_ALERT_SCHEMA}, revision bigint")

    def process(self, edits_df: DataFrame) -> None:
        self._ledger.land(
            get_usable_records(edits_df).select(
                "code", *_FEED_ORDER, is_anomalous().alias("is_anomalous")
            )
        )
        self._ledger.feed(self._alerts.table, self._revise)

    def result(self) -> DataFrame:
        return self._alerts.read().filter(F.isnotnull("transition")).drop("revision")

    def _revise(self, new_edits_df: DataFrame, version: int) -> None:
        edits_with_week_df = new_edits_df.drop(DATE_COLUMN).withColumn(
            "week", F.expr(WEEK_PARTITION_EXPR)
        )
        self._week_ends.upsert(edits_with_week_df)
        affected_products_df = materialize(
            edits_with_week_df.groupBy("code").agg(F.min("week").alias("since"))
        )
        is_affected = F.expr(WEEK_PARTITION_EXPR) >= F.col("since")

        def join_affected_products(edits_df: DataFrame) -> DataFrame:
            return lookup_join(
                edits_df,
                affected_products_df,
                ["code"],
                spread_by="edit_id",
                how="inner",
            )

        weekly_latest_df = materialize(
            join_affected_products(self._week_ends.beside(affected_products_df))
        )
        affected_weeks_df = weekly_latest_df.filter(is_affected)
        ledger = self._ledger.table
        history_df = join_affected_products(
            ledger.read_partitions(ledger.partitions_of(affected_weeks_df))
        ).filter(is_affected)
        prior_state_df = latest_per_key(
            weekly_latest_df.filter(~is_affected), ["code"], _FEED_ORDER
        )
        transitions_df = _with_transitions(
            union_all([prior_state_df, history_df])
        ).filter(is_affected)

        alert = F.struct("transition", "previous_edit_id")
        existing_alerts_df = self._alerts.beside(affected_weeks_df)
        joined_df = transitions_df.join(
            existing_alerts_df.select("edit_id", alert.alias("issued")),
            "edit_id",
            "left",
        )
        has_transition = F.isnotnull("transition") | F.isnotnull("issued.transition")
        changes_df = joined_df.filter(has_transition & ~F.equal_null(alert, "issued"))
        self._alerts.upsert(
            changes_df.withColumn("revision", F.lit(version).cast("bigint")),
            cursor=version,
        )


class EditSessions:
    """Sessionizes edits per product. A late-arriving edit can extend a stored session or merge two sessions."""

    def __init__(self, spark: SparkSession, location: str):
        self._ledger = EditLedger(spark, f"{location}/coded_edits")
        table = Table(
            spark, f"{location}/edit_sessions", hash_bucket_expr(spark, "code")
        )
        self._sessions = KeyedTable(table, ["code", "session_start"], ["revision"])
        self._sessions.table.create_if_absent(f"{_SESSION_SCHEMA}, revision bigint")

    def process(self, edits_df: DataFrame) -> None:
        self._ledger.land(
            edits_df.select(blank_to_null("code").alias("code"), *_FEED_ORDER).dropna(
                subset="code"
            )
        )
        self._ledger.feed(self._sessions.table, self._merge)

    def result(self) -> DataFrame:
        return self._sessions.read().filter(F.col("edits") > 0).drop("revision")

    def _merge(self, new_edits_df: DataFrame, version: int) -> None:
        # Edits in one gap-sized window share a session, so pre-aggregate to at most 48 rows per product per day, even for bots.
        window_index = F.floor(
            epoch_seconds(F.col("published_at")) / SESSION_GAP_SECONDS
        )
        partial_sessions_df = new_edits_df.groupBy(
            "code", window_index.alias("slot")
        ).agg(
            F.min("published_at").alias("session_start"),
            F.max("published_at").alias("session_end"),
            F.count("*").alias("edits"),
        )
        # Stored sessions only grow, so skip those that ended more than one session gap before the batch.
        is_merge_candidate = (
            F.col("session_end")
            >= new_edits_df.select(F.min("published_at") - _session_gap()).scalar()
        )
        affected_products_df = new_edits_df.select("code").distinct()
        candidates_df = (
            self._sessions.beside(affected_products_df)
            .filter(is_merge_candidate)
            .join(affected_products_df, "code", "semi")
        )
        existing_sessions_df = candidates_df.filter(F.col("edits") > 0)
        changes_df = _merge_sessions(
            union_all([existing_sessions_df, partial_sessions_df]).withColumn(
                "is_new", F.isnull("revision")
            )
        )
        self._sessions.upsert(
            changes_df.withColumn("revision", F.lit(version).cast("bigint")),
            cursor=version,
        )


def stream_quality_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain the feed's quality metrics per publication date, including the number of late edits.

    An edit is late if it was published more than a day after it was made. Only usable edits are scored.
    """
    return replay(
        Extracts(spark, data_dir),
        DailyQuality(spark, location or create_scratch_folder(spark, "stream")),
    )


def stream_anomaly_transitions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Raise an alert when an edit makes a product anomalous, and clear it when a later edit fixes it.

    Moderators are alerted once per state transition, not on every edit to an already flagged product.
    """
    return replay(
        Extracts(spark, data_dir),
        AnomalyAlerts(spark, location or create_scratch_folder(spark, "stream")),
    )


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize each product's edits to detect import bots and edit wars.

    An inactivity gap of more than 30 minutes ends a session. Open sessions are included.
    """
    return replay(
        Extracts(spark, data_dir),
        EditSessions(spark, location or create_scratch_folder(spark, "stream")),
    )


def _with_transitions(edits_df: DataFrame) -> DataFrame:
    """Add each edit's ``previous_edit_id``, and its ``transition`` if it changes the product's anomaly status."""
    lagged_df = with_previous_row(
        edits_df, ["code"], _FEED_ORDER, ["edit_id", "is_anomalous"]
    )
    is_flagged = F.col("is_anomalous")
    was_flagged = F.coalesce("previous.is_anomalous", F.lit(False))
    transition = F.when(is_flagged & ~was_flagged, "raised").when(
        was_flagged & ~is_flagged, "cleared"
    )
    return lagged_df.withColumns(
        {"transition": transition, "previous_edit_id": F.col("previous.edit_id")}
    )


def _session_gap() -> Column:
    return F.make_dt_interval(secs=F.lit(SESSION_GAP_SECONDS))


def _merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Return the merged sessions that contain a new interval, plus tombstones (0 edits) for superseded stored sessions."""
    product_window = Window.partitionBy("code").orderBy("session_start", "is_new")
    previous_max_end = F.max("session_end").over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_max_end.isNull() | (
        F.col("session_start") > previous_max_end + _session_gap()
    )
    sessionized_df = intervals_df.withColumn("opens", is_session_start).withColumn(
        "session", F.count_if("opens").over(product_window)
    )

    session_window = Window.partitionBy("code", "session")
    merged_df = sessionized_df.withColumns(
        {
            "is_touched": F.max("is_new").over(session_window),
            "session_end": F.max("session_end").over(session_window),
            "edits": F.when(
                F.col("opens"), F.sum("edits").over(session_window)
            ).otherwise(0),
        }
    )
    return merged_df.filter(F.col("is_touched") & (F.col("opens") | ~F.col("is_new")))
