"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from starmart.fields import HEADER_ALIASES
from starmart.jobs import JOBS
from starmart.matching.tags import tag_bridge
from starmart.plans.bronze import cast_numeric_fields
from starmart.plans.metrics import silver_summary
from starmart.plans.silver import enrich_products, build_silver_from_export
from starmart.plans.silver_merge import monthly_batches
from starmart.sources.export_files import extract_file_headers, parse_records
from starmart.sources.extracts import Extracts
from tests.support import get_explain_output, plans_run

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def extracts(spark, datasets) -> Extracts:
    """Return the sample extracts in a session with AQE disabled, so plans are final before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return Extracts(session, datasets["sample"].path)


@pytest.fixture
def silver(extracts):
    return enrich_products(build_silver_from_export(extracts.spark, extracts.data_dir))


@pytest.fixture
def bronze(extracts):
    lines_df = extracts.export_lines()
    return cast_numeric_fields(
        parse_records(lines_df, extract_file_headers(lines_df), HEADER_ALIASES)
    )


def get_job_plan(extracts: Extracts, job_name: str) -> str:
    return get_explain_output(JOBS[job_name](extracts.spark, extracts.data_dir))


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


def test_superseded_records_are_dropped_before_single_shuffle(silver):
    _, before_shuffle = get_explain_output(silver).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
    assert "ingredients_text" not in before_shuffle


@pytest.mark.parametrize("step", [silver_summary, tag_bridge])
def test_steps_keyed_by_code_reuse_deduplication_shuffle(silver, step):
    plan = get_explain_output(step(silver))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)


@pytest.mark.parametrize(
    "name", ["golden_record", "cast_failure_audit", "check_not_null", "ascii_key_map"]
)
def test_export_audits_use_one_scan_and_one_shuffle(extracts, name):
    plan = get_job_plan(extracts, name)
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)


def test_top_n_report_prunes_columns_and_avoids_global_sort(extracts):
    plan = get_job_plan(extracts, "report_top_sugars")
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(sugars_100g)]" in plan
    assert (
        "ReadSchema: struct<product_code:string,product_name:string,sugars_100g:double>"
        in plan
    )


def test_lines_are_split_once_and_not_shuffled(bronze):
    plan = get_explain_output(bronze)
    (split_node,) = [node for node in plan.splitlines() if "regexp_extract_all" in node]
    assert "lambdafunction" not in split_node and count_shuffles(plan) == 0


@pytest.mark.parametrize("name", ["scd2_merge"])
def test_export_is_scanned_once_with_auto_broadcast_disabled(cluster, datasets, name):
    status_store = cluster._jsparkSession.sharedState().statusStore()
    cluster.sparkContext.setJobDescription(f"scans of {name}")
    session = cluster.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    JOBS[name](session, datasets["sample"].path).count()
    cluster.sparkContext.setJobDescription(None)
    cluster.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = cluster._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        status_store.executionsList()
    )
    plans = [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == f"scans of {name}"
    ]
    assert sum(plan.count("product_export.parquet") for plan in plans) == 1


def test_monthly_batches_read_only_their_own_edits(extracts):
    batches = list(monthly_batches(extracts.edits()))
    assert len(batches) == 2 and not any(
        "Filter " in get_explain_output(batch) for batch in batches
    )
    assert sum(batch.count() for batch in batches) == extracts.edits().count()


def test_brand_key_variants_are_not_broadcast(extracts):
    plan = get_job_plan(extracts, "brand_near_duplicates")
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_brand_clustering_does_not_broadcast_variants_or_labels(extracts):
    with plans_run(extracts.spark) as plans:
        final_plan = get_job_plan(extracts, "brand_alias_clusters")
    (fuzzy_match_plan,) = [plan for plan in plans if "levenshtein" in plan]
    assert (
        "Broadcast" not in fuzzy_match_plan
        and "BroadcastHashJoin [brand_key" not in final_plan
    )
