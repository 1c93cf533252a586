"""Test that loads are idempotent and can resume after an interruption at any step."""

from __future__ import annotations

import json
import random
from datetime import date

import pytest

from starmart.model import (
    DIM_BRAND,
    FACT,
    PRODUCT,
    PRODUCT_VERSION,
    STAR_TABLES,
    VERSIONED_TABLES,
)
from starmart.plans.bronze import BRONZE_TABLE
from starmart.plans.facts import (
    YEAR_COLUMN,
    deduplicate_facts,
    fact_quality_backfill,
    rescore_year,
    repair_fact_links,
    scored_fact_table,
)
from starmart.plans.metrics import METRICS_FILE, DuplicateCodesError, write_metrics
from starmart.plans.migration import migrate_star
from starmart.plans.release import release_mart
from starmart.plans.silver import SILVER_TABLE, get_usable_records, with_quality_metrics
from starmart.plans.star_load import load_export_files, mart_refresh_stable_ids
from starmart.plans.versioned_load import load_versioned_mart
from starmart.plans.versions import repair_history
from starmart.quality.integrity import build_constraint_report, find_interval_issues
from starmart.quality.losses import quarantine_dropped_rows
from starmart.sources.extracts import Extracts
from starmart.sources.filesystem import Location
from starmart.sources.mart import LayoutError, Mart
from starmart.sources.table import Table
from tests.odd_tables import write_tables
from tests.support import (
    folders_read,
    create_table_df,
    rows_shuffled,
    stop_before_commit,
    tuples,
)
from tests.tiny_tables import TINY_TABLES

NEW_YEAR_TIMESTAMP = "1609459200"


def create_mart(spark, folder, layout, **tables: list[dict]) -> Mart:
    return Mart(spark, str(folder / "mart"), layout).start_from(
        Extracts(spark, write_tables(folder, tables))
    )


def collect_mart_rows(mart: Mart) -> dict[str, list[tuple]]:
    return {table.name: tuples(mart.read(table)) for table in mart.layout}


def folders(mart: Mart, table) -> set[str]:
    return set(mart.table(table).head().folders)


def load_codes(spark, folder, *codes: int, name: str = "export.tsv") -> Mart:
    (folder / "export" / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / "export" / name).write_text(
        "".join(f"{code}\tbrands\n" for code in ["code", *codes])
    )
    return load_export_files(spark, str(folder / "export"), str(folder / "mart"))


def test_interrupted_load_resumes_and_next_load_preserves_ids(spark, tmp_path):
    export_path = tmp_path / "export.tsv"
    mart_path = str(tmp_path / "mart")
    export_path.write_text(
        "code\tbrands\tsugars_100g\n1\tMoon\t5\n2\tSun\t120\n2\t\t\n"
    )
    with stop_before_commit(PRODUCT.name):
        load_export_files(spark, str(export_path), mart_path)
    assert Mart(spark, mart_path).read(PRODUCT).isEmpty()

    mart = load_export_files(spark, str(export_path), mart_path)
    assert [
        Table(spark, f"{mart_path}/{name}").head().version
        for name in (BRONZE_TABLE, SILVER_TABLE)
    ] == [1, 1]
    assert json.loads((tmp_path / "mart" / METRICS_FILE).read_text()) == {
        "input_path": str(export_path),
        "bronze_count": 3,
        "silver_count": 2,
        "duplicates_after_dedup": 0,
        "avg_completeness_score": 0.4,
        "anomalies": {
            "sugars_out_of_bounds": 1,
            "salt_out_of_bounds": 0,
            "salt_sodium_inconsistent": 0,
        },
    }
    ids_by_code = dict(tuples(mart.read(PRODUCT).select("product_code", "product_id")))

    export_path.write_text("code\tbrands\n2\tAster\n3\tSUN\n")
    mart = load_export_files(spark, str(export_path), mart_path)
    assert tuples(mart.read(DIM_BRAND)) == [
        (1, "Moon", "moon"),
        (2, "Sun", "sun"),
        (3, "Aster", "aster"),
    ]
    updated, inserted = tuples(
        mart.read(PRODUCT).select("product_code", "brand_id", "product_id")
    )
    assert (
        updated == ("2", 3, ids_by_code["2"])
        and inserted[:2] == ("3", 2)
        and inserted[2] > max(ids_by_code.values())
    )
    assert (
        json.loads((tmp_path / "mart" / METRICS_FILE).read_text())["bronze_count"] == 2
    )


def test_deleted_product_id_is_not_reused(spark, tmp_path):
    create_mart(
        spark,
        tmp_path,
        STAR_TABLES,
        mart_product=[
            {"product_id": code, "product_code": str(code)} for code in (1, 2)
        ],
    )
    load_codes(spark, tmp_path, 1)
    ids_by_code = dict(
        tuples(
            load_codes(spark, tmp_path, 1, 9)
            .read(PRODUCT)
            .select("product_code", "product_id")
        )
    )
    assert ids_by_code["1"] == 1 and ids_by_code["9"] > 2


def test_nested_export_loads_and_empty_directory_does_not_truncate_mart(
    spark, tmp_path
):
    mart = load_codes(spark, tmp_path, 1, 2, name="feb/b.tsv")
    (tmp_path / "wrong").mkdir()
    with pytest.raises(FileNotFoundError):
        load_export_files(spark, str(tmp_path / "wrong"), mart.location, reset=True)
    assert mart.read(PRODUCT).count() == 2
    assert (
        load_export_files(spark, str(tmp_path / "export" / "feb"), mart.location)
        .read(PRODUCT)
        .count()
        == 2
    )


def test_star_load_does_not_modify_versioned_mart(spark, tmp_path):
    mart = Mart(spark, str(tmp_path / "mart"), VERSIONED_TABLES)
    mart.create_missing()
    with pytest.raises(LayoutError):
        load_export_files(spark, str(tmp_path), mart.location, reset=True)
    with pytest.raises(LayoutError):
        Mart(spark, mart.location).reset()
    assert [mart.table(table).head().version for table in VERSIONED_TABLES] == [
        1
    ] * len(VERSIONED_TABLES)


def test_reset_drops_products_before_dimensions(spark, tmp_path, monkeypatch):
    mart = Mart(spark, str(tmp_path))
    dropped_tables = []
    mart.create_missing()
    monkeypatch.setattr(
        Table,
        "drop",
        lambda table: dropped_tables.append(table.path.rpartition("/")[2]),
    )
    mart.reset()
    assert dropped_tables == [
        "dim_product",
        "dim_time",
        "dim_category",
        "dim_country",
        "dim_brand",
    ]


def test_interrupted_metrics_write_preserves_previous_file(
    spark, tmp_path, monkeypatch
):
    export_df = create_table_df(
        spark, "product_export", [{"row_id": 1, "code": "1", "brands": "Sun"}]
    )
    initial_metrics = write_metrics(
        "first",
        export_df,
        with_quality_metrics(get_usable_records(export_df)),
        str(tmp_path),
    )
    original_write = Location.write_bytes

    def fail_mid_write(file: Location, content: bytes) -> None:
        original_write(file, content[:20])
        raise InterruptedError

    monkeypatch.setattr(Location, "write_bytes", fail_mid_write)
    with pytest.raises(InterruptedError):
        write_metrics(
            "second",
            export_df,
            with_quality_metrics(get_usable_records(export_df)),
            str(tmp_path),
        )
    assert json.loads((tmp_path / METRICS_FILE).read_text()) == initial_metrics


@pytest.mark.parametrize("is_kept", [True, False])
def test_mart_is_isolated_from_changes_to_source_extracts(spark, tmp_path, is_kept):
    extracts = Extracts(
        spark,
        write_tables(tmp_path, {"mart_brand": [{"brand_id": 1, "brand_key": "sun"}]}),
    )
    mart = Mart(
        spark, str(tmp_path / "mart") if is_kept else None, [DIM_BRAND]
    ).start_from(extracts)
    write_tables(tmp_path, {})
    assert tuples(mart.read(DIM_BRAND)) == [(1, None, "sun")]


def test_duplicate_codes_are_reported_and_fail_the_run(spark, tmp_path):
    export_df = create_table_df(
        spark,
        "product_export",
        [{"row_id": row_id, "code": "1", "brands": "Sun"} for row_id in (1, 2)],
    )
    with pytest.raises(DuplicateCodesError):
        write_metrics(
            "export",
            export_df,
            with_quality_metrics(get_usable_records(export_df)),
            str(tmp_path),
        )
    assert (
        json.loads((tmp_path / METRICS_FILE).read_text())["duplicates_after_dedup"] == 1
    )


def test_versioned_load_resumes_at_each_step_and_is_idempotent(spark, tmp_path):
    start_date = date(2020, 1, 1)
    load_date = date(2025, 1, 1)
    version_fields = {
        "product_name": "Jam",
        "effective_from": start_date,
        "is_current": True,
    }
    versions = [
        {"product_sk": 1, "code": "same", **version_fields},
        {"product_sk": 2, "code": "changed", **version_fields},
    ]
    mart = create_mart(spark, tmp_path, VERSIONED_TABLES, product_versions=versions)
    brands = {"same": None, "changed": "Sun", "new": "Moon"}
    export_fields = {
        "row_id": 1,
        "product_name": "Jam",
        "last_modified_t": NEW_YEAR_TIMESTAMP,
    }
    export_df = create_table_df(
        spark,
        "product_export",
        [{"code": code, "brands": brands[code], **export_fields} for code in brands],
    )

    for table in (DIM_BRAND, PRODUCT_VERSION, FACT):
        with stop_before_commit(table.name):
            load_versioned_mart(export_df, mart.location, load_date)
    loaded_rows = collect_mart_rows(
        load_versioned_mart(export_df, mart.location, load_date)
    )

    assert tuples(
        mart.read(PRODUCT_VERSION).select(
            "code", "effective_from", "effective_to", "is_current"
        )
    ) == [
        ("changed", start_date, load_date, False),
        ("changed", load_date, None, True),
        ("new", load_date, None, True),
        ("same", start_date, None, True),
    ]
    current_keys_df = (
        mart.read(PRODUCT_VERSION).filter("is_current").select("product_sk")
    )
    assert tuples(mart.read(FACT).select("product_sk")) == tuples(current_keys_df)
    assert (
        build_constraint_report(mart, VERSIONED_TABLES)
        .filter("violating_rows > 0")
        .isEmpty()
    )
    assert (
        collect_mart_rows(
            load_versioned_mart(export_df, mart.location, date(2025, 2, 1))
        )
        == loaded_rows
    )


def test_single_product_load_skips_closed_versions_and_other_date_partitions(
    spark, tmp_path
):
    versions = [
        {"product_sk": i, "code": str(i // 2), "is_current": i % 2 == 1}
        for i in range(200)
    ]
    days = [
        {"time_id": 1, "date_value": date(2018, 1, 1)},
        {"time_id": 1000, "date_value": date(2021, 1, 1)},
    ]
    facts = [
        {"fact_id": day["time_id"], "product_sk": 1, "time_sk": day["time_id"]}
        for day in days
    ]
    mart = create_mart(
        spark,
        tmp_path,
        VERSIONED_TABLES,
        product_versions=versions,
        mart_time=days,
        nutrition_snapshots=facts,
    )
    version_folders = folders(mart, PRODUCT_VERSION)
    fact_folders = folders(mart, FACT)
    export_df = create_table_df(
        spark,
        "product_export",
        [
            {
                "row_id": 1,
                "code": "0",
                "brands": "Sun",
                "last_modified_t": NEW_YEAR_TIMESTAMP,
            }
        ],
    )
    with folders_read() as scanned_folders:
        load_versioned_mart(export_df, mart.location, date(2025, 1, 1))

    (rewritten_folder,) = version_folders - folders(mart, PRODUCT_VERSION)
    assert (
        not rewritten_folder.endswith("=-1")
        and mart.read(PRODUCT_VERSION).count() == 201
    )
    assert (
        len(scanned_folders[FACT.name]) == 1
        and len(fact_folders) == 2
        and fact_folders < folders(mart, FACT)
    )


def test_fact_deduplication_rewrites_only_affected_partition(spark, tmp_path):
    values_by_id = {1: (1, 5.0), 2: (1, 5.0), 3: (1, 6.0), 4: (1000, 5.0)}
    facts = [
        {"fact_id": fact_id, "product_sk": 1, "time_sk": time_sk, "fat_100g": fat}
        for fact_id, (time_sk, fat) in values_by_id.items()
    ]
    mart = create_mart(spark, tmp_path, [FACT], nutrition_snapshots=facts)
    folders_before = folders(mart, FACT)
    assert tuples(deduplicate_facts(mart).select("fact_id", "kept_fact_id")) == [(1, 2)]
    assert (
        tuples(mart.read(FACT).select("fact_id")) == [(2,), (3,), (4,)]
        and len(folders_before & folders(mart, FACT)) == 1
    )


@pytest.fixture
def dated_facts() -> dict[str, list[dict]]:
    """Return tables with three facts referencing version 1, whose validity period covers only the second."""
    periods = [(date(2020, 1, 1), date(2021, 1, 1)), (date(2021, 1, 1), None)]
    return {
        "mart_time": [
            {"time_id": year, "date_value": date(year, 6, 1)}
            for year in (2019, 2020, 2021)
        ],
        "product_versions": [
            {
                "product_sk": product_sk,
                "code": "1",
                "effective_from": start,
                "effective_to": end,
                "is_current": not end,
            }
            for product_sk, (start, end) in enumerate(periods, 1)
        ],
        "nutrition_snapshots": [
            {"fact_id": year, "product_sk": 1, "time_sk": year}
            for year in (2019, 2020, 2021)
        ],
    }


def test_repair_relinks_only_facts_with_valid_version(spark, tmp_path, dated_facts):
    mart = create_mart(spark, tmp_path, VERSIONED_TABLES, **dated_facts)
    assert tuples(repair_fact_links(mart).select("fact_id", "valid_sk")) == [
        (2019, None),
        (2021, 2),
    ]
    assert tuples(mart.read(FACT).select("fact_id", "product_sk")) == [
        (2019, 1),
        (2020, 1),
        (2021, 2),
    ]
    head_after_repair = mart.table(FACT).head()
    assert (
        repair_fact_links(mart).count() == 1
        and mart.table(FACT).head() == head_after_repair
    )


def test_rescore_overwrites_only_target_year(spark, tmp_path, dated_facts):
    table_path = str(tmp_path / "scored")
    fact_quality_backfill(
        spark, write_tables(tmp_path / "first", dated_facts), table_path
    )
    for fact in dated_facts["nutrition_snapshots"]:
        fact["salt_100g"] = 1.0
    scored_table = scored_fact_table(spark, table_path)
    rescore_year(
        Extracts(spark, write_tables(tmp_path / "second", dated_facts)),
        scored_table,
        2020,
    )
    assert tuples(scored_table.read().select(YEAR_COLUMN, "completeness_score")) == [
        (2019, 0.0),
        (2020, 0.2),
        (2021, 0.0),
    ]


def test_history_repair_is_persisted_and_idempotent(spark, tmp_path):
    mart = create_mart(spark, tmp_path, [PRODUCT_VERSION], **TINY_TABLES)
    assert tuples(repair_history(mart).drop("changed")) == tuples(
        mart.read(PRODUCT_VERSION)
    )
    assert tuples(find_interval_issues(mart.read(PRODUCT_VERSION))) == [
        (3, "no_start", "1"),
        (3, "wrong_flag", "1"),
    ]
    folders_after_repair = folders(mart, PRODUCT_VERSION)
    assert (
        repair_history(mart).filter("changed").isEmpty()
        and folders(mart, PRODUCT_VERSION) == folders_after_repair
    )


def test_interrupted_migration_completes_on_rerun(spark, tmp_path):
    star_extracts = Extracts(spark, write_tables(tmp_path, TINY_TABLES))
    mart = Mart(spark, str(tmp_path / "mart"), VERSIONED_TABLES)
    with stop_before_commit(FACT.name):
        migrate_star(star_extracts, mart)
    migrate_star(star_extracts, mart)
    assert [mart.read(table).count() for table in VERSIONED_TABLES] == [
        2,
        2,
        1,
        3,
        3,
        2,
    ]


def test_interrupted_release_leaves_previous_release_intact(spark, tmp_path):
    mart = create_mart(spark, tmp_path, [DIM_BRAND], **TINY_TABLES)
    release_path = str(tmp_path / "release")
    release_mart(mart, release_path)
    mart.table(DIM_BRAND).replace(mart.read(DIM_BRAND).limit(1))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Location, "move_to")
        release_mart(mart, release_path)
    assert spark.read.parquet(f"{release_path}/dim_brand").count() == 3
    release_mart(mart, release_path)
    assert spark.read.parquet(f"{release_path}/dim_brand").count() == 1
    with pytest.raises(FileExistsError):
        release_mart(mart, mart.location)


def test_quarantined_row_preserves_raw_fields(spark, tmp_path):
    unusable_record = {"row_id": 1, "code": " 1", "salt_100g": "3 g", "quantity": "1 l"}
    export_df = create_table_df(
        spark,
        "product_export",
        [unusable_record, {"row_id": 2, "code": "1", "brands": "Sun"}],
    )
    (quarantined_row,) = quarantine_dropped_rows(
        export_df, Table(spark, str(tmp_path))
    ).collect()
    assert (quarantined_row["reason"], quarantined_row["kept_row_id"]) == ("empty", 2)
    assert {
        name: value for name, value in quarantined_row["raw"].asDict().items() if value
    } == unusable_record


def test_refresh_shuffles_full_rows_once_for_cleaning_and_once_per_run(spark, tmp_path):
    # Simulate a large mart: the dimensions fit under the broadcast threshold, but the products do not.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    # Long random names make shuffles of full product rows identifiable by row size.
    names = [random.Random(seed).randbytes(4000).hex() for seed in range(100)]
    export_rows = [
        {"row_id": row_id, "code": str(row_id), "product_name": name}
        for row_id, name in enumerate(names)
    ]
    tables = {
        "product_export": export_rows,
        "mart_product": [{"product_id": 7, "product_code": "1"}],
    }
    with rows_shuffled(session, least_row_bytes=2000) as shuffle_row_counts:
        lifecycle_df = mart_refresh_stable_ids(session, write_tables(tmp_path, tables))
    assert tuples(lifecycle_df.groupBy("added_in", "removed_in").count()) == [
        (0, None, 1),
        (1, 2, 99),
        (3, None, 99),
    ]
    assert sum(shuffle_row_counts) == 100 + (100 + 1 + 100)
