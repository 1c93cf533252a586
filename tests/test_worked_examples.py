"""Check job output against hand-calculated results on a small synthetic dataset."""

from __future__ import annotations

from datetime import date

import pytest

from starmart.jobs import JOBS
from tests.odd_tables import write_tables
from tests.support import tuples

MONDAY = date(2021, 1, 4)
MID_FEBRUARY = date(2021, 2, 15)
FLAGGED = '{"anomaly":true}'
PLAIN = '{"anomaly":false}'

# Expected rows for each job, in output order.
EXPECTED_ORDERED_ROWS = {
    "report_top_brands": [("Moon", 2), ("Sunny", 1)],
    "report_grade_by_country": [
        ("en:hill", "g" * 11, 1),
        ("en:vale", "e", 2),
        ("en:vale", "d", 1),
    ],
    "report_top_sugars": [
        ("8", None, 150.0),
        ("1", "Jam", 40.0),
        ("7", "Tea", 10.0),
        ("9", "Nut", 10.0),
    ],
    "silver_preview": [("01", "JAM"), ("1", "Jam"), ("2", "Soupe")],
}

# Total row count and a subset of expected rows for jobs with larger outputs.
EXPECTED_ROW_SUBSETS = {
    "column_profile": (
        21,
        [("code", 0, 1, 6, 3, 2, "01", 2), ("quantity", 7, 0, 0, 0, None, None, None)],
    ),
    "nutrition_cube": (
        22,
        [
            (7, None, None, None, 4, 4, 20.0, 1.0),
            (2, "en:vale", None, "e", 2, 2, 10.0, 1.0),
        ],
    ),
    "file_schema_drift": (
        18,
        [
            ("a.tsv", "countries_tags", "fallback", 2, 4, 2),
            ("a.tsv", "brands", "missing", None, 4, 0),
        ],
    ),
    "check_mart_constraints": (
        51,
        [
            ("product_versions", "one_current", "code", 2),
            ("mart_brand", "unique", "brand_key", 0),
        ],
    ),
    "golden_record": (
        3,
        [
            (
                "1",
                "Jam",
                None,
                "Sunny",
                "en:food,en:jam",
                "en:vale",
                *[None] * 3,
                1609718400,
                None,
                2.0,
            )
        ],
    ),
}

on_tiny_tables = pytest.mark.parametrize("data", ["tiny"])


def collect_leading_columns(result, expected_rows: list[tuple]) -> list[tuple]:
    """Return the result rows in order, as tuples truncated to the width of the expected rows."""
    return [tuple(row.values())[: len(expected_rows[0])] for row in result.to_pylist()]


@on_tiny_tables
@pytest.mark.parametrize("job", EXPECTED_ORDERED_ROWS)
def test_reports_return_expected_rows_in_order(job, result):
    assert (
        collect_leading_columns(result, EXPECTED_ORDERED_ROWS[job])
        == EXPECTED_ORDERED_ROWS[job]
    )


@on_tiny_tables
@pytest.mark.parametrize("job", EXPECTED_ROW_SUBSETS)
def test_large_results_match_row_count_and_contain_expected_rows(job, result):
    count, rows = EXPECTED_ROW_SUBSETS[job]
    assert result.num_rows == count and set(rows) <= set(
        collect_leading_columns(result, rows)
    )


def test_detects_category_outliers_and_long_brand_mismatches(spark, tmp_path):
    fat_values = [*[10.0] * 10, *[12.0] * 8, 18.0, 18.1]
    products = [
        {"product_id": n, "product_code": str(n), "category_id": 1, "fat_100g": fat}
        for n, fat in enumerate(fat_values)
    ]
    export_rows = [
        {"row_id": n, "code": str(n), "brands": "!" * n + "long tail"}
        for n in (200, 250)
    ]
    data_dir = write_tables(
        tmp_path, {"mart_product": products, "product_export": export_rows}
    )
    assert tuples(JOBS["category_outliers"](spark, data_dir)) == [
        ("19", "fat_100g", 1, 18.1, 10.0, 12.0)
    ]
    assert tuples(JOBS["long_brand_mismatches"](spark, data_dir).select("code")) == [
        ("250",)
    ]
