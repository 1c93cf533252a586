"""Tests that check the error bounds of approximate jobs against exact results."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from starmart.fields import PROFILE_NUTRIENTS
from starmart.quality.profile import JOIN_KEY_FIELDS, find_heavy_hitters
from starmart.reports.nutrition import PERCENTILES
from tests.support import run_sql, run_reference_query, tuples

on_all_datasets = pytest.mark.parametrize("data", ["sample", "odd", "empty"])


@on_all_datasets
@pytest.mark.parametrize("job", ["approx_brands_per_country"])
def test_brand_counts_are_within_five_percent(result, data_dir):
    estimated = tuples(result)
    exact = tuples(run_reference_query(data_dir, "exact_brands_per_country"))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= 0.05 * exact_count


@on_all_datasets
@pytest.mark.parametrize("job", ["approx_nutrient_quantiles"])
def test_percentiles_are_observed_values_within_rank_error_bound(result, data_dir):
    amounts = run_sql(
        data_dir,
        """SELECT year(date_value), nutrient, list(amount)
           FROM (UNPIVOT nutrition_snapshots ON COLUMNS('_100g') INTO NAME nutrient VALUE amount)
           JOIN mart_time ON time_id = time_sk WHERE isfinite(amount) GROUP BY ALL""",
    )
    groups = {
        (year, nutrient): np.array(values) for year, nutrient, values in tuples(amounts)
    }
    assert [row[:3] for row in tuples(result)] == [
        (*group, percent) for group in groups for percent in PERCENTILES
    ]
    for year, nutrient, percent, count, value in tuples(result):
        values = groups[year, nutrient]
        assert count == len(values) and value in values
        assert (values <= value).sum() >= (percent / 100 - 0.005) * count - 1
        assert (values < value).sum() <= (percent / 100 + 0.005) * count + 1


@on_all_datasets
@pytest.mark.parametrize("job", ["approx_heavy_keys"])
def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(
    result, data_dir
):
    ((row_count,),) = tuples(run_sql(data_dir, "SELECT count(*) FROM product_export"))
    unpivot_sql = f"(UNPIVOT product_export ON {', '.join(JOIN_KEY_FIELDS)})"
    counts_sql = f"SELECT name, trim(value, ' ') AS key, count(*) FROM {unpivot_sql} WHERE key <> '' GROUP BY ALL"
    exact = {row[:2]: row[2] for row in tuples(run_sql(data_dir, counts_sql))}
    estimated = {row[:2]: row[2] for row in tuples(result)}
    assert {
        key for key, count in exact.items() if count >= 0.002 * row_count
    } <= estimated.keys()
    for key, estimate in estimated.items():
        assert (
            exact[key] >= 0.001 * row_count
            and abs(estimate - exact[key]) <= 0.001 * row_count
        )


def test_finds_heavy_hitters_when_sketch_exceeds_capacity(spark):
    case_sql = "CASE WHEN id % 3 = 1 THEN 'third' WHEN id % 1500 IN (0, 3, 6) THEN 'edge' WHEN id % 1500 = 9 THEN 'light'"
    df = spark.range(600_000, numPartitions=6).selectExpr(
        f"{case_sql} ELSE string(id) END AS code"
    )
    estimated = {
        value: count for _, value, count in tuples(find_heavy_hitters(df, ["code"]))
    }
    assert estimated == {
        "third": pytest.approx(200_000, abs=600),
        "edge": pytest.approx(1200, abs=600),
    }


@on_all_datasets
@pytest.mark.parametrize("job", ["approx_healthier_substitute"])
def test_substitutes_are_approximate_nearest_neighbours_with_better_grades(
    result, data_dir
):
    range_filter = " AND ".join(
        f"{name} BETWEEN 0 AND 100" for name in PROFILE_NUTRIENTS
    )
    eligible = run_sql(
        data_dir,
        f"""SELECT category_id, product_code, lower(nutriscore_grade) AS grade, [{', '.join(PROFILE_NUTRIENTS)}]
            FROM mart_product WHERE category_id IS NOT NULL AND grade IN ('a', 'b', 'c', 'd', 'e') AND {range_filter}""",
    )
    products_by_category = defaultdict(list)
    for category, *product in tuples(eligible):
        products_by_category[category].append(product)
    suggestions = {
        code: (substitute, distance) for code, substitute, distance in tuples(result)
    }
    assert len(suggestions) == result.num_rows

    for products in products_by_category.values():
        codes, grades, vectors = map(np.array, zip(*products))
        for code, grade, vector in products:
            better_mask = grades < grade
            if better_mask.any():
                distances = dict(
                    zip(
                        codes[better_mask],
                        np.linalg.norm(vectors[better_mask] - vector, axis=1),
                    )
                )
                substitute, distance = suggestions.pop(code)
                assert distance == pytest.approx(distances[substitute])
                assert distance <= 1.2 * min(distances.values()) + 0.5 + 1e-9
    assert not suggestions
